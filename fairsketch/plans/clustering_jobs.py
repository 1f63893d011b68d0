"""Clustering and fairness jobs over the pickups, point files and centre sets.

Points are the clean pickups (finite coordinates, once per pickup id, trimmed label);
centres come from the ``seed_centers`` table by set id.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.functions.geometry import nearest_center
from fairsketch.functions.timeparts import utc_date
from fairsketch.operators import kmeans as km
from fairsketch.operators.audit import clustering_audit, compare_clusterings, init_centers, scores, settled_audit
from fairsketch.operators import objectives as obj
from fairsketch.operators.assignment import assign_clusters
from fairsketch.operators.seeding import first_k_centers, kmeans_ml, kmeans_parallel_centers
from fairsketch.sources.literals import literal_frame
from fairsketch.sources.params import centers_of_set
from fairsketch.sources.pickups import clean_pickups, labelled_ab, pickup_drop_counts
from fairsketch.sources.point_csv import points_as_csv_lines, write_csv_lines
from fairsketch.sources.point_files import file_family, ingest_point_lines
from fairsketch.sources.synthetic import generate_points
from fairsketch.sources.tables import read_table
from fairsketch.workspace import new_run_dir


def clean_points(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Clean pickups (finite, once per id, trimmed label) with ``point``; ``extra`` columns kept."""
    return clean_pickups(read_table(spark, tables_dir, "pickups"), extra)


def _centers(spark: SparkSession, tables_dir: str, set_id: int):
    return centers_of_set(read_table(spark, tables_dir, "seed_centers"), set_id)


# ---------------------------------------------------------------- points


def pickup_points(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean labelled points, one per pickup: ``pickup_id, point, grp``.

    The counts of dropped rows by reason are written as a table ``drop_counts`` under
    ``out_dir`` (a fresh folder under the checkpoint folder by default).
    """
    out_dir = out_dir or new_run_dir(spark, "pickup_points")
    pickup_drop_counts(read_table(spark, tables_dir, "pickups")).write.mode("overwrite").parquet(f"{out_dir}/drop_counts")
    return clean_points(spark, tables_dir).select("pickup_id", "point", "grp")


def pickup_drop_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``reason, n``: pickups rows dropped by cleaning, by reason."""
    return pickup_drop_counts(read_table(spark, tables_dir, "pickups"))


def points_of_group(spark: SparkSession, tables_dir: str, label: str = "B") -> DataFrame:
    """``pickup_id, point`` of the points labelled exactly ``label``."""
    return obj.points_of_group(clean_points(spark, tables_dir), label).select("pickup_id", "point")


def group_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row ``n, n_a, n_b``."""
    return obj.group_counts(clean_points(spark, tables_dir))


# ---------------------------------------------------------------- fixed centres


def assign_pickups(spark: SparkSession, tables_dir: str, set_id: int = 2) -> DataFrame:
    """``pickup_id, grp, cluster, sq_dist`` for every point under centre set ``set_id``."""
    pts = clean_points(spark, tables_dir).select("pickup_id", "point", "grp")
    return assign_clusters(pts, _centers(spark, tables_dir, set_id)).select("pickup_id", "grp", "cluster", "sq_dist")


def standard_objective(spark: SparkSession, tables_dir: str, set_id: int = 2) -> DataFrame:
    """One row ``delta``: mean cost of all points."""
    return obj.standard_objective(clean_points(spark, tables_dir), _centers(spark, tables_dir, set_id))


def group_costs(spark: SparkSession, tables_dir: str, set_id: int = 2) -> DataFrame:
    """``grp, n, cost`` per trimmed label, null included."""
    return obj.group_costs(clean_points(spark, tables_dir), _centers(spark, tables_dir, set_id))


def fair_objective(spark: SparkSession, tables_dir: str, set_id: int = 2) -> DataFrame:
    """One row ``cost_a, cost_b, phi``."""
    return obj.fair_objective(clean_points(spark, tables_dir), _centers(spark, tables_dir, set_id))


def cluster_composition(spark: SparkSession, tables_dir: str, set_id: int = 2) -> DataFrame:
    """``cluster, center, n_a, n_b`` for every centre."""
    return obj.cluster_composition(clean_points(spark, tables_dir), _centers(spark, tables_dir, set_id))


def cluster_group_stats(spark: SparkSession, tables_dir: str, set_id: int = 2) -> DataFrame:
    """``cluster, grp, n, mean, sse`` per (cluster, label) pair."""
    return obj.cluster_group_stats(clean_points(spark, tables_dir), _centers(spark, tables_dir, set_id))


def cluster_fairness_profile(spark: SparkSession, tables_dir: str, set_id: int = 2) -> DataFrame:
    """Per centre: group shares, group means, their distance and each group's scatter."""
    return obj.cluster_fairness_profile(clean_points(spark, tables_dir), _centers(spark, tables_dir, set_id))


def farthest_points(spark: SparkSession, tables_dir: str, set_id: int = 1, k: int = 100) -> DataFrame:
    """``pickup_id, grp, cluster, sq_dist`` of the points with the k largest costs, ties in."""
    pts = clean_points(spark, tables_dir).select("pickup_id", "point", "grp")
    return obj.farthest_points(pts, _centers(spark, tables_dir, set_id), k)


def daily_fairness_trend(spark: SparkSession, tables_dir: str, set_id: int = 1) -> DataFrame:
    """Per UTC day of pickup: ``day, n_a, n_b, cost_a, cost_b, phi``."""
    pts = clean_points(spark, tables_dir, ("picked_at",)).select("point", "grp", utc_date(F.col("picked_at")).alias("day"))
    assigned = assign_clusters(pts, _centers(spark, tables_dir, set_id))
    return obj.cost_summary(assigned, by=["day"]).select("day", "n_a", "n_b", "cost_a", "cost_b", "phi")


def zone_group_costs(spark: SparkSession, tables_dir: str, set_id: int = 2) -> DataFrame:
    """Per zone with A or B points: ``zone, n_a, n_b, cost_a, cost_b`` (null for an absent group)."""
    pts = labelled_ab(clean_points(spark, tables_dir, ("zone",))).select("point", "grp", "zone")
    assigned = assign_clusters(pts, _centers(spark, tables_dir, set_id))
    return obj.cost_summary(assigned, by=["zone"], absent=None).select("zone", "n_a", "n_b", "cost_a", "cost_b")


# ---------------------------------------------------------------- training


def init_centers_first_k(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    """``cluster, pickup_id, center``: the A and B points of the k lowest pickup ids."""
    return first_k_centers(labelled_ab(clean_points(spark, tables_dir)), k, "pickup_id")


def init_centers_kmeans_parallel(spark: SparkSession, tables_dir: str, k: int = 4, seed: int = 0) -> DataFrame:
    """``cluster, center`` picked by randomized k-means|| seeding on the A and B points."""
    centers = kmeans_parallel_centers(labelled_ab(clean_points(spark, tables_dir)), k, seed)
    return obj.centers_frame(spark, centers)


def fairness_audit(spark: SparkSession, tables_dir: str, set_id: int = 1, iterations: int = 5) -> DataFrame:
    """Lloyd k-means from a centre set, then counts, objectives and composition.

    ``cluster, center, n_a, n_b, n, delta, phi``: all points (every label) take part in
    training and in ``delta``; ``n`` and ``phi`` use the A and B points.
    """
    pts = clean_points(spark, tables_dir).select("point", "grp")
    start = _centers(spark, tables_dir, set_id)
    return clustering_audit(pts, len(start), iterations, start)


def kmeans_lloyd(spark: SparkSession, tables_dir: str, set_id: int = 3, iterations: int = 10) -> DataFrame:
    """``cluster, center, n``: exactly ``iterations`` Lloyd steps from a centre set, all labels.

    ``n`` is the cluster size under the last step's assignment.
    """
    pts = clean_points(spark, tables_dir).select("point", "grp")
    start = _centers(spark, tables_dir, set_id)
    with km.persisted(pts) as cached:
        if iterations == 0:
            _, counts = km.lloyd_step(cached, start)
            return _centers_with_counts(spark, start, counts)
        before = km.kmeans_lloyd(cached, start, iterations - 1)
        final, counts = km.lloyd_step(cached, before)
    return _centers_with_counts(spark, final, counts)


def _centers_with_counts(spark, centers, counts) -> DataFrame:
    return spark.createDataFrame(
        [(i, [float(v) for v in c], int(n)) for i, (c, n) in enumerate(zip(centers, counts, strict=True))],
        "cluster int, center array<double>, n bigint",
    )


def kmeans_default(spark: SparkSession, tables_dir: str, k: int = 4, max_iter: int = 5, seed: int = 0) -> DataFrame:
    """``cluster, center``: Spark ML k-means (k-means|| seeding, tolerance 1e-4) on all points."""
    pts = clean_points(spark, tables_dir).select("point")
    return obj.centers_frame(spark, kmeans_ml(pts, k, max_iter, seed))


def fair_step(spark: SparkSession, tables_dir: str, set_id: int = 1) -> DataFrame:
    """``cluster, center`` after one fair step from a centre set, on the A and B points."""
    pts = labelled_ab(clean_points(spark, tables_dir)).select("point", "grp")
    return obj.centers_frame(spark, km.fair_step(pts, _centers(spark, tables_dir, set_id)))


FAIR_COLUMNS = ["cluster", "center", "n_a", "n_b", "cost_a", "cost_b"]


def fair_kmeans(spark: SparkSession, tables_dir: str, set_id: int = 1, iterations: int = 5,
                state_dir: str | None = None) -> DataFrame:
    """Fair Lloyd k-means: ``cluster, center, n_a, n_b, cost_a, cost_b``.

    The centres are saved after every step under ``state_dir`` (a fresh folder under
    the checkpoint folder by default); a run given the folder of an interrupted run
    resumes from its last saved step.
    """
    pts = labelled_ab(clean_points(spark, tables_dir)).select("point", "grp")
    store = km.StepStore(spark, state_dir or new_run_dir(spark, "fair_kmeans"))
    start = _centers(spark, tables_dir, set_id)
    with km.persisted(pts) as cached:
        return settled_audit(cached, km.fair_kmeans(cached, start, iterations, store)).select(FAIR_COLUMNS)


def fair_kmeans_default_seeding(spark: SparkSession, tables_dir: str, k: int = 4, iterations: int = 5,
                                seed: int = 0) -> DataFrame:
    """Fair Lloyd k-means seeded by k-means||: ``cluster, center, n_a, n_b, cost_a, cost_b``."""
    pts = labelled_ab(clean_points(spark, tables_dir)).select("point", "grp")
    with km.persisted(pts) as cached:
        seeds = kmeans_parallel_centers(cached, k, seed)
        return settled_audit(cached, km.fair_kmeans(cached, seeds, iterations)).select(FAIR_COLUMNS)


def fair_vs_standard(spark: SparkSession, tables_dir: str, set_id: int = 1, iterations: int = 5) -> DataFrame:
    """Standard against fair k-means from the same seeds on the A and B pickup points."""
    pts = labelled_ab(clean_points(spark, tables_dir)).select("point", "grp")
    return compare_clusterings(pts, _centers(spark, tables_dir, set_id), iterations)


def kmeans_k_sweep(spark: SparkSession, tables_dir: str, set_ids: tuple[int, ...] = (7, 1, 2, 3),
                   iterations: int = 5) -> DataFrame:
    """Per number of clusters: ``k, delta, cost_a, cost_b, phi`` after Lloyd k-means."""
    pts = labelled_ab(clean_points(spark, tables_dir)).select("point", "grp")
    starts = {str(sid): _centers(spark, tables_dir, sid) for sid in set_ids}
    with km.persisted(pts) as cached:
        found = scores(cached, {sid: km.kmeans_lloyd(cached, start, iterations) for sid, start in starts.items()})
    names = ["delta", "cost_a", "cost_b", "phi"]
    none = {"delta": None, "cost_a": 0.0, "cost_b": 0.0, "phi": 0.0}
    rows = [(len(start), *(found.get(sid, none)[c] for c in names)) for sid, start in starts.items()]
    return literal_frame(spark, rows, ["k", *names], ["int", *["double"] * 4])


# ---------------------------------------------------------------- point files


def ingest_point_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid points of the point files: ``line_id, file_name, line_no, point, grp``.

    Writes the points, the rejected lines (with ``reason``) and per-file counts of
    valid, rejected and blank lines as tables under ``out_dir``, and returns the
    written points.
    """
    out_dir = out_dir or new_run_dir(spark, "ingest_point_files")
    ing = ingest_point_lines(read_table(spark, tables_dir, "point_lines"))
    ing.lines.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ing.points.write.mode("overwrite").parquet(f"{out_dir}/points")
        ing.rejected.write.mode("overwrite").parquet(f"{out_dir}/rejected")
        ing.file_counts.write.mode("overwrite").parquet(f"{out_dir}/file_counts")
    finally:
        ing.lines.unpersist()
    return spark.read.parquet(f"{out_dir}/points")


def point_file_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per point file: ``file_name, n_valid, n_rejected, n_blank``."""
    return ingest_point_lines(read_table(spark, tables_dir, "point_lines")).file_counts


# Centre set of each point-file family.
FAMILY_CENTER_SETS = {"gps": 4, "ring": 5, "feat": 6}


def fairness_audit_by_file(spark: SparkSession, tables_dir: str,
                           family_sets: dict[str, int] | None = None) -> DataFrame:
    """Per point file: ``file_name, n_a, n_b, delta, phi`` under its family's centres.

    One pass: each point picks the centre set of its file's family inside the
    projection, so the lines are parsed once whatever the number of families. The points
    of a file of no known family, or of another dimension than its family's centres, are
    counted and have null costs.
    """
    family_sets = family_sets or FAMILY_CENTER_SETS
    pts = ingest_point_lines(read_table(spark, tables_dir, "point_lines")).points
    seeds = read_table(spark, tables_dir, "seed_centers")
    family = file_family()
    best = None
    for fam, sid in family_sets.items():
        centers = centers_of_set(seeds, sid)
        nearest = nearest_center(F.col("point"), centers)
        best = F.when(family == fam, nearest) if best is None else best.when(family == fam, nearest)
    assigned = pts.select("file_name", "grp", best["sq_dist"].alias("sq_dist"))
    return obj.cost_summary(assigned, by=["file_name"]).select("file_name", "n_a", "n_b", "delta", "phi")


def fair_vs_standard_ring(spark: SparkSession, tables_dir: str, set_id: int = 5, iterations: int = 5) -> DataFrame:
    """Standard against fair k-means on the pooled A and B points of the ring files."""
    pts = ingest_point_lines(read_table(spark, tables_dir, "point_lines")).points
    ring = labelled_ab(pts.where(F.col("file_name").startswith("ring_"))).select("point", "grp")
    return compare_clusterings(ring, _centers(spark, tables_dir, set_id), iterations)


def fair_vs_standard_generated(spark: SparkSession, tables_dir: str, k: int = 4, iterations: int = 5) -> DataFrame:
    """Standard against fair k-means on generated points, as many as there are clean pickups.

    A benchmark at the size of the real data, on points whose groups are known to lie apart.
    """
    n = max(2, clean_points(spark, tables_dir).count())
    points = generate_points(spark, n, k).withColumn("place", F.xxhash64("id"))
    return compare_clusterings(points.select("point", "grp"), init_centers(points, k, "first", order_col="place"), iterations)


def write_points_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None, seed: int = 0) -> DataFrame:
    """Write the A and B pickup points as shuffled headerless CSV text; return the lines.

    Lines are ``lat,lon,label`` with four decimals and can be read back with
    :func:`fairsketch.sources.point_files.read_point_files`.
    """
    out_dir = out_dir or new_run_dir(spark, "write_points_csv")
    pts = labelled_ab(clean_points(spark, tables_dir)).select("pickup_id", "point", "grp")
    write_csv_lines(points_as_csv_lines(pts, seed), f"{out_dir}/points_csv")
    return spark.read.text(f"{out_dir}/points_csv").select(F.col("value").alias("line"))

