"""Small worked examples whose results follow by hand from the definitions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fairsketch.operators import frequency as fq
from fairsketch.operators.assignment import assign_clusters
from fairsketch.operators import objectives as obj
from fairsketch.operators import sketches as sk
from fairsketch.operators import words as wd
from fairsketch.operators.point_stats import COLUMN_DIMENSIONS, point_stats
from fairsketch.sources.params import SketchSpec
from fairsketch.sources.synthetic import generate_points


def points(spark, a, b, extra=()):
    rows = [([float(x) for x in p], "A") for p in a] + [([float(x) for x in p], "B") for p in b]
    rows += [([float(x) for x in p], g) for p, g in extra]
    return spark.createDataFrame(rows, "point array<double>, grp string")


def test_objectives_tie_and_empty_cluster(spark):
    pts = points(spark, [(1, 0), (5, 0), (9, 0)], [(10, 4)])
    centers = [[0, 0], [10, 0], [100, 100]]
    assigned = {tuple(r["point"]): (r["cluster"], r["sq_dist"]) for r in assign_clusters(pts, centers).collect()}
    assert assigned[(5.0, 0.0)] == (0, 25.0)
    assert obj.standard_objective(pts, centers).first()["delta"] == pytest.approx(10.75)
    fair = obj.fair_objective(pts, centers).first()
    assert (fair["cost_a"], fair["cost_b"], fair["phi"]) == pytest.approx((9.0, 16.0, 16.0))
    comp = sorted((r["cluster"], r["n_a"], r["n_b"]) for r in obj.cluster_composition(pts, centers).collect())
    assert comp == [(0, 2, 0), (1, 1, 1), (2, 0, 0)]


def test_other_labels_count_in_delta_only(spark):
    pts = points(spark, [(1, 0)], [(3, 0)], extra=[((2, 0), "C"), ((4, 0), None)])
    centers = [[0, 0]]
    counts = obj.group_counts(pts).first()
    assert (counts["n"], counts["n_a"], counts["n_b"]) == (2, 1, 1)
    assert obj.standard_objective(pts, centers).first()["delta"] == pytest.approx((1 + 9 + 4 + 16) / 4)
    costs = {r["grp"]: (r["n"], r["cost"]) for r in obj.group_costs(pts, centers).collect()}
    assert costs[None] == (1, 16.0) and costs["C"] == (1, 4.0)


# Sketch worked example: p = 8191, D = 2, W = 4; items 1 (x5), 2 (x3), 5 (x3), 8192 (x1).
SPEC = SketchSpec(15, 2, 4, 8191, ((1, 0), (5000, 7)), ((1, 0), (5000, 7)), ((1, 0), (1, 1)))


@pytest.fixture
def sketch_items(spark):
    vals = [1] * 5 + [2] * 3 + [5] * 3 + [8192]
    return spark.createDataFrame([(v,) for v in vals], "item bigint")


def dense(cells, depth, width):
    m = [[0] * width for _ in range(depth)]
    for r in cells.collect():
        m[r["row_id"]][r["bucket"]] = r["counter"]
    return m


def test_sketch_cells(sketch_items):
    assert dense(sk.count_min_build(sketch_items, SPEC), 2, 4) == [[0, 9, 3, 0], [3, 0, 3, 6]]
    assert dense(sk.count_sketch_build(sketch_items, SPEC), 2, 4) == [[0, -9, 3, 0], [-3, 0, 3, 6]]


def test_sketch_estimates_and_errors(spark, sketch_items):
    sketch = sk.build_sketches(sketch_items, [SPEC])
    est = {r["item"]: (r["freq"], r["est_cm"], r["est_cs"]) for r in
           sk.estimate_frequencies(fq.item_frequencies(sketch_items), sketch, [SPEC]).collect()}
    assert est == {1: (5, 6, 7.5), 2: (3, 3, 3.0), 5: (3, 3, 6.0), 8192: (1, 6, 7.5)}
    heavy = fq.heavy_hitters(sketch_items, 2)
    assert sorted(r["item"] for r in heavy.collect()) == [1, 2, 5]
    err = sk.relative_errors(sk.estimate_frequencies(heavy, sketch, [SPEC]), by=[]).first()
    assert err["avg_rel_err_cm"] == pytest.approx(1 / 15)
    assert err["avg_rel_err_cs"] == pytest.approx(0.5)


def test_threshold_takes_the_crossing_batch_whole(spark):
    rows = [(b, i) for b, n in ((0, 4), (2, 4), (3, 4)) for i in range(n)]
    items = spark.createDataFrame(rows, "batch_id bigint, item bigint")
    assert fq.take_until(items, 6).count() == 8
    assert fq.take_until(items, 4).count() == 4
    assert fq.take_until(items, 100).count() == 12


def test_words_with_empty_words(spark):
    docs = spark.createDataFrame([(1, "a bb a"), (2, "bb  Bb"), (3, "")], "doc_id bigint, text string")
    counts = {r["word"]: r["freq"] for r in wd.word_count(docs).collect()}
    assert counts == {"a": 2, "bb": 2, "Bb": 1, "": 2}
    salted = {r["word"]: r["freq"] for r in wd.word_count_salted(docs, 3).collect()}
    assert salted == counts
    stats = wd.corpus_stats(docs).first()
    assert (stats["n_docs"], stats["n_words"]) == (3, 4)
    assert stats["avg_word_len"] == pytest.approx(1.25)


@pytest.mark.parametrize("n,k,sizes", [(105, 4, [32, 32, 31, 10]), (5, 2, [4, 1])])
def test_generator_sizes(spark, n, k, sizes):
    pts = generate_points(spark, n, k, seed=1, partitions=3)
    got = {r["component"]: r["count"] for r in pts.groupBy("component").count().collect()}
    assert [got[j] for j in range(k)] == sizes
    b = pts.where(F.col("grp") == "B").count()
    assert b == sizes[-1]


def test_generator_does_not_depend_on_partitioning(spark):
    one = sorted((r["id"], tuple(r["point"])) for r in generate_points(spark, 50, 3, seed=7, partitions=1).collect())
    many = sorted((r["id"], tuple(r["point"])) for r in generate_points(spark, 50, 3, seed=7, partitions=7).collect())
    assert one == many
    assert all(math.isfinite(v) for _, p in one for v in p)


def test_threshold_crosses_inside_a_later_block(spark):
    from fairsketch.operators.frequency import threshold_batch, threshold_batch_id

    sizes = spark.createDataFrame([(b, 1) for b in range(0, 50)], "batch_id bigint, n bigint")
    for t, want in ((1, 0), (7, 6), (8, 7), (50, 49), (51, None)):
        got = threshold_batch(sizes, t, block=4).first()["last_batch"]
        assert got == want, t
        assert threshold_batch_id(sizes, t, block=4) == want, t


def test_audit_and_comparison_operators(spark):
    from fairsketch.operators.audit import clustering_audit, compare_clusterings, init_centers

    pts = points(spark, [(0, 0), (0, 1), (10, 0), (10, 1)], [(5, 5), (5, 6)])
    start = init_centers(pts.withColumn("id", F.monotonically_increasing_id()), 2, method="first")
    assert start == [[0.0, 0.0], [0.0, 1.0]]
    audit = clustering_audit(pts, 2, 3, init=[[0.0, 0.0], [10.0, 0.0]]).collect()
    assert sum(r["n_a"] for r in audit) == 4 and audit[0]["n"] == 6
    rows = {r["method"]: r for r in compare_clusterings(pts, [[0.0, 0.0], [10.0, 0.0]], 2).collect()}
    assert set(rows) == {"standard", "fair"}
    assert all((r["n_a"], r["n_b"]) == (4, 2) for r in rows.values())
    assert all(r["phi"] == max(r["cost_a"], r["cost_b"]) for r in rows.values())


def test_empty_inputs_give_nulls_not_errors(spark):
    pts = spark.createDataFrame([], "point array<double>, grp string")
    assert obj.standard_objective(pts, [[0.0, 0.0]]).first()["delta"] is None
    fair = obj.fair_objective(pts, [[0.0, 0.0]]).first()
    assert (fair["cost_a"], fair["cost_b"], fair["phi"]) == (0.0, 0.0, 0.0)
    comp = obj.cluster_composition(pts, [[0.0, 0.0], [1.0, 1.0]]).collect()
    assert sorted((r["cluster"], r["n_a"], r["n_b"]) for r in comp) == [(0, 0, 0), (1, 0, 0)]
    items = spark.createDataFrame([], "batch_id bigint, item bigint")
    summary = fq.item_summary(items).first()
    assert (summary["n_items"], summary["n_distinct"], summary["max_item"]) == (0, 0, None)
    assert fq.heavy_hitters(items, 3).count() == 0
    assert fq.take_until(items, 5).count() == 0
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    stats = wd.corpus_stats(docs).first()
    assert (stats["n_docs"], stats["n_words"], stats["avg_word_len"]) == (0, 0, None)


def test_fewer_items_than_k_returns_all(spark):
    items = spark.createDataFrame([(1,), (1,), (2,)], "item bigint")
    assert sorted(r["item"] for r in fq.heavy_hitters(items, 10).collect()) == [1, 2]
    with pytest.raises(ValueError):
        fq.heavy_hitters(items, 0)


def test_lines_of_any_width(spark):
    """A line may have thousands of coordinates."""
    from fairsketch.sources.point_files import ingest_point_lines

    wide = ",".join(["1.5"] * 10_000)
    rows = [(1, "f", 1, wide + ",A"), (2, "f", 2, wide + ",x,B"), (3, "f", 3, "1,A")]
    out = ingest_point_lines(spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string"))
    assert [(r.line_id, len(r.point), r.grp) for r in out.points.collect()] == [(1, 10_000, "A")]
    assert {r.line_id: r.reason for r in out.rejected.collect()} == {2: "non_numeric_coordinate", 3: "dimension_mismatch"}


def test_document_frequency_counts_a_document_once_per_word(spark):
    docs = spark.createDataFrame([(1, "a b a"), (2, "a"), (3, ""), (4, None)], "doc_id int, text string")
    got = {tuple(r) for r in wd.word_document_frequency(docs).collect()}
    assert {r for r in got if r[0]} == {("a", 2, 3), ("b", 1, 1)}


@pytest.mark.parametrize("dim", [2, COLUMN_DIMENSIONS, COLUMN_DIMENSIONS + 1, 300])
def test_point_stats_at_any_dimension(spark, dim):
    # x and x + 2 in every coordinate: mean x + 1, each point at squared distance dim from it
    rows = [("g", [1e6 + t for t in range(dim)]), ("g", [1e6 + t + 2.0 for t in range(dim)]), ("h", [5.0] * dim)]
    df = spark.createDataFrame(rows, "grp string, point array<double>")
    got = {r["grp"]: r for r in point_stats(df, ["grp"], dim).collect()}
    assert got["g"]["n"] == 2 and got["g"]["mean"] == pytest.approx([1e6 + t + 1 for t in range(dim)])
    assert got["g"]["sse"] == pytest.approx(2 * dim) and got["h"]["sse"] == 0
    assert point_stats(df, ["grp"], dim, scatter=False).columns == ["grp", "n", "mean"]


def test_error_over_all_items_is_the_mean_of_their_errors(spark, sketch_items):
    freqs = fq.item_frequencies(sketch_items)
    sketch = sk.build_sketches(freqs, [SPEC], weight_col="freq")
    rows = sk.estimate_frequencies(freqs, sketch, [SPEC]).collect()
    got = sk.errors_over_all_items(freqs, sketch, [SPEC]).first()
    assert got["n"] == len(rows)
    for role in ("cm", "cs"):
        want = sum(abs(r["freq"] - r[f"est_{role}"]) / r["freq"] for r in rows) / len(rows)
        assert got[f"avg_rel_err_{role}"] == pytest.approx(want)
