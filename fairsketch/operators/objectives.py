"""Clustering objectives and fairness audits under given centres.

With ``cost(u) = min_i ||u - c_i||^2``:

* ``delta`` is the mean cost over all points (the k-means objective);
* ``cost_a`` and ``cost_b`` are the mean costs of the points of groups A and B;
* ``phi = max(cost_a, cost_b)`` is the fair objective; an absent group costs 0.

Points carry ``point array<double>`` and a label column ``grp``; labels other than the
two groups (and nulls) count in ``delta`` only. Every function is one pass over the
points: an assignment projection and one aggregation with map-side combining.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.operators.assignment import assign_clusters
from fairsketch.operators.point_stats import point_stats
from fairsketch.sources.literals import literal_frame
from fairsketch.workspace import written

Centers = Sequence[Sequence[float]]


def _is(label: str, grp_col: str = "grp") -> Column:
    return F.coalesce(F.col(grp_col) == F.lit(label), F.lit(False))


def group_cost_columns(label_a: str = "A", label_b: str = "B", absent: float | None = 0.0,
                       grp_col: str = "grp") -> list[Column]:
    """Aggregate columns ``n_a, n_b, cost_a, cost_b`` over assigned points.

    ``absent`` is the cost reported for a group with no points (0, or None for null). A
    group whose points all lack a cost has a null one.
    """
    def mean_cost(label: str) -> Column:
        avg = F.avg(F.when(_is(label, grp_col), F.col("sq_dist")))
        if absent is None:
            return avg
        return F.coalesce(avg, F.when(F.count_if(_is(label, grp_col)) == 0, F.lit(float(absent))))

    return [
        F.count_if(_is(label_a, grp_col)).alias("n_a"),
        F.count_if(_is(label_b, grp_col)).alias("n_b"),
        mean_cost(label_a).alias("cost_a"),
        mean_cost(label_b).alias("cost_b"),
    ]


def phi_column() -> Column:
    return F.greatest(F.col("cost_a"), F.col("cost_b")).alias("phi")


def group_counts(points: DataFrame, label_a: str = "A", label_b: str = "B", grp_col: str = "grp") -> DataFrame:
    """One row ``n, n_a, n_b``; other and null labels are in none of them."""
    return points.agg(
        F.count_if(_is(label_a, grp_col)).alias("n_a"),
        F.count_if(_is(label_b, grp_col)).alias("n_b"),
    ).select((F.col("n_a") + F.col("n_b")).alias("n"), "n_a", "n_b")


def points_of_group(points: DataFrame, label: str, grp_col: str = "grp") -> DataFrame:
    """The points whose label equals ``label`` exactly (case-sensitive)."""
    return points.where(_is(label, grp_col))


def standard_objective(points: DataFrame, centers: Centers) -> DataFrame:
    """One row ``delta``: mean cost over all points; null without points."""
    return assign_clusters(points, centers).agg(F.avg("sq_dist").alias("delta"))


def group_costs(points: DataFrame, centers: Centers, grp_col: str = "grp") -> DataFrame:
    """``grp, n, cost`` per distinct label, null included as its own row."""
    return assign_clusters(points, centers).groupBy(grp_col).agg(
        F.count("*").alias("n"), F.avg("sq_dist").alias("cost")
    )


def fair_objective(points: DataFrame, centers: Centers, label_a: str = "A", label_b: str = "B") -> DataFrame:
    """One row ``cost_a, cost_b, phi``; an empty group costs 0."""
    return (
        assign_clusters(points, centers)
        .agg(*group_cost_columns(label_a, label_b))
        .select("cost_a", "cost_b", phi_column())
    )


def centers_frame(spark: SparkSession, centers: Centers) -> DataFrame:
    """``cluster int, center array<double>`` from a driver-side list of centres."""
    return literal_frame(
        spark, [(i, [float(v) for v in c]) for i, c in enumerate(centers)], ["cluster", "center"],
        ["int", "array<double>"],
    )


def cluster_composition(points: DataFrame, centers: Centers, label_a: str = "A", label_b: str = "B") -> DataFrame:
    """``cluster, center, n_a, n_b`` for every centre, empty clusters included.

    The per-cluster counts have at most K rows, so the left join from the K centres
    is a join of two tiny tables.
    """
    counts = assign_clusters(points, centers).groupBy("cluster").agg(
        F.count_if(_is(label_a)).alias("n_a"), F.count_if(_is(label_b)).alias("n_b")
    )
    spark = points.sparkSession
    return (
        centers_frame(spark, centers)
        .join(counts, "cluster", "left")
        .select(
            "cluster",
            "center",
            F.coalesce("n_a", F.lit(0)).cast("bigint").alias("n_a"),
            F.coalesce("n_b", F.lit(0)).cast("bigint").alias("n_b"),
        )
    )


def cluster_group_stats(points: DataFrame, centers: Centers, grp_col: str = "grp") -> DataFrame:
    """``cluster, grp, n, mean, sse`` per (cluster, label) pair with points.

    ``sse`` is the sum of squared distances to the pair's mean. Points that have no cluster
    are left out.
    """
    assigned = assign_clusters(points, centers).where(F.col("cluster").isNotNull())
    return point_stats(assigned, ["cluster", grp_col], len(centers[0]))


def cluster_fairness_profile(points: DataFrame, centers: Centers, label_a: str = "A", label_b: str = "B") -> DataFrame:
    """Per centre: ``alpha, beta, mu_a, mu_b, ell, sse_a, sse_b``.

    ``alpha`` (``beta``) is the cluster's share of all A (B) points; ``mu_a``, ``mu_b``
    the group means in the cluster, or the centre when the group is absent; ``ell`` the
    Euclidean distance between them; ``sse_a``, ``sse_b`` each group's scatter around
    its mean. Only A and B points are used. The heavy work is one aggregation to at
    most 2K rows; the shares and the per-cluster pivot run on those rows.
    """
    stats = cluster_group_stats(points.where(F.col("grp").isin(label_a, label_b)), centers)
    by_cluster = stats.groupBy("cluster").agg(
        *[
            F.max(F.when(F.col("grp") == g, F.col(c))).alias(f"{c}_{s}")
            for g, s in ((label_a, "a"), (label_b, "b"))
            for c in ("n", "mean", "sse")
        ]
    )
    spark = points.sparkSession
    prof = centers_frame(spark, centers).join(by_cluster, "cluster", "left")
    tot_a = F.sum(F.coalesce("n_a", F.lit(0))).over(_everything())
    tot_b = F.sum(F.coalesce("n_b", F.lit(0))).over(_everything())
    mu_a = F.coalesce("mean_a", "center")
    mu_b = F.coalesce("mean_b", "center")
    ell = F.sqrt(
        F.aggregate(F.zip_with(mu_a, mu_b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)
    )
    return prof.select(
        "cluster",
        F.try_divide(F.coalesce("n_a", F.lit(0)), tot_a).alias("alpha"),
        F.try_divide(F.coalesce("n_b", F.lit(0)), tot_b).alias("beta"),
        mu_a.alias("mu_a"),
        mu_b.alias("mu_b"),
        ell.alias("ell"),
        F.coalesce("sse_a", F.lit(0.0)).alias("sse_a"),
        F.coalesce("sse_b", F.lit(0.0)).alias("sse_b"),
    )


def _everything():
    from pyspark.sql import Window

    return Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def farthest_points(points: DataFrame, centers: Centers, k: int, keep: Sequence[str] = ("pickup_id", "grp")) -> DataFrame:
    """Points whose cost is at least the k-th largest cost (ties can give more rows).

    The costs are written once. The threshold is a scalar subquery over a bounded top-k of
    them, so no task ever holds more than k costs of another task.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    assigned = written(assign_clusters(points, centers).select(*keep, "cluster", "sq_dist"), "point_costs")
    kth = assigned.select("sq_dist").orderBy(F.desc("sq_dist")).limit(k).agg(F.min("sq_dist"))
    return assigned.where(F.col("sq_dist") >= kth.scalar())


def cost_summary(assigned: DataFrame, by: Sequence[str | Column] = (), absent: float | None = 0.0,
                 label_a: str = "A", label_b: str = "B") -> DataFrame:
    """Per key: ``n_a, n_b, cost_a, cost_b, delta, phi`` over already assigned points."""
    aggs = [*group_cost_columns(label_a, label_b, absent), F.avg("sq_dist").alias("delta")]
    grouped = assigned.groupBy(*by) if by else assigned
    out = grouped.agg(*aggs)
    return out.withColumn("phi", F.greatest("cost_a", "cost_b"))


def cluster_audit(points: DataFrame, centers: Centers, label_a: str = "A", label_b: str = "B") -> DataFrame:
    """Per centre ``cluster, center, n_a, n_b`` with the totals ``n, delta, cost_a,
    cost_b, phi`` repeated on every row.

    One assignment pass and one aggregation to at most K rows; the totals are sums
    over those K rows.
    """
    sq = F.col("sq_dist")
    per_cluster = assign_clusters(points, centers).groupBy("cluster").agg(
        F.count_if(_is(label_a)).alias("n_a"),
        F.count_if(_is(label_b)).alias("n_b"),
        F.sum(F.when(_is(label_a), sq)).alias("_sa"),
        F.sum(F.when(_is(label_b), sq)).alias("_sb"),
        F.sum(sq).alias("_s"),
        F.count("*").alias("_n"),
    )
    w = _everything()
    rows = centers_frame(points.sparkSession, centers).join(per_cluster, "cluster", "left")
    n_a = F.coalesce("n_a", F.lit(0)).cast("bigint")
    n_b = F.coalesce("n_b", F.lit(0)).cast("bigint")
    tot_a = F.sum(n_a).over(w)
    tot_b = F.sum(n_b).over(w)
    cost_a = F.coalesce(F.try_divide(F.sum("_sa").over(w), tot_a), F.lit(0.0))
    cost_b = F.coalesce(F.try_divide(F.sum("_sb").over(w), tot_b), F.lit(0.0))
    return rows.select(
        "cluster",
        "center",
        n_a.alias("n_a"),
        n_b.alias("n_b"),
        (tot_a + tot_b).alias("n"),
        F.try_divide(F.sum("_s").over(w), F.sum("_n").over(w)).alias("delta"),
        F.when(tot_a > 0, cost_a).otherwise(F.lit(0.0)).alias("cost_a"),
        F.when(tot_b > 0, cost_b).otherwise(F.lit(0.0)).alias("cost_b"),
    ).withColumn("phi", F.greatest("cost_a", "cost_b"))
