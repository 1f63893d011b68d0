"""Train-and-audit compositions: a clustering's fairness report, standard against fair."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fairsketch.operators import kmeans as km
from fairsketch.operators import objectives as obj
from fairsketch.operators.assignment import nearest_sq_dist
from fairsketch.operators.seeding import first_k_centers, kmeans_ml, kmeans_parallel_centers
from fairsketch.sources.literals import literal_frame

Centers = list[list[float]]


def init_centers(points: DataFrame, k: int, method: str = "k-means||", seed: int = 0,
                 order_col: str = "id") -> Centers:
    """Starting centres: ``"k-means||"`` (randomized, Spark ML) or ``"first"`` (the points
    of the k lowest ``order_col`` values)."""
    if method == "first":
        return [list(map(float, r["center"])) for r in first_k_centers(points, k, order_col).orderBy("cluster").collect()]
    if method == "k-means||":
        return kmeans_parallel_centers(points, k, seed)
    raise ValueError("method is 'k-means||' or 'first'")


def kmeans(points: DataFrame, k: int, max_iter: int, init: Centers | None = None, seed: int = 0) -> Centers:
    """Standard k-means ignoring groups.

    With ``init``, exactly ``max_iter`` Lloyd steps from those centres; without, Spark
    ML's k-means (k-means|| seeding, at most ``max_iter`` iterations, tolerance 1e-4).
    """
    if init is not None:
        return km.kmeans_lloyd(points, init, max_iter)
    return kmeans_ml(points, k, max_iter, seed)


def clustering_audit(points: DataFrame, k: int, max_iter: int, init: Centers | None = None,
                     seed: int = 0) -> DataFrame:
    """Train k-means and report ``cluster, center, n_a, n_b, n, delta, phi``."""
    with km.persisted(points) as cached:
        return settled_audit(cached, kmeans(cached, k, max_iter, init, seed)).select("cluster", "center", "n_a", "n_b", "n", "delta", "phi")


def settled_audit(points: DataFrame, centers: Centers) -> DataFrame:
    """The audit of each cluster (see ``cluster_audit``), worked out now while the points are at hand.

    It has a row per centre.
    """
    audit = obj.cluster_audit(points, centers)
    return points.sparkSession.createDataFrame(audit.collect(), audit.schema)


def scores(points: DataFrame, candidates: dict[str, Centers]) -> dict[str, Row]:
    """The costs of ``points`` under each named set of centres, worked out in one pass."""
    costs = [
        F.struct(F.lit(name).alias("name"), nearest_sq_dist(F.col("point"), centers).alias("sq_dist"))
        for name, centers in candidates.items()
    ]
    found = obj.cost_summary(points.select("grp", F.inline(F.array(*costs))), by=["name"]).collect()
    return {r["name"]: r for r in found}


def compare_clusterings(points: DataFrame, start: Centers, iterations: int) -> DataFrame:
    """Two rows, ``standard`` and ``fair``: ``method, n_a, n_b, cost_a, cost_b, phi``.

    Both runs start from the same centres and take exactly ``iterations`` steps.
    """
    with km.persisted(points) as cached:
        found = scores(cached, {
            "standard": km.kmeans_lloyd(cached, start, iterations),
            "fair": km.fair_kmeans(cached, start, iterations),
        })
    names = ["n_a", "n_b", "cost_a", "cost_b", "phi"]
    none = dict(zip(names, (0, 0, 0.0, 0.0, 0.0), strict=True))
    rows = [(method, *(found.get(method, none)[c] for c in names)) for method in ("standard", "fair")]
    return literal_frame(points.sparkSession, rows, ["method", *names], ["string", "bigint", "bigint", "double", "double", "double"])
