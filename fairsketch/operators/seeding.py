"""Starting centres for k-means: deterministic first-k, and randomized k-means||."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_k_centers(points: DataFrame, k: int, order_col: str = "pickup_id") -> DataFrame:
    """``cluster, <order_col>, center``: the points of the k lowest ids, in id order.

    A bounded top-k (each task keeps its k smallest ids); two seeds may coincide in
    value. With fewer than k points, all of them.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    firsts = points.select(order_col, "point").orderBy(order_col).limit(k)
    from pyspark.sql import Window

    w = Window.orderBy(order_col)
    return firsts.select(
        (F.row_number().over(w) - 1).cast("int").alias("cluster"),
        order_col,
        F.col("point").alias("center"),
    )


def kmeans_parallel_centers(points: DataFrame, k: int, seed: int = 0, init_steps: int = 2) -> list[list[float]]:
    """Centres chosen by Spark ML's k-means|| seeding, with no Lloyd iterations."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    if k < 2:
        row = points.select("point").limit(1).collect()
        return [list(map(float, row[0]["point"]))] if row else []
    feats = points.select(array_to_vector("point").alias("features"))
    model = KMeans(k=k, maxIter=0, seed=seed, initMode="k-means||", initSteps=init_steps).fit(feats)
    return [[float(v) for v in c] for c in model.clusterCenters()]


def kmeans_ml(points: DataFrame, k: int, max_iter: int, seed: int = 0, tol: float = 1e-4) -> list[list[float]]:
    """Standard k-means as Spark ML trains it: k-means|| seeding, at most ``max_iter``
    Lloyd iterations, stopping early when no centre moves more than ``tol``.

    One cluster, which Spark ML doesn't take, has the mean of all points as its centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer

    if k == 1:
        mean = points.select(Summarizer.mean(array_to_vector("point")).alias("mean")).first()["mean"]
        return [[float(v) for v in mean]]
    feats = points.select(array_to_vector("point").alias("features"))
    model = KMeans(k=k, maxIter=max_iter, seed=seed, tol=tol).fit(feats)
    return [[float(v) for v in c] for c in model.clusterCenters()]
