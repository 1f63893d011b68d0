"""Imbalanced labelled points for fairness experiments, generated as a Spark job.

Group A forms K-1 tight clusters (standard deviation ``sigma_a``) centred on a circle of
radius ``radius`` at angles ``2*pi*j/(K-1)``; group B, ``max(1, floor(share * N))``
points, is one wide cloud (``sigma_b``) around the origin. The first ``N_A mod (K-1)``
A clusters get one extra point. Coordinates are drawn by Box-Muller from uniforms
hashed from ``(seed, id, axis)``, so the points do not depend on the partitioning and
are the same when a task reruns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def _uniform(seed: int, axis: int) -> Column:
    """A uniform double in (0, 1) from a hash of the seed, the row id and the axis."""
    h = F.xxhash64(F.lit(seed), F.col("id"), F.lit(axis))
    return (F.pmod(h, F.lit(2**53)).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def generate_points(spark: SparkSession, n: int, k: int, seed: int = 0, share: float = 0.1,
                    radius: float = 50.0, sigma_a: float = 1.0, sigma_b: float = 15.0,
                    partitions: int | None = None) -> DataFrame:
    """``id, point, grp, component``: ``n`` points, component K-1 being group B."""
    if k < 2:
        raise ValueError("k must be at least 2")
    if n < 2:
        raise ValueError("n must be at least 2")
    n_b = max(1, math.floor(share * n))
    n_a = n - n_b
    clusters = k - 1
    base, extra = divmod(n_a, clusters)
    cutoff = extra * (base + 1)
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    i = F.col("id")
    comp_a = F.when(i < cutoff, F.floor(i / F.lit(base + 1))).otherwise(
        F.lit(extra) + F.floor((i - F.lit(cutoff)) / F.lit(max(base, 1)))
    )
    component = F.when(i < n_a, comp_a).otherwise(F.lit(clusters)).cast("int")
    r = F.sqrt(F.lit(-2.0) * F.log(_uniform(seed, 0)))
    theta = F.lit(2 * math.pi) * _uniform(seed, 1)
    z0, z1 = r * F.cos(theta), r * F.sin(theta)
    angle = F.lit(2 * math.pi) * F.col("component") / F.lit(clusters)
    is_a = F.col("component") < clusters
    cx = F.when(is_a, F.lit(radius) * F.cos(angle)).otherwise(F.lit(0.0))
    cy = F.when(is_a, F.lit(radius) * F.sin(angle)).otherwise(F.lit(0.0))
    sigma = F.when(is_a, F.lit(sigma_a)).otherwise(F.lit(sigma_b))
    return ids.withColumn("component", component).select(
        "id",
        F.array(cx + sigma * z0, cy + sigma * z1).alias("point"),
        F.when(is_a, F.lit("A")).otherwise(F.lit("B")).alias("grp"),
        "component",
    )
