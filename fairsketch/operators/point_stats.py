"""Size, mean and scatter of groups of points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Up to this dimension every coordinate has aggregate columns of its own, which Spark
#: compiles; beyond it, whole vectors are summarized.
COLUMN_DIMENSIONS = 32


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + v)


def point_stats(points: DataFrame, keys: Sequence[str], dim: int | None, scatter: bool = True) -> DataFrame:
    """``*keys, n, mean`` and, with ``scatter``, ``sse`` of each group of points of ``dim`` coordinates.

    Without ``dim``, each group may have a number of its own.

    ``sse`` is the sum of squared distances to the mean, from the coordinates' variances, so
    tight data far from the origin keeps its digits.
    """
    groups = points.groupBy(*keys)
    n = F.count("*").alias("n")
    if dim is None or dim > COLUMN_DIMENSIONS:
        metrics = ["mean", "variance"] if scatter else ["mean"]
        found = groups.agg(n, Summarizer.metrics(*metrics).summary(array_to_vector(F.col("point"))).alias("_s"))
        mean = vector_to_array(F.col("_s.mean"))
        sse = (F.col("n") - 1) * _total(vector_to_array(F.col("_s.variance"))) if scatter else None
    else:
        coordinates = [F.col("point")[t] for t in range(dim)]
        variances = [F.var_pop(x).alias(f"_v{t}") for t, x in enumerate(coordinates)] if scatter else []
        found = groups.agg(n, *[F.avg(x).alias(f"_m{t}") for t, x in enumerate(coordinates)], *variances)
        mean = F.array(*[F.col(f"_m{t}") for t in range(dim)])
        sse = F.col("n") * _total(F.array(*[F.col(f"_v{t}") for t in range(dim)])) if scatter else None
    return found.select(*keys, "n", mean.alias("mean"), *([sse.alias("sse")] if scatter else []))
