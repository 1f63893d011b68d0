"""Nearest-centre assignment: a narrow projection that holds the centres."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairsketch.functions.geometry import nearest_center


def assign_clusters(points: DataFrame, centers: Sequence[Sequence[float]], point_col: str = "point") -> DataFrame:
    """Add ``cluster int`` and ``sq_dist double`` (the point's cost) to every point.

    The cluster is the centre at least squared Euclidean distance, the lowest id on
    ties. Both are null for a point with another number of coordinates than the centres:
    averages leave it out, counts of points don't. No shuffle: every task evaluates the distances of its own rows.
    """
    best = nearest_center(F.col(point_col), centers)
    return points.withColumn("_best", best).select(
        *[F.col(c) for c in points.columns],
        F.col("_best.cluster").cast("int").alias("cluster"),
        F.col("_best.sq_dist").alias("sq_dist"),
    )


def nearest_cluster(point: Column, centers: Sequence[Sequence[float]]) -> Column:
    """The ``cluster`` that :func:`assign_clusters` gives a point, without its distance.

    Made for repeated passes over many points: NumPy compares whole Arrow batches with all
    centres, which takes a fraction of the time of an expression for each point.
    """
    return _nearest(point, centers, "int", "int32", lambda distances: distances.argmin(axis=0))


def nearest_sq_dist(point: Column, centers: Sequence[Sequence[float]]) -> Column:
    """The ``sq_dist`` that :func:`assign_clusters` gives a point, found like :func:`nearest_cluster`."""
    cost = _nearest(point, centers, "double", "float64", lambda distances: distances.min(axis=0))
    # A point that lacks a coordinate has no distance.
    return F.when(~F.exists(point, lambda x: x.isNull()), cost)


def _nearest(point: Column, centers: Sequence[Sequence[float]], returns: str, dtype: str,
             pick: Callable[[np.ndarray], np.ndarray]) -> Column:
    """What ``pick`` makes of the squared distances, a row for each centre and a column for each point."""
    places = np.array(centers, dtype="float64")
    dim = places.shape[1]

    # Workers need not have this package, so the function uses nothing else of it.
    @F.arrow_udf(returns)
    def nearest(points: pa.Array) -> pa.Array:
        fits = pc.fill_null(pc.equal(pc.list_value_length(points), dim), False)
        known = points.filter(fits).flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
        distances = np.zeros((len(places), len(known)))
        for t in range(dim):
            distances += (known[:, t] - places[:, t, None]) ** 2
        fits = fits.to_numpy(zero_copy_only=False)
        found = np.zeros(len(points), dtype=dtype)
        found[fits] = pick(distances)
        return pa.array(found, mask=~fits)

    return nearest(point)
