"""Squared Euclidean distances and nearest-centre selection as column expressions.

Centres are small (K centres of dimension d) and are inlined as literals, so the
assignment of a point is a narrow projection with no join and no shuffle. For small
K x d the distance is unrolled into plain arithmetic, which stays inside whole-stage
code generation; larger centre sets use array higher-order functions instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this many centre coordinates the unrolled expression would exceed the
# generated-method size limit, so the array form is used.
UNROLL_LIMIT = 512


def coordinates(point: Column, dim: int) -> list[Column]:
    """The first ``dim`` coordinates of an ``array<double>`` column."""
    return [point[t] for t in range(dim)]


def squared_distance(coords: Sequence[Column], center: Sequence[float]) -> Column:
    """Sum over coordinates of ``(x_t - c_t)^2``, summed in coordinate order."""
    total = None
    for x, c in zip(coords, center, strict=True):
        diff = x - F.lit(float(c))
        term = diff * diff
        total = term if total is None else total + term
    return total


def nearest_center(point: Column, centers: Sequence[Sequence[float]]) -> Column:
    """``struct<sq_dist double, cluster int>`` of the nearest centre; null for a point that
    is null or has another number of coordinates than the centres.

    Ties go to the lowest cluster id: structs compare field by field, so the least
    ``(sq_dist, cluster)`` pair wins.
    """
    if not centers:
        raise ValueError("at least one centre is needed")
    dim = len(centers[0])
    if any(len(c) != dim for c in centers):
        raise ValueError("all centres must have the same dimension")
    if len(centers) * dim <= UNROLL_LIMIT:
        coords = coordinates(point, dim)
        pairs = [
            F.struct(squared_distance(coords, c).alias("sq_dist"), F.lit(i).alias("cluster"))
            for i, c in enumerate(centers)
        ]
        return F.when(F.size(point) == dim, pairs[0] if len(pairs) == 1 else F.least(*pairs))
    table = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centers])
    return F.when(F.size(point) == dim, nearest_in(point, table))


def nearest_in(point: Column, centers: Column) -> Column:
    """``struct<sq_dist double, cluster int>`` of the nearest centre in a column of centres.

    ``centers`` is an array of points with as many coordinates as ``point``; the lowest place in
    it wins ties.
    """
    squares = lambda c: F.zip_with(point, c, lambda x, y: (x - y) * (x - y))
    distance = lambda c: F.aggregate(squares(c), F.lit(0.0), lambda total, v: total + v)
    return F.array_min(F.transform(centers, lambda c, i: F.struct(distance(c).alias("sq_dist"), i.alias("cluster"))))
