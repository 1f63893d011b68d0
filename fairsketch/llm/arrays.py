"""Array functions that stay fast on long arrays, built from Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used inside other lambdas."""
    return F.transform(F.array(value), use)[0]


def _folded(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    step = lambda done, x: F.concat(done, F.array(merge(F.element_at(done, -1), x)))
    return F.aggregate(F.slice(values, F.lit(2), F.size(values)), F.slice(values, 1, 1), step)


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each element, all elements up to it merged, such as running totals.

    Appending to an array copies it. So the array is worked on in blocks of the square root of its
    length, and each block then takes in the total of those before.
    """

    def in_blocks(values: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(values))).cast("int")
        starts = F.sequence(F.lit(1), F.size(values), width)
        return F.transform(starts, lambda at: _folded(F.slice(values, at, width), merge))

    def joined(blocks: Column) -> Column:
        totals = _folded(F.transform(blocks, lambda b: F.element_at(b, -1)), merge)
        later = lambda b, before: F.transform(b, lambda x: merge(before, x))
        return let(totals, lambda t: F.flatten(F.transform(blocks, lambda b, i: F.when(i == 0, b).otherwise(later(b, F.get(t, i - 1))))))

    return let(values, lambda v: F.when(F.size(v) == 0, v).otherwise(let(in_blocks(v), joined)))
