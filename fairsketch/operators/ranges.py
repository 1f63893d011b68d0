"""Frequent items and ranges of item values, found in sketches of bounded size.

The values of 64-bit integers make a binary tree: a range of level v holds 2**v neighbouring
values, and two halves of the level below. A Count-Min sketch for each level counts its ranges.
A sketch never counts too little, so a range below the limit has no frequent range inside, and a
search from the top down looks at few ranges, however many distinct items there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairsketch.operators.sketches import count_min_build
from fairsketch.sources.params import SketchSpec

LEVELS = 64


def _with_ranges(freqs: DataFrame) -> DataFrame:
    """``level, range, freq`` of every item on every level."""
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level")
    return freqs.select(levels, "item", "freq").withColumn("range", F.call_function("shiftright", "item", "level"))


def range_sketches(freqs: DataFrame, spec: SketchSpec) -> DataFrame:
    """``level, row_id, bucket, counter``: a Count-Min sketch of the ranges of each level."""
    return count_min_build(_with_ranges(freqs), spec, "range", by=["level"], weight_col="freq")


def frequent_ranges(sketches: DataFrame, spec: SketchSpec, percent: int) -> list[tuple[int, int, int]]:
    """(level, range, estimate) of every range that the sketches give ``percent`` % of all items.

    The sketches have ``LEVELS`` x depth x width cells, whatever they count, and are searched
    as one array.
    """
    cells = np.zeros((LEVELS, spec.depth, spec.width), dtype=np.int64)
    for r in sketches.toLocalIterator():
        cells[r["level"], r["row_id"], r["bucket"]] = r["counter"]
    # Each item is counted once in every row.
    total = int(cells[0, 0].sum())
    bucket = lambda x, a, b: (a * x + b) % spec.prime % spec.width
    found, examined = [], [-1, 0] if total else []
    for level in range(LEVELS - 1, -1, -1):
        below = []
        for x in examined:
            estimate = min(int(cells[level, row, bucket(x, *ab)]) for row, ab in enumerate(spec.cm))
            if 100 * estimate >= percent * total:
                found.append((level, x, estimate))
                below += [2 * x, 2 * x + 1]
        examined = below
    return found


def exact_ranges(freqs: DataFrame, found: DataFrame) -> DataFrame:
    """Add ``freq``, the exact number of items, to each row of ``found`` (``level, range``)."""
    counts = _with_ranges(freqs).join(F.broadcast(found.select("level", "range")), ["level", "range"]).groupBy("level", "range").agg(F.sum("freq").alias("freq"))
    return found.join(counts, ["level", "range"], "left").withColumn("freq", F.coalesce("freq", F.lit(0)).cast("bigint"))
