"""Ranks of rows within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairsketch.workspace import written

_PLACE_BITS = 33


def ranked(df: DataFrame, by: str, order: Sequence[str], name: str = "ranks") -> DataFrame:
    """Add rank (from 0, by ``order``) and total of each row's group ``by``, both long.

    ``by`` has no nulls; in ``order`` nulls come first. Rows are sorted over the whole cluster,
    so a group may span any number of tasks; only the number of its rows in each task is
    summed in order. ``df`` is read twice and should be cheap to read.
    """
    placed = df.repartitionByRange(by, *order).sortWithinPartitions(by, *order)
    placed = written(placed.withColumn("_place", F.monotonically_increasing_id()), name)
    # The id's upper bits name the task, the lower ones count its rows.
    task = F.shiftright("_place", _PLACE_BITS).alias("_task")
    spans = placed.groupBy(by, task).agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
    group = Window.partitionBy(by)
    before = F.sum("_n").over(group.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.select(
        by, "_task", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(group).alias("total"),
    )
    joined = placed.withColumn("_task", task).join(written(spans, f"{name}_spans"), [by, "_task"])
    return joined.select(*df.columns, (F.col("_place") + F.col("_shift")).alias("rank"), "total")
