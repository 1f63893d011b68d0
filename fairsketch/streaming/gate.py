"""Admit whole feed batches while fewer than T items precede them, across micro-batches.

The feed's ``batch_id`` says in which delivery batch a row arrived. A batch is admitted
when fewer than T valid items lie in smaller batch ids, so the batch that crosses T is
taken whole. Batch ids may arrive in any order, and a batch may straddle micro-batches.

The gate keeps the number of items of each batch id. From one micro-batch (epoch) to the
next, the last batch to admit can only move to a smaller id, because items are only added.
So an epoch admits what the counts so far allow, and readers of the admitted rows apply
the final limit (``admitted``). Batches beyond the limit are forgotten, so there are never
more than T counts. Each epoch writes them to ``<state>/sizes/epoch=<id>``; after a restart
those of the latest earlier epoch are read back, so a replayed epoch decides the same.

Consumers receive the admitted valid items of every micro-batch with its epoch id, write
their own per-epoch tables and keep the batch id in them. When the source is known to
deliver batch ids in ascending order, ``done`` is set as soon as an id beyond the limit has
arrived, and the runner stops the query.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.operators.frequency import threshold_batch_id
from fairsketch.sources.literals import literal_frame
from fairsketch.sources.tables import spread
from fairsketch.streaming.sinks import EpochTable

Consumer = Callable[[DataFrame, int], None]


def _up_to(rows: DataFrame, last: int | None) -> DataFrame:
    return rows if last is None else rows.where(F.col("batch_id") <= last)


class ThresholdGate:
    def __init__(self, spark: SparkSession, state_dir: str, threshold: int, consumers: Sequence[Consumer],
                 ordered: bool = False):
        if threshold < 1:
            raise ValueError("threshold must be at least 1")
        self.spark = spark
        self.threshold = threshold
        self.consumers = list(consumers)
        self.ordered = ordered
        self.sizes = EpochTable(spark, f"{state_dir}/sizes")
        self.skipped = EpochTable(spark, f"{state_dir}/skipped_lines", "n bigint")
        self.done = False

    def admitted(self, rows: DataFrame) -> DataFrame:
        """The rows, of those that consumers have written, whose batch the whole stream admits."""
        epochs = self.sizes.epochs()
        if not epochs:
            return rows
        return _up_to(rows, threshold_batch_id(self.sizes.read_epoch(epochs[-1]), self.threshold))

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        batch = spread(batch).persist(StorageLevel.MEMORY_AND_DISK)
        valid = F.col("item").isNotNull()
        sizes = batch.where(valid).groupBy("batch_id").agg(F.count("*").alias("n"))
        earlier = [e for e in self.sizes.epochs() if e < epoch_id]
        if earlier:
            sizes = sizes.unionByName(self.sizes.read_epoch(earlier[-1])).groupBy("batch_id").agg(F.sum("n").alias("n"))
        # There are few counts, and Spark does not merge the small partitions of a persisted table.
        sizes = sizes.coalesce(self.spark.sparkContext.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            last = threshold_batch_id(sizes, self.threshold)
            seen = batch.agg(F.count_if(~valid).alias("bad"), F.max("batch_id").alias("top")).first()
            self.skipped.write(literal_frame(self.spark, [(seen["bad"],)], ["n"], ["bigint"]), epoch_id)
            for consume in self.consumers:
                consume(_up_to(batch.where(valid), last), epoch_id)
            self.sizes.write(_up_to(sizes, last), epoch_id)
            self.done = self.ordered and None not in (last, seen["top"]) and seen["top"] > last
        finally:
            sizes.unpersist()
            batch.unpersist()
