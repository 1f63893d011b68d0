"""Keyed merges of successive loads into a stored table.

A stored table is a Parquet folder partitioned by a hash of its key. A merge combines the
partitions that a load touches with the load, writes the result as an intermediate table, and
puts it in their place by Spark's dynamic partition overwrite. Rows are shuffled by key, so a
merge has as many tasks as its data need. A load that fails leaves the stored partitions alone.

Item counts: every partition notes the last batch id merged into it, and batches up to there are
skipped. Merging a load again changes nothing, also after a failure between two partitions.
Pickups: the row with the latest ``loaded_at`` wins, so late and repeated rows are absorbed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.workspace import exists, written

#: Partitions of a stored table. A load rewrites only those that hold one of its keys.
BUCKETS = 64
#: Rows of a partition that go into one file.
FILE_ROWS = 5_000_000


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int").alias("bucket")


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored rows with their ``bucket``, or None while there are none."""
    return spark.read.parquet(path) if exists(spark, path) else None


def _touched(stored: DataFrame | None, load: DataFrame) -> DataFrame | None:
    """The stored rows of the partitions that ``load`` has rows for."""
    if stored is None:
        return None
    return stored.where(F.col("bucket").isin([r["bucket"] for r in load.select("bucket").distinct().collect()]))


def _replace(path: str, merged: DataFrame, key: str) -> None:
    """Put ``merged`` in the place of the partitions that it has rows for."""
    merged = written(merged, "merged")
    files = -(-merged.count() // (BUCKETS * FILE_ROWS)) or 1
    dealt = merged.repartition("bucket", F.pmod(F.hash(key), F.lit(files)))
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)


def merge_item_counts(spark: SparkSession, path: str, items: DataFrame) -> None:
    """Merge a load of feed items (``batch_id, item``) into the counts stored under ``path``.

    The stored table is ``item, freq, last_batch`` with ``merged_to``, the last batch id merged into
    the partition. Loads come in ascending order of batch ids.
    """
    counts = items.groupBy("batch_id", "item").agg(F.count("*").alias("freq")).select(_bucket("item"), "*")
    stored = stored_table(spark, path)
    if stored is not None:
        marks = stored.groupBy("bucket").agg(F.max("merged_to").alias("merged_to"))  # a row per partition
        counts = counts.join(F.broadcast(marks), "bucket", "left").where("merged_to is null or batch_id > merged_to")
    load = written(counts.select("bucket", "item", "freq", F.col("batch_id").alias("last_batch")), "load")
    top = load.agg(F.max("last_batch")).first()[0]
    if top is None:
        return
    old = _touched(stored, load)
    rows = load if old is None else load.unionByName(old.select(load.columns))
    merged = rows.groupBy("bucket", "item").agg(F.sum("freq").cast("bigint").alias("freq"), F.max("last_batch").alias("last_batch"))
    _replace(path, merged.withColumn("merged_to", F.lit(top).cast("bigint")), "item")


PICKUP_COLUMNS = ["pickup_id", "picked_at", "loaded_at", "lat", "lon", "grp", "zone"]


def merge_pickups(spark: SparkSession, path: str, load: DataFrame) -> None:
    """Merge a load of raw pickups: per pickup id the row with the latest ``loaded_at`` wins."""
    load = written(load.select(_bucket("pickup_id"), *PICKUP_COLUMNS), "load")
    if load.isEmpty():
        return
    old = _touched(stored_table(spark, path), load)
    rows = load if old is None else load.unionByName(old)
    latest = F.max_by(F.struct(*PICKUP_COLUMNS), F.col("loaded_at")).alias("_row")
    _replace(path, rows.groupBy("bucket", "pickup_id").agg(latest).select("bucket", "_row.*"), "pickup_id")
