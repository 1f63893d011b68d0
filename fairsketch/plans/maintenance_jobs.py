"""Stored tables maintained by merging successive loads.

Loads are contiguous ranges of the feed's batch ids (for item counts) or of the
pickups' load times (for points), applied in order. Each merge is one keyed
aggregation of the load and the partitions it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.operators.merge import PICKUP_COLUMNS, merge_item_counts, merge_pickups, stored_table
from fairsketch.plans.item_jobs import items as feed_items
from fairsketch.sources.tables import read_table
from fairsketch.workspace import new_run_dir


def _bounds(df: DataFrame, col, loads: int) -> list[tuple[int, int]]:
    """``loads`` contiguous half-open ranges covering the column's values."""
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).collect()[0]
    if row["lo"] is None:
        return []
    lo, hi = int(row["lo"]), int(row["hi"]) + 1
    step = max(1, -(-(hi - lo) // loads))
    return [(a, min(a + step, hi)) for a in range(lo, hi, step)]


def item_counts_upsert(spark: SparkSession, tables_dir: str, store_dir: str | None = None, loads: int = 4) -> DataFrame:
    """``item, freq, last_batch``: the stored counts after merging the feed in ``loads`` loads.

    Each load is a range of batch ids; batch ids applied before are skipped, so
    replaying a load leaves the table unchanged.
    """
    path = f"{store_dir or new_run_dir(spark, 'item_counts_upsert')}/counts"
    its = feed_items(spark, tables_dir).select("batch_id", "item")
    for lo, hi in _bounds(its, "batch_id", loads):
        merge_item_counts(spark, path, its.where((F.col("batch_id") >= lo) & (F.col("batch_id") < hi)))
    out = stored_table(spark, path)
    if out is None:
        return spark.createDataFrame([], "item bigint, freq bigint, last_batch bigint")
    return out.select("item", "freq", "last_batch")


def pickup_points_upsert(spark: SparkSession, tables_dir: str, store_dir: str | None = None, loads: int = 7) -> DataFrame:
    """The stored pickups table after merging the pickups in ``loads`` loads by load time.

    Per pickup id the row with the latest ``loaded_at`` is kept, nulls as they are.
    """
    path = f"{store_dir or new_run_dir(spark, 'pickup_points_upsert')}/pickups"
    raw = read_table(spark, tables_dir, "pickups")
    micros = F.unix_micros(F.col("loaded_at"))
    for lo, hi in _bounds(raw, micros, loads):
        merge_pickups(spark, path, raw.where((micros >= lo) & (micros < hi)))
    out = stored_table(spark, path)
    return (raw.limit(0) if out is None else out).select(PICKUP_COLUMNS)
