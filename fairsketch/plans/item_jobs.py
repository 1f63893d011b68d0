"""Exact frequency jobs over the integer item feed.

Items are the feed rows whose line is a valid 64-bit integer; repeated deliveries
count, as delivered, unless a job removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.functions.timeparts import utc_hour
from fairsketch.operators import frequency as fq
from fairsketch.operators import summaries
from fairsketch.sources.item_feed import feed_items, invalid_lines, with_items
from fairsketch.sources.tables import read_table
from fairsketch.workspace import new_run_dir, written


def items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid feed rows with their ``item``."""
    return feed_items(read_table(spark, tables_dir, "item_feed"))


def item_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``item, freq``: the exact histogram."""
    return fq.item_frequencies(items(spark, tables_dir))


def distinct_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``item``: the exact set of distinct items."""
    return fq.distinct_items(items(spark, tables_dir))


def item_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row ``n_items, n_distinct, max_item``."""
    return fq.item_summary(items(spark, tables_dir))


def heavy_hitters(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """``item, freq`` of the top-k items by exact count, ties included."""
    return fq.heavy_hitters(items(spark, tables_dir), k)


def heavy_hitters_per_feed(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """``feed, item, freq``: the top-k items of each feed, ties included."""
    return fq.grouped_heavy_hitters(items(spark, tables_dir), ["feed"], k)


def hourly_heavy_hitters(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """``hour, item, freq``: the top-k items of each UTC hour of sending time."""
    hourly = items(spark, tables_dir).withColumn("hour", utc_hour(F.col("sent_at")))
    return fq.grouped_heavy_hitters(hourly, ["hour"], k)


def batch_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``batch_id, n``: valid items of every batch holding any."""
    return fq.batch_sizes(items(spark, tables_dir))


def take_until_threshold(spark: SparkSession, tables_dir: str, threshold: int = 250_000) -> DataFrame:
    """``msg_id, batch_id, item`` of whole batches admitted while under ``threshold`` items."""
    return fq.take_until(items(spark, tables_dir), threshold).select("msg_id", "batch_id", "item")


def dedup_item_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message at its first delivery, with the number of ``deliveries``."""
    return fq.first_deliveries(read_table(spark, tables_dir, "item_feed"))


def feed_line_quality(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per feed: ``feed, n_rows, n_valid, n_invalid, n_repeated``.

    The invalid rows, with a reason, are written to a quarantine table under
    ``out_dir``.
    """
    out_dir = out_dir or new_run_dir(spark, "feed_line_quality")
    feed = read_table(spark, tables_dir, "item_feed")
    invalid_lines(feed).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return fq.line_quality(with_items(feed))


def invalid_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``msg_id, batch_id, feed, line, reason`` of every feed row whose line is not an integer."""
    return invalid_lines(read_table(spark, tables_dir, "item_feed")).select("msg_id", "batch_id", "feed", "line", "reason")


def approx_distinct_items(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per feed: ``feed, n_items`` (exact) and ``n_distinct_est`` (HyperLogLog++)."""
    return summaries.approx_distinct_by(items(spark, tables_dir), "feed", rsd)


def approx_frequent_items(spark: SparkSession, tables_dir: str, report_share: float = 0.01,
                          error_share: float = 0.005) -> DataFrame:
    """``item, est`` of frequent items from merged Misra-Gries summaries.

    Every item with at least ``report_share`` of the items is reported, none below
    ``report_share - error_share``, and each estimate is within ``error_share`` of the
    item count.
    """
    return summaries.frequent_items(items(spark, tables_dir).select("item"), report_share, error_share)


def feed_overlap(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``feed_a, feed_b, n_union, n_common, est_union, est_common``: how many distinct items two feeds share.

    Each feed has one small summary, written as a table ``summaries`` under ``out_dir``, from which
    the pairs are estimated; the exact numbers stand beside.
    """
    out_dir = out_dir or new_run_dir(spark, "feed_overlap")
    its = written(items(spark, tables_dir).select("feed", "item").distinct(), "feed_items")
    summaries.distinct_summaries(its, "feed").write.mode("overwrite").parquet(f"{out_dir}/summaries")
    pairs = summaries.estimated_overlaps(spark.read.parquet(f"{out_dir}/summaries"), "feed")
    pairs = pairs.join(summaries.exact_overlaps(its, "feed"), ["feed_a", "feed_b"], "left")
    sizes = its.groupBy("feed").agg(F.count("*").alias("n"))
    for side in "ab":
        pairs = pairs.join(sizes.select(F.col("feed").alias(f"feed_{side}"), F.col("n").alias(f"n_{side}")), f"feed_{side}")
    common = F.coalesce("n_common", F.lit(0)).cast("bigint")
    return pairs.select(
        "feed_a", "feed_b", (F.col("n_a") + F.col("n_b") - common).alias("n_union"), common.alias("n_common"),
        F.round("est_union").cast("bigint").alias("est_union"), F.round("est_common").cast("bigint").alias("est_common"),
    )
