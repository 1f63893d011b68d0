"""Exact frequencies of an item column and the item feed's bookkeeping.

All of these are aggregations with map-side combining: a hot item, or a feed holding
a large share of the rows, is pre-aggregated in every task before the shuffle, so no
reducer receives more than one partial row per item and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairsketch.operators.topk import top_k_with_ties


def item_frequencies(items: DataFrame, item_col: str = "item") -> DataFrame:
    """``item, freq``: how often each distinct item occurs."""
    return items.groupBy(F.col(item_col).alias("item")).agg(F.count("*").alias("freq"))


def heavy_hitters(items: DataFrame, k: int, item_col: str = "item") -> DataFrame:
    """``item, freq`` of every item at least as frequent as the k-th most frequent."""
    return top_k_with_ties(item_frequencies(items, item_col), "freq", k)


def grouped_heavy_hitters(items: DataFrame, by: list[str], k: int, item_col: str = "item") -> DataFrame:
    """Per group: ``*by, item, freq`` of items at least as frequent as the group's k-th."""
    freqs = items.groupBy(*by, F.col(item_col).alias("item")).agg(F.count("*").alias("freq"))
    return top_k_with_ties(freqs, "freq", k, by=by)


def distinct_items(items: DataFrame, item_col: str = "item") -> DataFrame:
    """``item``: each distinct item once."""
    return items.select(F.col(item_col).alias("item")).distinct()


def item_summary(items: DataFrame, item_col: str = "item") -> DataFrame:
    """One row ``n_items, n_distinct, max_item``.

    Computed from the exact histogram (one row per distinct item), so the distinct
    count is exact and the pass is a plain aggregation.
    """
    return summary_of_frequencies(item_frequencies(items, item_col))


def summary_of_frequencies(freqs: DataFrame) -> DataFrame:
    """``n_items, n_distinct, max_item`` from an ``item, freq`` histogram; 0, 0, null if empty."""
    return freqs.agg(
        F.coalesce(F.sum("freq"), F.lit(0)).cast("bigint").alias("n_items"),
        F.count("*").alias("n_distinct"),
        F.max("item").alias("max_item"),
    )


def batch_sizes(items: DataFrame) -> DataFrame:
    """``batch_id, n``: number of items of every non-empty batch."""
    return items.groupBy("batch_id").agg(F.count("*").alias("n"))


# Batch ids per block in the two-level running sum of batch sizes.
BLOCK_BATCHES = 4096


def threshold_batch(sizes: DataFrame, threshold: int, block: int = BLOCK_BATCHES) -> DataFrame:
    """One row: the first batch id at which the running item count reaches ``threshold``.

    Null when the total stays below it. The running sum is two-level so that no task
    holds more than one row per block of ``block`` batch ids, or the ``block`` batches
    of one block: block totals are summed in order to find the block where the count
    crosses the threshold, then the running sum continues inside that block only.
    """
    from pyspark.sql import Window

    upto = Window.orderBy("blk").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    blocks = (
        sizes.groupBy(F.floor(F.col("batch_id") / F.lit(block)).alias("blk"))
        .agg(F.sum("n").alias("bn"))
        .withColumn("cum", F.sum("bn").over(upto))
    )
    crossing = blocks.where(F.col("cum") >= threshold).orderBy("blk").limit(1).select(
        "blk", (F.col("cum") - F.col("bn")).alias("before")
    )
    within = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = (
        sizes.where(F.floor(F.col("batch_id") / F.lit(block)) == crossing.select("blk").scalar())
        .withColumn("_cum", F.sum("n").over(within) + crossing.select("before").scalar())
    )
    return inside.where(F.col("_cum") >= threshold).agg(F.min("batch_id").alias("last_batch"))


def threshold_batch_id(sizes: DataFrame, threshold: int, block: int = BLOCK_BATCHES) -> int | None:
    """The batch id :func:`threshold_batch` returns, computed with two one-row jobs.

    The first finds the crossing block and the count before it; the second runs the
    sum inside that block only.
    """
    from pyspark.sql import Window

    upto = Window.orderBy("blk").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    blocks = (
        sizes.groupBy(F.floor(F.col("batch_id") / F.lit(block)).alias("blk"))
        .agg(F.sum("n").alias("bn"))
        .withColumn("cum", F.sum("bn").over(upto))
    )
    crossing = blocks.where(F.col("cum") >= threshold).orderBy("blk").limit(1).first()
    if crossing is None:
        return None
    within = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = sizes.where(F.floor(F.col("batch_id") / F.lit(block)) == crossing["blk"]).withColumn(
        "_cum", F.sum("n").over(within) + F.lit(crossing["cum"] - crossing["bn"])
    )
    return inside.where(F.col("_cum") >= threshold).agg(F.min("batch_id")).first()[0]


def take_until(items: DataFrame, threshold: int) -> DataFrame:
    """The items of whole batches, in batch order, while fewer than ``threshold`` precede.

    A batch is admitted when fewer than ``threshold`` items lie in smaller batch ids,
    so the batch that crosses the threshold is taken whole.
    """
    if threshold < 1:
        raise ValueError("threshold must be at least 1")
    last = threshold_batch(batch_sizes(items), threshold)
    return items.where(F.col("batch_id") <= F.coalesce(last.scalar(), F.col("batch_id")))


def first_deliveries(feed: DataFrame) -> DataFrame:
    """One row per ``msg_id``: its first delivery (smallest batch_id) and ``deliveries``.

    One aggregation keyed by msg_id: the least (batch_id, ...) struct is the first
    delivery, and rows equal in msg_id and batch_id are copies.
    """
    first = F.min(F.struct("batch_id", "sent_at", "feed", "line")).alias("_first")
    return feed.groupBy("msg_id").agg(first, F.count("*").alias("deliveries")).select(
        "msg_id", "_first.batch_id", "_first.sent_at", "_first.feed", "_first.line", "deliveries"
    )


def line_quality(feed_with_items: DataFrame, by: str = "feed") -> DataFrame:
    """Per feed: ``n_rows, n_valid, n_invalid, n_repeated`` (rows minus distinct msg_id)."""
    valid = F.col("item").isNotNull()
    return feed_with_items.groupBy(by).agg(
        F.count("*").alias("n_rows"),
        F.count_if(valid).alias("n_valid"),
        F.count_if(~valid).alias("n_invalid"),
        (F.count("*") - F.count_distinct("msg_id")).alias("n_repeated"),
    )
