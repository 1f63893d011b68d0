"""The integer item feed: raw delivered lines turned into integer items.

Each feed row is one delivered message: ``msg_id, batch_id, sent_at, feed, line``.
A line is an item when, trimmed of ASCII white space, it is an optional sign followed
by ASCII digits whose value fits in 64 bits. Every valid row counts, repeated
deliveries included, unless a job removes them explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairsketch.functions.parsing import INTEGER_LINE, integer_line_problem, parse_integer, strip_ascii


def with_items(feed: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``item`` (bigint, null for an invalid line) to every row."""
    return feed.withColumn("item", parse_integer(F.col(line_col)))


def feed_items(feed: DataFrame, line_col: str = "line") -> DataFrame:
    """Keep the rows whose line is a valid integer and add it as ``item``.

    The line pattern is checked once, as a filter, before the cast.
    """
    line = F.col(line_col)
    return (
        feed.where(line.rlike(INTEGER_LINE))
        .withColumn("item", strip_ascii(line).try_cast("bigint"))
        .where(F.col("item").isNotNull())
    )


def invalid_lines(feed: DataFrame, line_col: str = "line") -> DataFrame:
    """The rows whose line is not a valid integer, with a ``reason`` column."""
    return feed.withColumn("reason", integer_line_problem(F.col(line_col))).where(
        F.col("reason").isNotNull()
    )
