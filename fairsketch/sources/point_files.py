"""Headerless point CSV files: parse lines into labelled points, quarantine the rest.

A line is split on commas: the last field is the group label and the others are the
coordinates. ASCII white space is trimmed from the line and from every field. Blank
lines are skipped. A line is valid when it has at least two fields, every coordinate
is a plain finite decimal number, the label is non-empty, and its dimension equals the
most common dimension among the lines of its file that parse (the larger one on a tie).
Labels keep their case; any non-empty label is a group.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairsketch.functions.parsing import DECIMAL_FIELD, is_finite, strip_ascii
from fairsketch.workspace import written

#: Files whose dimensions are sent to every task at once, about 100 bytes each.
BROADCAST_FILES = 1_000_000


@dataclass
class IngestedPoints:
    """The outputs of an ingest: points, rejected lines and per-file counts.

    All three derive from ``lines`` (every line with its ``reason``); persist it when
    more than one output is computed.
    """

    points: DataFrame
    rejected: DataFrame
    file_counts: DataFrame
    lines: DataFrame


def _fields(stripped: Column) -> Column:
    return F.transform(F.split(stripped, ",", -1), lambda f: strip_ascii(f))


def _problem(stripped: Column) -> Column:
    """Why a non-blank line does not parse; evaluated only for lines that fail the pattern."""
    fields = _fields(stripped)
    raw = F.slice(fields, F.lit(1), F.size(fields) - 1)
    return (
        F.when(F.size(fields) < 2, F.lit("too_few_fields"))
        .when(~F.forall(raw, lambda f: f.rlike(DECIMAL_FIELD)), F.lit("non_numeric_coordinate"))
        .when(~F.forall(raw, lambda f: is_finite(f.cast("double"))), F.lit("non_finite_coordinate"))
        .when(F.element_at(fields, -1) == "", F.lit("empty_label"))
        .otherwise(F.lit("non_numeric_coordinate"))
    )


def parse_lines(lines: DataFrame, line_col: str = "line", file_col: str = "file_name") -> DataFrame:
    """Add ``_stripped, blank, parses, dim`` to every line.

    Every field is tested by itself, so a line may have any number of coordinates.
    """
    stripped = strip_ascii(F.col(line_col))
    fields = _fields(stripped)
    numbers = F.slice(fields, F.lit(1), F.greatest(F.size(fields) - 1, F.lit(0)))
    parses = (
        (F.size(fields) > 1)
        & (F.element_at(fields, -1) != "")
        & F.forall(numbers, lambda f: f.rlike(DECIMAL_FIELD) & is_finite(f.cast("double")))
    )
    return (
        lines.withColumn("_stripped", stripped)
        .withColumn("blank", F.col("_stripped") == "")
        .withColumn("parses", ~F.col("blank") & parses)
        .withColumn("dim", F.when(F.col("parses"), F.size(F.split(F.col("_stripped"), ",", -1)) - 1))
    )


def file_dimensions(parsed: DataFrame, file_col: str = "file_name") -> DataFrame:
    """``file_name, file_dim``: the most common dimension of each file's parsing lines.

    One small aggregation over (file, dimension) and a window over its few rows per
    file; the result has one row per file.
    """
    by_dim = parsed.where(F.col("dim").isNotNull()).groupBy(file_col, "dim").agg(F.count("*").alias("_c"))
    w = Window.partitionBy(file_col).orderBy(F.desc("_c"), F.desc("dim"))
    return (
        by_dim.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select(file_col, F.col("dim").alias("file_dim"))
    )


def _with_dimensions(parsed: DataFrame, file_col: str, most: int = BROADCAST_FILES) -> DataFrame:
    """Add each line's ``file_dim`` (null in a file where no line parses).

    The table of files is written first, so its size is known. It is sent to the lines, which
    stay where they are: a large file would fill one task if lines were shuffled by file. More
    than ``most`` files are sent in parts, each to the lines of its own files.
    """
    dims = written(file_dimensions(parsed, file_col), "file_dimensions")
    parts = max(1, -(-dims.count() // most))
    if parts == 1:
        return parsed.join(F.broadcast(dims), file_col, "left")
    of_part = lambda df, i: df.where(F.pmod(F.hash(file_col), F.lit(parts)) == i)
    joined = [of_part(parsed, i).join(F.broadcast(of_part(dims, i)), file_col, "left") for i in range(parts)]
    return reduce(DataFrame.unionByName, joined)


def ingest_point_lines(lines: DataFrame, line_col: str = "line", file_col: str = "file_name") -> IngestedPoints:
    """Split point-file lines into valid points, rejected lines and per-file counts.

    ``lines`` needs ``line_id``, ``file_name``, ``line_no`` and ``line``.
    """
    parsed = parse_lines(lines, line_col, file_col)
    valid = F.col("parses") & (F.col("dim") == F.col("file_dim"))
    checked = _with_dimensions(parsed, file_col).withColumn("valid", F.coalesce(valid, F.lit(False))).withColumn(
        "reason",
        F.when(F.col("blank") | F.col("valid"), F.lit(None))
        .when(F.col("parses"), F.lit("dimension_mismatch"))
        .otherwise(_problem(F.col("_stripped"))),
    )
    fields = _fields(F.col("_stripped"))
    points = checked.where(F.col("valid")).select(
        "line_id",
        file_col,
        "line_no",
        F.transform(F.slice(fields, F.lit(1), F.col("dim")), lambda f: f.cast("double")).alias("point"),
        F.element_at(fields, -1).alias("grp"),
    )
    rejected = checked.where(F.col("reason").isNotNull()).select("line_id", file_col, "line_no", line_col, "reason")
    counts = checked.groupBy(file_col).agg(
        F.count_if(F.col("valid")).alias("n_valid"),
        F.count_if(F.col("reason").isNotNull()).alias("n_rejected"),
        F.count_if(F.col("blank")).alias("n_blank"),
    )
    return IngestedPoints(points, rejected, counts, checked)


def read_point_files(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Scan headerless point CSV files as ``line_id, file_name, line_no, line``.

    ``line_id`` is unique within the scan; ``line_no`` is not known for a plain text
    scan and is null.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_name").alias("file_name")
    )
    if partitions:
        raw = raw.repartition(partitions)
    return raw.select(
        F.monotonically_increasing_id().alias("line_id"),
        "file_name",
        F.lit(None).cast("bigint").alias("line_no"),
        "line",
    )


def read_points(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """``point, grp``: the valid labelled points of headerless point CSV files under ``path``."""
    return ingest_point_lines(read_point_files(spark, path, partitions)).points.select("point", "grp")


def file_family(file_col: str = "file_name"):
    """A file's family: its name before the first underscore."""
    return F.substring_index(F.col(file_col), "_", 1)
