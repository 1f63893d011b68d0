"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, sf_dir) that returns a DataFrame. ``run`` writes
each result as Parquet in the shared folder and reads it back for the next stage, so a lost
executor costs no more than the stage at hand. Columns other than those of ``COLUMNS`` are
dropped; an empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.llm.decontamination import find_leaks
from fairsketch.llm.near_duplicates import near_duplicates
from fairsketch.llm.packing import pack_documents
from fairsketch.llm.quality_rules import good_documents
from fairsketch.llm.secrets import find_secrets, masked
from fairsketch.sources.tables import read_table
from fairsketch.workspace import written

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def without(docs: DataFrame, key: str, dropped: DataFrame, name: str) -> DataFrame:
    """The documents whose ``key`` is not in ``dropped``.

    The keys are written first: Spark then knows their size, and sends them to the texts
    instead of shuffling all texts wherever they are small enough.
    """
    return docs.join(written(dropped.select(key).distinct(), name), key, "left_anti").select(COLUMNS)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject.

    Null and empty texts are rejected. Every row is judged for itself, with or without an id.
    """
    return good_documents(docs.select(COLUMNS))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    Rows that repeat each other, ids included, are such a group too. Texts without words are
    no copies of each other. The written rows have numbers of their own, which tell equal rows apart.
    """
    docs = written(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row")), "numbered", "zstd")
    groups = near_duplicates(docs, id_col="row").select(F.col("doc_id").alias("row"), "component_id")
    groups = written(docs.select("row", "doc_id").join(groups, "row"), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("row")
    return without(docs, "row", groups.join(groups.groupBy("component_id").agg(first), "row", "left_anti"), "copies")


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, whether or not they have an id."""
    docs = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark"), id_col="key")
    return without(docs, "key", leaks.withColumnRenamed("doc_id", "key"), "leaking")


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts; all documents stay, and null texts stay null."""
    found = find_secrets(docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text"))
    found = written(found.where(F.size("spans") > 0).select(F.col("doc_id").alias("key"), "spans").dropDuplicates(["key"]), "secrets")
    joined = docs.withColumn("key", F.xxhash64("doc_id", "text")).join(found, "key", "left")
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(masked(F.col("text"), F.col("spans")))
    return joined.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place them in training sequences of 4096 tokens.

    Null and empty texts take the end token alone; rows that repeat an id are packed each for itself.
    """
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_dedup),
    ("benchmark decontamination", decontamination),
    ("secret scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
