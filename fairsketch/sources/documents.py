"""The document corpus: one row per document, ready for word counting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def load_documents(text_docs: DataFrame, text_col: str = "body") -> DataFrame:
    """``doc_id, corpus, text``: documents with a non-null body, once per ``doc_id``.

    Empty and blank bodies are kept; the text is left unchanged (no trimming, no case
    or Unicode normalisation). Rows sharing a ``doc_id`` are identical copies, so one
    hash aggregation (``distinct``) keeps each document once.
    """
    return (
        text_docs.where(F.col(text_col).isNotNull())
        .select("doc_id", "corpus", F.col(text_col).alias("text"))
        .distinct()
    )


def read_documents(spark, path: str, partitions: int | None = None) -> DataFrame:
    """Scan text files, one document per line, as ``text``."""
    docs = spark.read.text(path).withColumnRenamed("value", "text")
    return docs.repartition(partitions) if partitions else docs
