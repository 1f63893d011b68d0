"""Word-count jobs over the document corpus ``text_docs`` (one document per row)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fairsketch.operators import words as wd
from fairsketch.sources.documents import load_documents as clean_documents
from fairsketch.sources.tables import read_table
from fairsketch.workspace import new_run_dir


def load_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, corpus, text``: documents with a body, once per id."""
    return clean_documents(read_table(spark, tables_dir, "text_docs"))


def document_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, word, freq`` within each document."""
    return wd.document_word_counts(load_documents(spark, tables_dir))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, freq`` over the corpus."""
    return wd.word_count(load_documents(spark, tables_dir))


def word_count_salted(spark: SparkSession, tables_dir: str, buckets: int = 64) -> DataFrame:
    """``word, freq`` over the corpus, counted in two rounds through spreading buckets."""
    return wd.word_count_salted(load_documents(spark, tables_dir), buckets)


def top_words(spark: SparkSession, tables_dir: str, k: int = 25) -> DataFrame:
    """``word, freq`` of the top-k words, ties included."""
    return wd.top_words(load_documents(spark, tables_dir), k)


def corpus_stats_by_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corpus: ``corpus, n_docs, n_words, avg_word_len``."""
    return wd.corpus_stats(load_documents(spark, tables_dir), by=["corpus"])


def corpus_keywords(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """``corpus, word, freq, freq_elsewhere, score``: the words that set each corpus apart from the others."""
    return wd.group_keywords(load_documents(spark, tables_dir), "corpus", k)


def word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, n_docs, freq``: documents holding each word and its total count."""
    return wd.word_document_frequency(load_documents(spark, tables_dir))


def word_count_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row ``n_docs, n_words, avg_word_len``; the corpus word counts are written as a table.

    The written ``word, freq`` table is read back for the vocabulary statistics, so the
    words are counted once.
    """
    out_dir = out_dir or new_run_dir(spark, "word_count_report")
    docs = load_documents(spark, tables_dir)
    wd.word_count(docs).write.mode("overwrite").parquet(f"{out_dir}/word_counts")
    counts = spark.read.parquet(f"{out_dir}/word_counts")
    n_docs = docs.agg({"*": "count"}).scalar()
    return wd.vocabulary_stats(counts).select(n_docs.alias("n_docs"), "n_words", "avg_word_len")
