"""Word counts over a corpus of documents (``doc_id, text``, plus optional keys).

Words come from splitting at every single ASCII space (see
:func:`fairsketch.functions.words.split_words`). Counting is an aggregation with
map-side combining, so a very frequent word is pre-counted in every task; the salted
variant spreads it over buckets explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairsketch.functions.words import split_words
from fairsketch.operators.topk import top_k_with_ties
from fairsketch.workspace import written


def words_of(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per word occurrence: ``*keep, word``."""
    return docs.select(*keep, F.explode(split_words(F.col("text"))).alias("word"))


def document_word_counts(docs: DataFrame, id_cols: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``*id_cols, word, freq``: occurrences of each word within each document."""
    return words_of(docs, id_cols).groupBy(*id_cols, "word").agg(F.count("*").alias("freq"))


def word_count(docs: DataFrame) -> DataFrame:
    """``word, freq`` over the whole corpus in one aggregation."""
    return words_of(docs).groupBy("word").agg(F.count("*").alias("freq"))


def word_count_salted(docs: DataFrame, buckets: int, id_col: str = "doc_id") -> DataFrame:
    """``word, freq`` counted in two rounds through ``buckets`` spreading buckets.

    An occurrence's bucket is a hash of its document id and position, so it is the
    same if a task reruns. The first round counts per (bucket, word), the second sums
    the at most ``buckets`` partial counts of each word.
    """
    if buckets < 1:
        raise ValueError("buckets must be at least 1")
    occ = docs.select(id_col, F.posexplode(split_words(F.col("text"))).alias("pos", "word"))
    salted = occ.select(F.pmod(F.xxhash64(id_col, "pos"), F.lit(buckets)).alias("salt"), "word")
    first = salted.groupBy("salt", "word").agg(F.count("*").alias("c"))
    return first.groupBy("word").agg(F.sum("c").cast("bigint").alias("freq"))


def top_words(docs: DataFrame, k: int) -> DataFrame:
    """``word, freq`` of the words at least as frequent as the k-th most frequent."""
    return top_k_with_ties(word_count(docs), "freq", k)


def vocabulary_stats(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``*by, n_words, avg_word_len`` from distinct words: count and mean length in code points."""
    grouped = counts.groupBy(*by) if by else counts
    return grouped.agg(F.count("*").alias("n_words"), F.avg(F.length("word")).alias("avg_word_len"))


def corpus_stats(docs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``*by, n_docs, n_words, avg_word_len``: documents, distinct words, their mean length."""
    by = list(by)
    distinct_words = words_of(docs, by).groupBy(*by, "word").agg(F.count("*").alias("freq"))
    vocab = vocabulary_stats(distinct_words, by)
    if not by:
        n_docs = docs.agg(F.count("*")).scalar()
        return vocab.select(n_docs.alias("n_docs"), "n_words", "avg_word_len")
    n_docs = docs.groupBy(*by).agg(F.count("*").alias("n_docs"))
    return n_docs.join(vocab, by, "left").select(
        *by, "n_docs", F.coalesce("n_words", F.lit(0)).alias("n_words"), "avg_word_len"
    )


def word_document_frequency(docs: DataFrame) -> DataFrame:
    """``word, n_docs, freq``: documents containing each word and its total count.

    ``docs`` has one row per document. Each gives its words and, apart, its distinct words,
    so one aggregation by word with map-side combining counts both.
    """
    words = split_words(F.col("text"))

    def marked(words: Column, first: bool) -> Column:
        return F.transform(words, lambda word: F.struct(word.alias("word"), F.lit(first).alias("first")))

    seen = docs.select(F.inline(F.concat(marked(words, False), marked(F.array_distinct(words), True))))
    return seen.groupBy("word").agg(
        F.count_if(F.col("first")).alias("n_docs"), F.count_if(~F.col("first")).alias("freq")
    )


def group_keywords(docs: DataFrame, by: str, k: int) -> DataFrame:
    """``by, word, freq, freq_elsewhere, score``: the words that set each group of documents apart.

    ``score`` is the log-likelihood ratio of a word being as frequent in the group as elsewhere
    (Dunning, "Accurate Methods for the Statistics of Surprise and Coincidence", 1993). Only
    words that are more frequent in the group count; each group keeps its ``k`` best, ties
    included. A single group has no such words.
    """
    counts = written(words_of(docs, [by]).groupBy(by, "word").agg(F.count("*").alias("freq")), "group_words")
    sizes = written(counts.groupBy(by).agg(F.sum("freq").alias("size")), "group_sizes")
    total = sizes.agg(F.sum("size")).scalar()
    # A word has at most one row for each group, so the groups' counts of a word fit one task.
    everywhere = F.sum("freq").over(Window.partitionBy("word"))
    seen = counts.withColumn("freq_elsewhere", everywhere - F.col("freq")).join(sizes, by).withColumn("others", total - F.col("size"))
    whole = lambda column: F.col(column).cast("decimal(19,0)")  # products may pass 64 bits
    more_frequent = whole("freq") * whole("others") > whole("freq_elsewhere") * whole("size")
    freq, elsewhere, size, others = (F.col(c).cast("double") for c in ("freq", "freq_elsewhere", "size", "others"))
    share = (freq + elsewhere) / (size + others)
    outside = F.when(elsewhere > 0, elsewhere * F.log(elsewhere / (others * share))).otherwise(0.0)
    score = 2 * (freq * F.log(freq / (size * share)) + outside)
    scored = seen.where(more_frequent).select(by, "word", "freq", "freq_elsewhere", score.alias("score"))
    return top_k_with_ties(scored, "score", k, by=[by])
