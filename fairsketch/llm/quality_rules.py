"""Quality rules whose limits follow each language and source.

Fixed limits suit one kind of text and fail another. Here every measure of a text is held
against the quantiles of its own language and source, taken from mergeable KLL sketches.
Junk stands apart from the other texts of its group, so the quantiles of a measure leap where
it begins: the limit lies there, whatever share of the group is junk, up to a half. A group
whose quantiles rise without a leap keeps all its texts. Where junk makes up most of a source,
the other sources of the language hold: no source's limit exceeds theirs by more than a fixed
amount. All work is done by Spark's own functions; a group of any size is sketched where its
rows lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.sources.tables import read_table
from fairsketch.workspace import written

SPACE = r"[\x20\x09-\x0D]"
LEAST_WORDS = 50
MOST_REPEATED = 50  # per cent of the words
#: Measures, and how far their quantiles must leap at once to part junk from other texts.
LEAPS = {"symbol_share": 0.05, "capital_share": 0.15, "repeat_share": 0.35, "dup_line_share": 0.4, "mark_share": 0.05}
MEASURES = list(LEAPS)
#: By how much a source's limit may exceed the middle one of its language's sources.
MOST_ABOVE = {"symbol_share": 0.12, "capital_share": 0.25, "repeat_share": 0.3, "dup_line_share": 0.25, "mark_share": 0.15}
#: The quantiles looked at, from the median to the largest value, and where in the leap the limit lies.
RANKS = [0.5 + k / 200 for k in range(101)]
INTO_LEAP = 0.2
SKETCH_K = 400


def measured(docs: DataFrame) -> DataFrame:
    """Add the counts and measures of the rules to ``docs`` (with a column text)."""
    text = F.coalesce("text", F.lit(""))
    words = docs.withColumn("words", F.array_remove(F.split(text, SPACE + "+"), ""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    hashes = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    counted = words.select(
        *docs.columns,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"[!?#*$%&|<>{}\[\]^~_=\\]")).cast("long").alias("n_marks"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.size(lines).alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") > 2, F.slice(hashes, F.lit(1), F.size("words") - 2)).alias("windows"),
    )
    # Most texts repeat no window; only the others are sorted.
    again = F.size("windows") > F.size(F.array_distinct("windows"))
    sorted_windows = F.when(again, F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    counted = counted.withColumn("windows", sorted_windows)
    same = lambda x, k: F.coalesce(F.get("windows", k)["h"] == x["h"], F.lit(False))
    starts = F.filter("windows", lambda x, k: same(x, k + 1) | (F.when(k > 0, same(x, k - 1)).otherwise(False)))
    counted = counted.withColumn("windows", F.array_sort(F.transform(starts, lambda x: x["i"])))
    covered = F.aggregate(
        "windows", F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda state, i: F.struct(i.alias("last"), (state["n"] + F.least(F.lit(3), i - state["last"])).alias("n")), lambda state: state["n"],
    )
    counted = counted.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("windows")
    chars, n = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    return counted.withColumns({
        "symbol_share": F.col("n_symbols") / chars,
        "mark_share": F.col("n_marks") / chars,
        "capital_share": F.col("n_capitals") / chars,
        "repeat_share": F.col("n_repeat_words") / n,
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    })


def _limit(sketch: str, leap: float) -> Column:
    """A little above the value from which the quantiles first leap; without a leap, the largest value."""
    values = F.kll_sketch_get_quantile_double(sketch, F.array(*map(F.lit, RANKS)))
    steps = F.zip_with(F.slice(values, 1, len(RANKS) - 1), F.slice(values, 2, len(RANKS) - 1), lambda a, b: F.struct(a.alias("low"), (b - a).alias("rise")))
    first = F.get(F.filter(steps, lambda s: s["rise"] >= leap), F.lit(0))
    return F.coalesce(first["low"] + INTO_LEAP * first["rise"], F.element_at(values, -1))


def limits(measures: DataFrame) -> DataFrame:
    """The largest allowed value of each measure for each language and source, from texts that pass the fixed rules."""
    sketches = measures.groupBy("lang", "source").agg(*(F.kll_sketch_agg_double(m, SKETCH_K).alias(m) for m in MEASURES))
    sources = sketches.select("lang", "source", *(_limit(m, leap).alias(m) for m, leap in LEAPS.items()))
    usual = sources.groupBy("lang").agg(*((F.percentile_approx(m, 0.5) + more).alias(f"top_{m}") for m, more in MOST_ABOVE.items()))
    return sources.join(usual, "lang").select("lang", "source", *(F.least(m, f"top_{m}").alias(f"most_{m}") for m in MEASURES))


def _named(docs: DataFrame, carried: Column, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    """``carried`` with text, lang and source; null languages and sources are names of their own."""
    return docs.select(
        carried, F.col(text_col).alias("text"),
        *(F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"))),
    )


def _judged(rows: DataFrame) -> DataFrame:
    """Add base_failed and kept to written measures."""
    # Written, so that the join can split a source that holds a large share of all rows.
    allowed = written(limits(rows.where("not base_failed")), "limits")
    within = _all(F.col(m) <= F.col(f"most_{m}") for m in MEASURES)
    return rows.join(allowed, ["lang", "source"], "left").withColumn("kept", ~F.col("base_failed") & within)


def _failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The counts, measures and verdict of every row.

    ``base_failed`` marks texts of fewer than 50 words, or with over half of their words in
    3-word runs that occur again. ``kept`` is false for these, and for texts with a measure
    beyond its limit for the language and source. Null languages and sources are groups of
    their own; null text has no words. Other columns are not read.
    """
    docs = _named(docs, F.col(id_col).alias("doc_id"), text_col, lang_col, source_col)
    rows = written(measured(docs).drop("text").withColumn("base_failed", _failed()), "measures")
    return _judged(rows).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *MEASURES,
    )


def good_documents(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The whole rows that :func:`judge_quality` keeps; they need no ids.

    Rows are written beside their measures, so texts are never shuffled to meet their verdicts.
    """
    rows = measured(_named(docs, F.struct(*docs.columns).alias("row"), text_col, lang_col, source_col)).withColumn("base_failed", _failed())
    row = F.when(~F.col("base_failed"), F.col("row")).alias("row")
    return _judged(written(rows.select(row, "lang", "source", "base_failed", *MEASURES), "measures", "zstd")).where("kept").select("row.*")


def _all(conditions) -> Column:
    result = F.lit(True)
    for c in conditions:
        result = result & c
    return result


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents to keep for training, with the counts behind the verdict."""
    return judge_quality(read_table(spark, tables_dir, "documents")).drop(*MEASURES)
