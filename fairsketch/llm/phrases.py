"""Mine phrases whose words stand together more often than they stand apart.

Phrases are found by partitioning (the SON scheme). Documents are dealt into a few shards. A
phrase that occurs ``least`` times in all occurs at least its share of that in one shard, so
each shard is mined completely at the lowered support: first pairs of words, then runs of
three and four whose pairs are all frequent there. The union of what the shards find holds
every frequent phrase. These candidates are counted over all documents by keys of 64 bits, and
those that reach ``least`` are named. Counting notes for each phrase the mark of one text that
has it, and only texts with that mark give its words, so that naming makes few more rows than
there are phrases, however many tasks meet them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.llm.keyfilter import BITS, KeyFilter
from fairsketch.llm.wordhash import LOWER, Words, utf8, word_pieces
from fairsketch.sources.tables import read_table
from fairsketch.workspace import written

LONGEST = 4
#: Shards that are mined apart. More of them need less room each, but lower the support more.
SHARDS = 6
#: Keys that a task holds before it passes their counts on, and of phrases that it has named.
HELD_KEYS, HELD_NAMES = 1 << 19, 1 << 22
#: Texts are told apart by marks of this many bits when phrases are named.
MARK_BITS = 16
_SPACE, _BREAK = 32, 10
_TABLE = LOWER.copy()
_TABLE[9] = _SPACE
_TABLE[[10, 11, 12, 13, *b".,;:!?"]] = _BREAK


class Pieces:
    """The words of some texts, and where pieces of text begin and end among them."""

    def __init__(self, column: pa.Array, words: Words):
        data, offsets = utf8(column)
        first, last = offsets[words.rows.start], offsets[words.rows.stop]
        self.words, self.data = words, _TABLE[data[first:last]]
        inside = (self.data != _SPACE) & (self.data != _BREAK)
        edges = np.zeros(len(self.data) + 1, dtype=bool)
        edges[offsets[words.rows.start : words.rows.stop + 1] - first] = True
        before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
        after = np.concatenate((inside[1:], [False])) if len(inside) else inside
        self.starts = np.flatnonzero(inside & (~before | edges[:-1]))
        self.ends = np.flatnonzero(inside & (~after | edges[1:])) + 1
        self.doc = np.repeat(np.arange(len(words.rows)), words.counts)
        self.piece = np.cumsum(self.data == _BREAK)[self.starts] + self.doc

    def runs(self, k: int) -> np.ndarray:
        """The first words of all runs of k words within a piece."""
        n = max(len(self.starts) - k + 1, 0)
        return np.flatnonzero(self.piece[:n] == self.piece[k - 1 : k - 1 + n])

    def keys(self, starts: np.ndarray, k: int, langs: np.ndarray) -> np.ndarray:
        """A key for the k words from each start, in the language of their document."""
        return self.words.run_hashes(k)[starts] ^ langs[self.doc[starts]]

    def phrase(self, word: int, k: int) -> str:
        return b" ".join(self.data[self.starts[word] : self.ends[word + k - 1]].tobytes().split()).decode()


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Pieces, np.ndarray]]:
    """All words of the batches, with the key of each document's language."""
    for batch in batches:
        langs = batch["lang_key"].to_numpy().view(np.uint64)
        for words in word_pieces(batch["text"], _TABLE):
            yield batch, Pieces(batch["text"], words), langs[words.rows.start : words.rows.stop]


def _in_shard(keys: np.ndarray, shard: np.ndarray) -> np.ndarray:
    return keys ^ (shard.astype(np.uint64) << np.uint64(20))


def _shard_key() -> Column:
    return F.col("key").bitwiseXOR(F.shiftleft(F.col("shard").cast("long"), 20))


class Witnesses:
    """Tells which texts name a phrase: those with the mark noted for its key.

    Two bitmaps over different bits of the keys let hardly any other text through.
    """

    _SHIFTS = (0, 30)

    def __init__(self, counts: DataFrame):
        mark = F.shiftleft(F.col("mark").cast("long"), BITS - MARK_BITS)
        self._filters = [KeyFilter(counts, F.shiftright("key", shift).bitwiseXOR(mark)) for shift in self._SHIFTS]

    def hits(self, keys: np.ndarray, marks: np.ndarray) -> np.ndarray:
        mark = marks.astype(np.uint64) << np.uint64(BITS - MARK_BITS)
        first, second = (f.hits((keys >> np.uint64(s)) ^ mark) for f, s in zip(self._filters, self._SHIFTS, strict=True))
        return first & second


def _mined(sizes: tuple[int, ...], pairs: KeyFilter | None = None, known: KeyFilter | None = None) -> Callable:
    """Count the runs of the given sizes by shard.

    With ``pairs``, only runs whose pairs are all frequent in the shard count. With ``known``,
    single words and the longer runs in it count, over all shards, each with the mark of a text that has it.
    """
    label = "shard" if known is None else "mark"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            keys, labels = (np.concatenate(c) for c in zip(*held, strict=True))
            _, firsts, counts = np.unique(_in_shard(keys, labels) if known is None else keys, return_index=True, return_counts=True)
            columns = [pa.array(keys[firsts].view(np.int64)), pa.array(labels[firsts]), pa.array(counts)]
            return pa.RecordBatch.from_arrays(columns, ["key", label, "n"])

        for batch, pieces, langs in _pieces(batches):
            labels = batch[label].to_numpy()[pieces.words.rows.start : pieces.words.rows.stop]
            if pairs is not None:
                starts = pieces.runs(2)
                frequent = np.zeros(len(pieces.starts) + LONGEST, dtype=bool)
                frequent[starts] = pairs.hits(_in_shard(pieces.keys(starts, 2, langs), labels[pieces.doc[starts]]))
            for k in sizes:
                starts = pieces.runs(k)
                for j in range(k - 1 if pairs is not None else 0):
                    starts = starts[frequent[starts + j]]
                keys = pieces.keys(starts, k, langs)
                if known is not None and k > 1:
                    found = known.hits(keys)
                    starts, keys = starts[found], keys[found]
                held.append((keys, labels[pieces.doc[starts]]))
                size += len(keys)
            if size > HELD_KEYS:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    return run


def _named(witnesses: Witnesses) -> Callable:
    """The text of each run where a task first meets a witness of it, and all words of a language as size 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter[str] = Counter()
        met = np.zeros(0, dtype=np.uint64)

        def table(rows: list[tuple]) -> pa.RecordBatch:
            kinds = (pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int64())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
            return pa.RecordBatch.from_arrays(columns, ["key", "lang", "phrase", "words", "n"])

        for batch, pieces, langs in _pieces(batches):
            marks = batch["mark"].to_numpy()[pieces.words.rows.start : pieces.words.rows.stop]
            of = batch["lang"].slice(pieces.words.rows.start, len(pieces.words.rows)).to_pylist()
            for lang, n in zip(of, pieces.words.counts.tolist(), strict=True):
                totals[lang] += n
            rows, fresh = [], [met]
            for k in range(1, LONGEST + 1):
                starts = pieces.runs(k)
                keys = pieces.keys(starts, k, langs)
                found = witnesses.hits(keys, marks[pieces.doc[starts]])
                keys, firsts = np.unique(keys[found], return_index=True)
                new = np.searchsorted(met, keys, side="left") == np.searchsorted(met, keys, side="right")
                fresh.append(keys[new])
                for key, word in zip(keys[new].view(np.int64).tolist(), starts[found][firsts][new].tolist(), strict=True):
                    rows.append((key, of[int(pieces.doc[word])], pieces.phrase(word, k), k, None))
            if rows:
                yield table(rows)
                met = np.sort(np.concatenate(fresh)) if len(met) < HELD_NAMES else np.zeros(0, dtype=np.uint64)
        if totals:
            yield table([(None, lang, "", 0, n) for lang, n in totals.items()])

    return run


def phrase_counts(docs: DataFrame, least: int, shards: int = SHARDS) -> DataFrame:
    """lang, phrase, words and n of every word and phrase that occurs ``least`` times in a language.

    ``docs`` has lang (not null) and text. The empty phrase counts all words of its language.
    """
    part = lambda parts: F.pmod(F.xxhash64("text"), F.lit(parts)).cast("int")
    texts = docs.select("lang", "text", F.xxhash64("lang").alias("lang_key"), part(shards).alias("shard"), part(1 << MARK_BITS).alias("mark"))

    def frequent(support: int, task: Callable) -> DataFrame:
        counts = texts.mapInArrow(task, "key long, shard int, n long").groupBy("key", "shard").agg(F.sum("n").alias("n"))
        return written(counts.where(F.col("n") >= support), "frequent")

    local = -(-least // shards)
    pairs = frequent(local, _mined((2,)))
    longer = frequent(local, _mined(tuple(range(3, LONGEST + 1)), pairs=KeyFilter(pairs, _shard_key())))
    candidates = KeyFilter(pairs.union(longer), F.col("key"))
    counts = texts.mapInArrow(_mined(tuple(range(1, LONGEST + 1)), known=candidates), "key long, mark int, n long")
    counts = counts.groupBy("key").agg(F.sum("n").alias("n"), F.min("mark").alias("mark"))
    counts = written(counts.where(F.col("n") >= least), "phrase_keys")
    found = written(texts.mapInArrow(_named(Witnesses(counts)), "key long, lang string, phrase string, words int, n long"), "names")
    names = found.where("words > 0").groupBy("key").agg(F.min(F.struct("lang", "phrase", "words")).alias("name"))
    totals = found.where("words = 0").groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return written(names.join(counts.select("key", "n"), "key").select("name.*", "n").union(totals), "phrases")


def _part(first: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def _scored(frequent: DataFrame) -> DataFrame:
    """Phrases of two words and more with a, l, r and the score of their weakest cut."""
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    cuts = frequent.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), cut)
    cuts = cuts.select("*", _part(F.lit(1), F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("words")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    # Decimals hold the products, which may pass 64 bits.
    score = F.expr("2000000 * cast(a as decimal(20, 0)) div (l + r)").alias("score")
    weakest = cuts.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("weakest"))
    return weakest.select("lang", "phrase", "words", "a", "weakest.l", "weakest.r", "weakest.score")


def collocations(
    docs: DataFrame, least: int = 30, top: int = 2000, shards: int = SHARDS, text_col: str = "text", lang_col: str = "lang",
) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of each language's ``top`` phrases of two to four words.

    ``a`` counts a phrase, ``l`` and ``r`` its two parts at the cut where they hold together
    least, ``n`` all words of the language; the score is 2,000,000 a / (l + r), rounded down.
    Words are compared without regard to capitals A-Z; phrases don't cross punctuation or line ends. A
    phrase of which 80 % lies within one longer phrase is left out. Null texts are empty, a
    null language is ``und``, and repeated rows count each. Other columns are not read.
    """
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counts = phrase_counts(docs, least, shards)
    frequent = counts.where("words > 0")
    places = F.expr("explode(flatten(transform(sequence(2, words - 1), k -> transform(sequence(1, words - k + 1), i -> struct(i, k))))) as part")
    inner = frequent.where("words > 2").select("lang", "phrase", "n", places)
    inner = inner.groupBy("lang", _part(F.col("part.i"), F.col("part.k")).alias("phrase")).agg(F.max("n").alias("longer"))
    kept = _scored(frequent).join(inner, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 80 * a")
    kept = written(kept, "collocations")
    best = kept.selectExpr("*", "row_number() over (partition by lang order by score desc, a desc, phrase) as rank").where(F.col("rank") <= top)
    words = counts.where("words = 0").select("lang", "n")
    return best.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language over all documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
