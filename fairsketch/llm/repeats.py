"""Remove passages that an earlier document already holds (substring de-duplication).

A passage repeats when a window of ``WINDOW`` consecutive words also starts in a document
with a smaller id. Every word of such a window is removed; windows are judged on the input.

The search follows recompression. Rounds of pair compression name neighbouring words, then
neighbouring names, by a hash of what they stand for, so all tasks give equal passages the
same interior names without talking to each other. Each window takes the smallest name that
lies far enough inside it to depend on nothing outside, with the three words on either side
of its start; equal windows therefore take equal keys. Only windows whose key occurs in
several documents are then compared in full. Equal neighbours draw the same side
in every round and are never paired, so a run of one word keeps that word's name, which a
document reports once.

Whole copies of an earlier text repeat from end to end. They are found by a digest of the
text and take no part in the search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.llm.keyfilter import KeyFilter
from fairsketch.llm.wordhash import Words, mixed, word_pieces
from fairsketch.sources.tables import read_table
from fairsketch.workspace import written

WINDOW = 13
ROUNDS = 2
#: After two rounds a name covers at most 4 words and its extent depends on at most 3 words
#: on either side, so each window of 13 words holds a name of its own between these offsets.
MARGIN = 3
_NONE = np.uint64(2**64 - 1)
_LAST_ID = 2**63 - 1
#: Low bits of a row's key, which tell apart rows that repeat an id with another text.
TAG_BITS = 24
TAG = (1 << TAG_BITS) - 1


def compressed(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each word where a name starts after all rounds: the name, and the words it covers.

    Other words have length 0. In each round a name on the left side merges with a right
    neighbour on the right side, within one document; a hash of the name draws the side.
    """
    names = words.hashes
    at = np.arange(len(names))
    doc = np.repeat(np.arange(len(words.counts)), words.counts)
    for k in range(1, ROUNDS + 1):
        left = (mixed(names + np.uint64(k)) & np.uint64(1)) == 0
        pair = left[:-1] & ~left[1:] & (doc[at[:-1]] == doc[at[1:]])
        joined = np.flatnonzero(pair)
        named = names.copy()
        named[joined] = mixed(names[joined] * np.uint64(0xC2B2AE3D27D4EB4F) + names[joined + 1] + np.uint64(k))
        keep = np.ones(len(names), dtype=bool)
        keep[joined + 1] = False
        names, at = named[keep], at[keep]
    name = np.full(len(words.hashes), _NONE)
    length = np.zeros(len(words.hashes), dtype=np.int64)
    name[at], length[at] = names, np.diff(at, append=len(length))
    # The last name of a document ends with it, which the distance to the next name also says.
    return name, length


def window_names(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window's start, document and key: the smallest name in it with the words around."""
    starts, doc = words.runs(WINDOW)
    name, length = compressed(words)
    least = np.full(max(len(name) - WINDOW + 1, 0), _NONE)
    around = np.arange(len(least))
    for offset in range(WINDOW - 2 * MARGIN):
        part = slice(offset + MARGIN, offset + MARGIN + len(least))
        smaller = (name[part] < least) & (length[part] <= WINDOW - 2 * MARGIN - offset)
        least[smaller] = name[part][smaller]
        around[smaller] = np.flatnonzero(smaller) + offset
    return starts, doc, words.run_hashes(2 * MARGIN + 1)[around[starts]]


class Copies:
    """Rows whose whole text an earlier document has, as ``row`` keys, and a test for tasks.

    The test uses two bitmaps: one of the copies, and one of the other rows that the first
    takes for copies. A row is passed over only if the second doesn't know it, so every row
    that isn't a copy is searched; a copy that both know is searched too, without harm.
    """

    def __init__(self, keyed: DataFrame):
        digests = written(keyed.select("id", "row", F.xxhash64("text").alias("digest"), F.length("text").alias("size")), "digests")
        first = digests.groupBy("digest", "size").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
        self.rows = written(
            digests.withColumn("key", F.negate("digest"))
            .join(first.select(F.negate("digest").alias("key"), "size", "low"), ["key", "size"])
            .where("id > low")
            .select("id", "row")
            .distinct(),
            "copies",
        )
        self._taken = KeyFilter(self.rows, F.col("row"))
        doubtful = digests.select("row").mapInArrow(self._hits, "row long")
        self._spared = KeyFilter(doubtful.join(self.rows, "row", "left_anti"), F.col("row"))

    def _hits(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taken = self._taken
        for batch in batches:
            yield batch.filter(pa.array(taken.hits(batch["row"].to_numpy().view(np.uint64))))

    def others(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        row = batch["row"].to_numpy().view(np.uint64)
        return batch.filter(pa.array(~self._taken.hits(row) | self._spared.hits(row)))

    def __getstate__(self) -> dict:
        return {"_taken": self._taken, "_spared": self.__dict__.get("_spared")}


def _names(copies: Copies):
    """Each document's chosen keys, once each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(copies.others, batches):
            ids = batch["id"].to_numpy()
            for words in word_pieces(batch["text"]):
                _, doc, chosen = window_names(words)
                for _ in range(2):  # neighbouring windows mostly agree; sorting the rest is cheap
                    new = np.ones(len(doc), dtype=bool)
                    new[1:] = (chosen[1:] != chosen[:-1]) | (doc[1:] != doc[:-1])
                    chosen, doc = chosen[new], doc[new]
                    order = np.lexsort((chosen, doc))
                    chosen, doc = chosen[order], doc[order]
                out = [pa.array(chosen.view(np.int64)), pa.array(ids[words.rows.start + doc])]
                yield pa.RecordBatch.from_arrays(out, ["name", "id"])

    return run


def _windows(copies: Copies, shared: KeyFilter):
    """All windows whose key several documents have; ``place`` holds the start and the row's tag."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(copies.others, batches):
            ids, rows = batch["id"].to_numpy(), batch["row"].to_numpy()
            for words in word_pieces(batch["text"]):
                starts, doc, chosen = window_names(words)
                found = shared.hits(chosen)
                starts, doc = starts[found], doc[found]
                row = words.rows.start + doc
                place = ((starts - words.first[doc]) << TAG_BITS) | (rows[row] & TAG)
                out = [words.run_hashes(WINDOW)[starts].view(np.int64), ids[row], place]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in out], ["window", "id", "place"])

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total, removed, kept = [], [], []
        for text, starts, copy in zip(batch["text"], batch["starts"], batch["copy"], strict=True):
            words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
            total.append(len(words))
            if copy.as_py():
                words = words if len(words) < WINDOW else []
            elif starts.is_valid:
                edge = np.zeros(len(words) + 1, dtype=np.int64)
                at = starts.values.to_numpy()
                edge[at] += 1
                np.subtract.at(edge, at + WINDOW, 1)
                left = np.cumsum(edge[:-1]) == 0
                words = [w for w, keep in zip(words, left.tolist(), strict=True) if keep]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_text"],
        )


def _tag(column: str) -> Column:
    return F.col(column).bitwiseAND(F.lit(TAG)).alias("tag")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut repeated passages out of every text; one row per input row.

    Returns doc_id, n_words, n_removed and kept_text (the words left, joined by one space).
    Null and blank texts have no words. Rows that share an id are one document to each
    other: they never make each other repeat. Rows without an id count as the last
    documents. Other columns of the input are not read.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    keyed = docs.select(
        F.coalesce("doc_id", F.lit(_LAST_ID)).alias("id"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("row", F.xxhash64("id", "text"))
    copies = Copies(keyed)
    names = keyed.mapInArrow(_names(copies), "name long, id long")
    shared = names.groupBy("name").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    windows = keyed.mapInArrow(_windows(copies, KeyFilter(shared, F.col("name"))), "window long, id long, place long")
    first = windows.groupBy("window").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    # Joining on another expression of the key deals both sides out anew, so that Spark can
    # split the tasks that hold a passage found in a large share of all documents.
    repeated = windows.withColumn("key", F.negate("window")).join(
        first.select(F.negate("window").alias("key"), "low"), "key"
    ).where("id > low")
    found = repeated.select("id", _tag("place"), F.shiftright("place", TAG_BITS).alias("start"), F.lit(False).alias("copy"))
    found = found.union(copies.rows.select("id", _tag("row"), F.lit(None).cast("long"), F.lit(True)))
    starts = found.groupBy("id", "tag").agg(F.collect_list("start").alias("starts"), F.max("copy").alias("copy"))
    return (
        keyed.select("id", "text", _tag("row"))
        .join(starts, ["id", "tag"], "left")
        .select(F.when(F.col("id") < _LAST_ID, F.col("id")).alias("doc_id"), "text", "starts", "copy")
        .mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept_text string")
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words before and after removal, with a digest of what is left."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
