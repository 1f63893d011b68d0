"""Pack tokenized documents into sequences of a fixed number of tokens (best fit).

The packing is planned over the counts of lengths, not over documents: at most ``capacity``
lengths, whatever the size of the input. Each rule of the plan gives a range of the pieces of
one length, by rank, their sequences and offsets; the pieces then take their places by a join
on length and rank.
"""

from __future__ import annotations

import os
import zlib
from array import array
from bisect import bisect_left, insort
from codecs import charmap_decode
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fairsketch.llm.wordhash import text_groups
from fairsketch.sources.tables import read_table
from fairsketch.workspace import written

CAPACITY = 4096
END = 1
#: Bytes of words and their ids that a task keeps; beyond it the store is emptied and filled anew.
KNOWN_BYTES = 48 << 20
#: What a word and its ids take besides their own bytes.
_ENTRY_BYTES = 166
#: Byte-level BPE names bytes that don't print by the characters from 256 on, in order.
_UNPRINTED = [*range(33), *range(127, 161), 173]
_BYTE_NAMES = "".join(chr(256 + _UNPRINTED.index(b) if b in _UNPRINTED else b) for b in range(256))
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, token_ids binary, task int, task_rank long"


class WordTokens:
    """Token ids of texts, word by word, for tokenizers that never join words over white space.

    The tokenizer must ignore case, and make a full stop or comma after a letter a token of
    its own, as word-level BPE with lower-casing does.
    """

    def __init__(self, tokenizer: str):
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._ids: dict[bytes, bytes] = {}
        self._bytes = 0

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        texts = [(t if b"<|" in t else t.lower()).split() for t in texts]
        words = set().union(*texts)
        new = words.difference(self._ids)
        if self._bytes > KNOWN_BYTES:
            self.forget()
            new = words
        known = len(self._ids)
        self._learn(new)
        self._bytes += (len(self._ids) - known) * _ENTRY_BYTES + sum(map(len, new)) + sum(map(len, map(self._ids.__getitem__, new)))
        return [b"".join(map(self._ids.__getitem__, t)) for t in texts]

    def forget(self) -> None:
        """Empty the store, so that an idle worker keeps the tokenizer alone."""
        self._ids, self._bytes = {}, 0

    def _learn(self, words: set[bytes]) -> None:
        stopped = [w for w in words if w[-1] in b".," and w[-2:-1].isalpha() and w[:-1].islower()]
        letters, rest = [], []
        for w in words.difference(stopped).union((w[:-1] for w in stopped), (b".", b",")).difference(self._ids):
            # Lower-case Latin letters need no normalizing or splitting, only the bytes' names.
            if w.isalpha() and w.islower() or (text := w.decode()).isalpha() and text.islower() and max(text) < "\u0250":
                letters.append(w)
            else:
                rest.append(w)
        if letters:
            tokenize, ids, ends = self._tokenizer.model.tokenize, [], [0]
            for named in charmap_decode(b",".join(letters), "strict", _BYTE_NAMES)[0].split(","):
                ids += [t.id for t in tokenize(named)]
                ends.append(4 * len(ids))
            ids = array("I", ids).tobytes()
            self._ids.update((w, ids[a:b]) for w, a, b in zip(letters, ends[:-1], ends[1:], strict=True))
        for at in range(0, len(rest), 4096):
            some = rest[at : at + 4096]
            found = self._tokenizer.encode([w.decode() for w in some], is_pretokenized=True, add_special_tokens=False)
            ids = array("I", found.ids).tobytes()
            edges = np.searchsorted(np.array([-1 if w is None else w for w in found.word_ids]), np.arange(len(some) + 1))
            self._ids.update((w, ids[4 * a : 4 * b]) for w, a, b in zip(some, edges[:-1].tolist(), edges[1:].tolist(), strict=True))
        self._ids.update((w, self._ids[w[:-1]] + self._ids[w[-1:]]) for w in stopped)


@cache
def word_tokens(tokenizer: str) -> WordTokens:
    """One tokenizer for each Python worker."""
    return WordTokens(tokenizer)


def _cut(tokenizer, capacity: int, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, task = word_tokens(tokenizer.value), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        last, width = np.array([end], dtype="<u4").tobytes(), 4 * capacity
        for batch in batches:
            for part in text_groups(batch):
                texts = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in part["text"]]
                rows = []
                for doc, ids in zip(part["doc_id"].to_pylist(), tokens.encode(texts), strict=True):
                    ids += last
                    for k in range(0, len(ids), width):
                        piece = ids[k : k + width]
                        n = len(piece) // 4
                        rows.append((doc, k // width, k // 4, n, zlib.crc32(piece), piece, task, seen[n]))
                        seen[n] += 1
                yield _batch(rows)
        tokens.forget()

    return run


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
    names = [c.split()[0] for c in _PIECES.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit, longest first, over counts of lengths.

    Each rule (length, from, to, sequence, each, offset) places the pieces of a length with
    ranks from ``from`` to before ``to``: ``each`` to a sequence, counted up from
    ``sequence``, side by side from ``offset``.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens: ranges of sequences (first, number)
    sizes: list[int] = []
    rules, sequences = [], 0

    def put(free: int, first: int, number: int) -> None:
        if free and number:
            if free not in room:
                room[free] = []
                insort(sizes, free)
            room[free].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                number = -(-left // (capacity // length))
                put(capacity, sequences, number)
                sequences += number
                continue
            free = sizes[at]
            first, number = room[free].pop()
            if not room[free]:
                del room[free], sizes[at]
            each = min(free // length, left)
            used = min(number, left // each)
            rules.append((length, rank, rank + used * each, first, each, capacity - free))
            put(free, first + used, number - used)
            put(free - each * length, first, used)
            rank, left = rank + used * each, left - used * each
    return rules


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = CAPACITY,
    end: int = END,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize every text, add the end token, and place all pieces in sequences.

    Returns a row per piece: doc_id, piece (from 0), start (the document's tokens before
    it), length, ids_crc32, token_ids (little-endian unsigned 32-bit), sequence_id and offset.
    Only documents longer than ``capacity`` are cut. Null and empty texts have the end
    token alone; rows that repeat an id are packed each for itself. The tokenizer (a
    ``tokenizers`` JSON file) must split at white space. Other columns are not read.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    # Written once: the ranks that a task hands out hold for the rows it wrote.
    pieces = written(docs.mapInArrow(_cut(tokenizer, capacity, end), _PIECES), "pieces", "zstd")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    by_task = written(by_task.select("length", "task", "n", F.coalesce(before, F.lit(0)).alias("before")), "lengths")
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(best_fit_plan(counts, capacity), dtype=np.int64).reshape(-1, 6)
    rules = spark.createDataFrame(pa.Table.from_arrays(list(map(pa.array, plan.T)), ["length", "low", "high", "sequence", "each", "at"]))
    ranked = pieces.join(by_task.drop("n"), ["length", "task"]).withColumn("rank", F.col("before") + F.col("task_rank"))
    step = F.col("rank") - F.col("low")
    # The plan has a few rules for each length and never grows with the documents.
    return (
        ranked.join(F.broadcast(rules), "length")
        .where("rank >= low and rank < high")
        .select(
            "doc_id", "piece", "start", "length", "ids_crc32", "token_ids",
            (F.col("sequence") + F.floor(step / F.col("each"))).alias("sequence_id"),
            (F.col("at") + step % F.col("each") * F.col("length")).alias("offset"),
        )
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer).drop("token_ids")
