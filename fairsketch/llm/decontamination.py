"""Find documents that hold benchmark items, also with their sentences in another order.

Greedy string tiling: the longest stretch of words that an item and a document share is
marked in both, then the longest among the words left, and so on down to ``LEAST`` words.
An item leaks if the tiles cover a large share of it, wherever they lie in the document.

A tile is made of runs of ``LEAST`` words that both hold, so these runs are the seeds: a join
on an item's rarer ones finds the pairs to compare, and of a document only the stretches made of
seeds are kept. Items shorter than that are looked up whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairsketch.llm.keyfilter import KeyFilter
from fairsketch.llm.wordhash import PLAIN, word_pieces
from fairsketch.sources.tables import read_table
from fairsketch.workspace import written

LEAST = 5
COVERED = 0.6
_BASE = 0x9E3779B97F4A7C15
_PARTS = "id long, n long, seeds array<long>, times array<long>, words binary"


def _parts(known: KeyFilter | None, least: int, short: Sequence[int]):
    """Each text's seeds, how often it has each, and the words of the stretches that they form, with breaks between.

    With ``known``, seeds are the runs in it of ``least`` words or of one of the lengths in
    ``short``. Without it, they are all runs of ``least`` words, and a shorter text is one seed.
    Texts without seeds have no row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            for words in word_pieces(batch["text"], PLAIN):
                edges = np.zeros(len(words.hashes) + 1, dtype=np.int64)
                docs, seeds = [], []
                for size in (least, *short):
                    starts, doc = words.runs(size)
                    hashes = words.run_hashes(size)[starts]
                    of = known.hits(hashes) if known is not None else (size == least) | (words.counts[doc] == size)
                    np.add.at(edges, starts[of], 1)
                    np.add.at(edges, starts[of] + size, -1)
                    docs.append(doc[of])
                    seeds.append(hashes[of])
                inside, doc, seed = np.cumsum(edges[:-1]) > 0, np.concatenate(docs), np.concatenate(seeds)
                rows = []
                for d in np.unique(doc).tolist():
                    own = slice(words.first[d], words.first[d + 1])
                    stretches = np.where(inside[own], words.hashes[own], 0)
                    # One break stands for all words between two stretches.
                    stretches = stretches[(stretches != 0) | np.concatenate(([False], stretches[:-1] != 0))]
                    keys, times = np.unique(seed[doc == d], return_counts=True)
                    rows.append((ids[words.rows.start + d], words.counts[d], keys.view(np.int64), times, stretches.tobytes()))
                columns = list(zip(*rows, strict=True)) or [()] * 5
                kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["id", "n", "seeds", "times", "words"])

    return run


def _telling(seeds: DataFrame, parts: DataFrame, covered: float, least: int) -> DataFrame:
    """The seeds of each item without its most common ones, as many as a leak can do without.

    Tiles that cover the share ``covered`` of an item hold one of its seeds for each ``least``
    words at least. So that many less one may be left out, and a phrase that many items and
    documents share does not pair them all.
    """
    common = parts.select(F.explode("seeds").alias("seed")).groupBy("seed").agg(F.count("*").alias("found_in"))
    so_far = F.sum("times").over(Window.partitionBy("item").orderBy(F.desc("found_in"), "seed").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    needed = F.ceil(F.col("n") * covered / least)
    return seeds.join(common, "seed").withColumn("so_far", so_far).where((F.col("so_far") >= needed) | (F.col("n") < least)).select("seed", "item")


def rolling_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin: the hash of every run of ``size`` words, from sums that run through all of them."""
    powers = np.cumprod(np.full(len(words) + 1, _BASE, dtype=np.uint64), dtype=np.uint64)
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(words * powers[:-1], dtype=np.uint64)))
    starts = np.arange(max(len(words) - size + 1, 0))
    # Shifted to the same power, so that equal runs have equal hashes wherever they stand.
    return (sums[starts + size] - sums[starts]) * powers[len(words) - starts]


def _places(item: np.ndarray, text: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each start in the item of ``size`` free words that the text has too, with their starts there."""
    both = rolling_hashes(np.concatenate((item, text)), size)
    if len(item) < size or len(text) < size:
        return
    ours, theirs = both[: len(item) - size + 1], both[len(item) :]
    free = np.convolve(text == 0, np.ones(size, dtype=np.int64), "valid") == 0
    order = np.argsort(theirs, kind="stable")
    low, high = (np.searchsorted(theirs[order], ours, side=side) for side in ("left", "right"))
    for i in np.flatnonzero((high > low) & (np.convolve(item == 0, np.ones(size, dtype=np.int64), "valid") == 0)).tolist():
        places = order[low[i] : high[i]]
        places = places[free[places]]
        if len(places):
            yield i, places


def tiles(item: Sequence[int], text: Sequence[int], least: int) -> list[tuple[int, int, int]]:
    """Tiles (place in item, place in text, length), longest first; words equal to 0 match nothing.

    The longest length that both still share is found by halving, since any part of a match
    matches too. All runs of that length are then marked, and the search goes on below it.
    """
    left, right = (np.array(words, dtype=np.uint64) for words in (item, text))
    found, most = [], min(len(left), len(right))
    while most >= least:
        low, high = least - 1, most
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if next(_places(left, right, middle), None) else (low, middle - 1)
        most = low
        if most < least:
            break
        for i, places in list(_places(left, right, most)):
            if not left[i : i + most].all():
                continue
            for j in places.tolist():
                if right[j : j + most].all():
                    left[i : i + most] = right[j : j + most] = 0
                    found.append((i, j, most))
                    break
    return found


def _tiled(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            covered = []
            for item, text in zip(batch["item_words"], batch["words"], strict=True):
                item, text = (np.frombuffer(w.as_buffer(), dtype=np.uint64) for w in (item, text))
                covered.append(sum(size for *_, size in tiles(item, text, min(least, len(item) or 1))))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["item"], batch["n"], pa.array(covered, pa.int64())], ["id", "item", "n", "covered"])

    return run


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, covered: float = COVERED, least: int = LEAST,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """doc_id, item_id, n_words, n_covered and coverage of every benchmark item in a document.

    Words are compared without case and punctuation. An item counts as held if tiles of
    ``least`` words or more cover the share ``covered`` of its words. A shorter item must stand
    in the text whole. Null and empty texts match nothing. Rows that repeat an id or a text are each compared, and equal
    results come once. Other columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).withColumn("id", F.xxhash64("doc_id", "text"))
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).withColumn("id", F.xxhash64("item_id", "text"))
    item_parts = written(items.select("id", "text").mapInArrow(_parts(None, least, range(1, least)), _PARTS).dropDuplicates(["id"]), "items")
    short = [r["n"] for r in item_parts.where(F.col("n") < least).select("n").distinct().collect()]
    each = F.explode(F.arrays_zip("seeds", "times")).alias("s")
    seeds = written(item_parts.select(F.col("id").alias("item"), "n", each).select("item", "n", F.col("s.seeds").alias("seed"), "s.times"), "seeds")
    known = KeyFilter(seeds, F.col("seed"))
    parts = written(docs.select("id", "text").mapInArrow(_parts(known, least, short), _PARTS).dropDuplicates(["id"]), "parts")
    telling = written(_telling(seeds, parts, covered, least), "telling_seeds")
    pairs = parts.select("id", F.explode("seeds").alias("seed")).join(telling, "seed").select("id", "item").distinct()
    both = pairs.join(parts.select("id", "words"), "id")
    both = both.join(item_parts.select(F.col("id").alias("item"), "n", F.col("words").alias("item_words")), "item")
    found = both.select("id", "item", "n", "item_words", "words").mapInArrow(_tiled(least), "id long, item long, n long, covered long")
    found = written(found.where(F.col("covered") >= covered * F.col("n")), "leaks")
    return (
        found.join(docs.select("id", "doc_id").distinct(), "id")
        .join(items.select(F.col("id").alias("item"), "item_id").distinct(), "item")
        .select("doc_id", "item_id", F.col("n").alias("n_words"), F.col("covered").alias("n_covered"), (F.col("covered") / F.col("n")).alias("coverage"))
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
