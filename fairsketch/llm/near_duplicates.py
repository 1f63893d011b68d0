"""Find near-duplicate documents with SetSketch registers.

A document's set holds its distinct runs of ``shingle`` words. A register keeps the
smallest of one hash over the set on an exponential scale, so registers merge by maximum
and two documents agree on a register about as often as their sets overlap. Documents that
agree on a whole band of registers are compared: first by the maximum-likelihood estimate
of their similarity from all registers, then, if that comes near, on the full sets.

Equal sets become one node before anything is compared. Within a bucket of nodes that share
a band, all are compared with one leader, the node that meets most others over all bands,
which in a large group of edited copies is the text they come from. Further turns take other
leaders, different ones for each band, and compare only nodes that no link connects to them
yet, until a turn finds few links. So large groups are connected at a comparison for each member and turn, not one for each pair.

The nodes of buckets that still hold pairs never compared are then searched completely: two
sets that overlap enough share one of their rarest shingles, so all such pairs are compared
unless links connect them already. Texts on a common template, each just below the wanted
similarity to the others, share only the template's shingles, which aren't rare, and cost no comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.llm.components import connected
from fairsketch.llm.keyfilter import KeyFilter
from fairsketch.llm.wordhash import LOWER, Words, mixed, word_pieces
from fairsketch.sources.tables import read_table
from fairsketch.workspace import written

BANDS, ROWS = 28, 4
REGISTERS = BANDS * ROWS
#: Base, rate and largest value of the registers (16 bits each).
BASE, RATE, LARGEST = 1.001, 20.0, 65535
#: Pairs whose estimate lies this far below the wanted similarity aren't compared in full:
#: about five standard errors of the estimate.
SLACK = 0.2
#: Shingles are counted in 2**PLACES places to tell rare ones; shared places only make a shingle seem less rare.
PLACES = 20
#: The complete search starts after a turn that found no more links than this. Nearly as many links as
#: that, times the size of a group, may be left, so the number doesn't grow with the input.
FEW_LINKS = 100
_SEEDS = mixed(np.arange(1, 2 * REGISTERS + 1, dtype=np.uint64)).reshape(2, REGISTERS) | np.uint64(1)


def shingle_sets(words: Words, shingle: int) -> list[np.ndarray]:
    """Each document's sorted distinct shingle hashes; fewer words than a shingle are one."""
    hashes = words.run_hashes(shingle)
    sets = []
    for start, n in zip(words.first[:-1].tolist(), words.counts.tolist(), strict=True):
        if n >= shingle:
            sets.append(np.unique(hashes[start : start + n - shingle + 1]))
        elif n:
            whole = Words(range(1), words.hashes[start : start + n], np.array([0, n]))
            sets.append(whole.run_hashes(n, salt=n + 1))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """The SetSketch registers of sets that aren't empty, one row each."""
    elements = np.concatenate(sets)
    starts = np.concatenate(([0], np.cumsum([len(s) for s in sets])[:-1]))
    smallest = np.empty((REGISTERS, len(sets)), dtype=np.uint64)
    for i in range(REGISTERS):
        smallest[i] = np.minimum.reduceat((elements ^ _SEEDS[0, i]) * _SEEDS[1, i], starts)
    share = (smallest.T.astype(np.float64) + 1) / 2.0**64
    spaced = 1 - np.log(-np.log1p(-np.minimum(share, 1 - 1e-16)) / RATE) / np.log(BASE)
    return np.clip(np.floor(spaced), 0, LARGEST).astype(np.uint16)


def estimated_similarity(x: np.ndarray, y: np.ndarray, nx: np.ndarray, ny: np.ndarray) -> np.ndarray:
    """The likeliest Jaccard similarity of each pair, given its registers and set sizes."""
    above, below = (x > y).sum(axis=1)[:, None], (x < y).sum(axis=1)[:, None]
    u, v = (nx / (nx + ny))[:, None], (ny / (nx + ny))[:, None]
    similarity = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)

    def chance(part: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.clip(part, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-12, 1)

    more, less = chance(u - v * similarity), chance(v - u * similarity)
    same = np.clip(1 - more - less, 1e-12, 1)
    fit = above * np.log(more) + below * np.log(less) + (x.shape[1] - above - below) * np.log(same)
    return similarity[np.arange(len(x)), fit.argmax(axis=1)]


def _digests(sets: list[np.ndarray]) -> np.ndarray:
    return np.array([mixed(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64)


def _sketches(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_pieces(batch["text"], LOWER):
                sets = shingle_sets(words, shingle)
                sizes = np.array([len(s) for s in sets])
                rows = [b""] * len(sets)
                if sizes.any():
                    filled = np.flatnonzero(sizes)
                    for i, row in zip(filled, registers([sets[i] for i in filled]), strict=True):
                        rows[i] = row.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(words.rows.start, len(sets)), pa.array(sizes), pa.array(_digests(sets)), pa.array(rows, pa.binary())],
                    ["doc_id", "n_shingles", "node", "registers"],
                )

    return run


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            rows = np.frombuffer(b"".join(batch["registers"].to_pylist()), dtype=np.uint16).reshape(-1, BANDS, ROWS)
            key = np.tile(np.arange(BANDS, dtype=np.uint64), (len(rows), 1))
            for i in range(ROWS):
                key = mixed(key * np.uint64(65537) + rows[:, :, i])
            node = np.repeat(batch["node"].to_numpy(), BANDS)
            yield pa.RecordBatch.from_arrays([pa.array(key.ravel().view(np.int64)), pa.array(node)], ["bucket", "node"])


def _sets_of(wanted: KeyFilter, shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_pieces(batch["text"], LOWER):
                sets = shingle_sets(words, shingle)
                node = _digests(sets)
                found = np.flatnonzero(wanted.hits(node.view(np.uint64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[found]), pa.array([sets[i].tobytes() for i in found], pa.binary())], ["node", "shingles"]
                )

    return run


def _likely(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x, y = (np.frombuffer(b"".join(batch[c].to_pylist()), dtype=np.uint16).reshape(-1, REGISTERS) for c in ("xr", "yr"))
                near = estimated_similarity(x, y, batch["xn"].to_numpy(), batch["yn"].to_numpy()) >= percent / 100 - SLACK
                yield batch.select(["a", "b"]).filter(pa.array(near))

    return run


def _linked(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for x, y in zip(batch["xs"], batch["ys"], strict=True):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (x, y))
                both = np.sort(np.concatenate((x, y)))
                common = int((both[1:] == both[:-1]).sum())
                near.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return run


def _places(shingles: np.ndarray) -> np.ndarray:
    return (mixed(shingles) >> np.uint64(64 - PLACES)).astype(np.int64)


def _tallies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tally = np.zeros(1 << PLACES, dtype=np.int64)
    for batch in batches:
        for x in batch["shingles"]:
            np.add.at(tally, _places(np.frombuffer(x.as_buffer(), dtype=np.uint64)), 1)
    filled = np.flatnonzero(tally)
    yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(tally[filled])], ["place", "n"])


def _rarest(tally: Broadcast, percent: int):
    """The shingles of each set of which a similar set must share one, rarest first.

    ``left`` counts the shingles from this one on. Shingles that no other set has are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, rows, left, sizes = [np.zeros(0, dtype=np.uint64)], [], [], []
            for x in batch["shingles"]:
                x = np.frombuffer(x.as_buffer(), dtype=np.uint64)
                seen = tally.value[_places(x)]
                first = np.lexsort((x, seen))[: len(x) - -(-percent * len(x) // 100) + 1]
                shared = np.flatnonzero(seen[first] > 1)
                shingles.append(x[first[shared]])
                left.append(len(x) - shared)
                rows.append(len(shared))
                sizes.append(len(x))
            if rows:
                columns = [pa.array(np.repeat(batch[c].to_numpy(), rows)) for c in ("node", "root")]
                columns += [pa.array(np.repeat(np.array(sizes), rows)), pa.array(np.concatenate(left))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(shingles).view(np.int64)), *columns], ["shingle", "node", "root", "n", "left"]
                )

    return run


def _sharing_rare(open_nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of nodes with different roots that may be similar, by their rarest shingles."""
    held = written(sets.join(open_nodes, "node").select("node", "root", "shingles"), "open_sets")
    tally = np.zeros(1 << PLACES, dtype=np.int64)
    for place, n in held.select("shingles").mapInArrow(_tallies, "place long, n long").groupBy("place").agg(F.sum("n")).toLocalIterator():
        tally[place] = n
    tally = held.sparkSession.sparkContext.broadcast(tally)
    rare = held.mapInArrow(_rarest(tally, percent), "shingle long, node long, root long, n long, left long")
    # The smaller set of a pair shares one of its very first shingles.
    rare = written(rare.withColumn("early", F.expr(f"left * {100 + percent} >= {2 * percent} * n")), "rare_shingles")
    roots = rare.groupBy("shingle", "root").agg(F.count("*").alias("size"), F.max("early").alias("early"))
    main = roots.groupBy("shingle").agg(
        F.max_by("root", F.struct("size", "root")).alias("main"), F.count("*").alias("n_roots"), F.max("early").alias("early")
    ).where("n_roots > 1 and early")
    # A shingle's most frequent root may hold very many nodes; they meet only nodes of other roots.
    rare = rare.withColumn("key", F.negate("shingle")).join(main.select(F.negate("shingle").alias("key"), "main"), "key")
    rare = written(rare.select("shingle", "node", "root", "n", "left", "early", (F.col("root") == F.col("main")).alias("in_main")), "rare_shingles")
    sides = F.when(F.col("in_main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    small = rare.where("early").select("shingle", F.col("in_main").alias("side"), *(F.col(c).alias("a_" + c) for c in ("node", "root", "n", "left")))
    large = rare.select("shingle", F.explode(sides).alias("side"), *(F.col(c).alias("b_" + c) for c in ("node", "root", "n", "left")))
    enough = F.expr(f"least(a_left, b_left) * {100 + percent} >= {percent} * (a_n + b_n)")
    met = small.join(large, ["shingle", "side"]).where("a_root != b_root and a_n <= b_n").where(enough)
    return met.select(F.least("a_node", "b_node").alias("a"), F.greatest("a_node", "b_node").alias("b")).distinct()


def _with_both(pairs: DataFrame, nodes: DataFrame, columns: dict[str, str]) -> DataFrame:
    for end, mark in (("a", "x"), ("b", "y")):
        pairs = pairs.join(nodes.select(F.col("node").alias(end), *(F.col(c).alias(mark + s) for c, s in columns.items())), end)
    return pairs


def near_duplicates(
    docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents connected by links of at least ``percent`` % Jaccard similarity.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest doc_id
    that links reach from the document, itself included) and kept (whether that is its
    own). A-Z count as a-z. Documents without words have an empty set and no links; a
    row without an id is in a component of its own unless linked, and is kept only if
    nothing with an id is linked to it. Other columns of the input are not read.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = written(
        docs.mapInArrow(_sketches(shingle), "doc_id long, n_shingles long, node long, registers binary"), "sketches"
    )
    nodes = written(
        sketches.where("n_shingles > 0")
        .groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("registers").alias("registers")),
        "nodes",
    )
    buckets = nodes.select("node", "registers").mapInArrow(_bands, "bucket long, node long")
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = written(
        buckets.withColumn("key", F.negate("bucket")).join(shared.select(F.negate("bucket").alias("key"), "size"), "key").drop("key"),
        "buckets",
    )
    met = members.groupBy("node").agg(F.sum("size").alias("met"))
    sets = written(
        docs.select("text")
        .mapInArrow(_sets_of(KeyFilter(met, F.col("node")), shingle), "node long, shingles binary")
        .groupBy("node")
        .agg(F.first("shingles").alias("shingles")),
        "sets",
    )
    members = written(members.join(met, "node").select("bucket", "node", "met"), "buckets")
    links = _search(members, nodes, sets, percent)
    ids = nodes.select("node", "doc_id").join(links.select(F.col("a").alias("node"), F.col("b").alias("root")), "node", "left")
    ids = ids.withColumn("root", F.coalesce("root", "node"))
    smallest = ids.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = written(ids.join(smallest, "root").select("node", "component_id"), "components")
    own = F.coalesce("component_id", "doc_id")
    return (
        sketches.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node"))
        .join(found, "node", "left")
        .select("doc_id", "n_shingles", own.alias("component_id"), F.col("doc_id").eqNullSafe(own).alias("kept"))
    )


def _near(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs that are similar enough."""
    likely = _with_both(pairs, nodes, {"n": "n", "registers": "r"}).mapInArrow(_likely(percent), "a long, b long")
    return written(_with_both(likely, sets, {"shingles": "s"}).mapInArrow(_linked(percent), "a long, b long"), "links")


def _search(members: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links found between nodes, as each node's component (see ``connected``)."""
    open_members = members.withColumn("root", F.col("node"))
    links = None
    for turn in count():
        # Later turns favour other nodes that meet many, and other ones in each bucket.
        chance = F.pmod(F.xxhash64("node", "bucket", F.lit(turn)), F.lit(1024)) + 1 if turn else F.lit(1)
        led = open_members.groupBy("bucket").agg(
            F.max_by(F.struct("node", "root"), F.struct(F.col("met") * chance, "node")).alias("leader"),
            F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("size"),
        ).where("low < high")
        if turn == 1:  # the first turn compared the only pair of these
            led = led.where("size > 2")
        led = led.select(F.negate("bucket").alias("key"), "leader")
        open_members = open_members.withColumn("key", F.negate("bucket")).join(led, "key").drop("key")
        if turn:  # few buckets are left, and one whose nodes are all connected stays so
            open_members = written(open_members, "open_buckets")
            # A leader meets all others of its bucket in this turn, so it is done there.
            members = open_members.where("node != leader.node").select("bucket", "node", "met")
        pairs = (
            open_members.where("root != leader.root")
            .select(F.col("leader.node").alias("a"), F.col("node").alias("b"))
            .distinct()
        )
        near = _near(pairs, nodes, sets, percent)
        if turn and near.count() <= FEW_LINKS:
            break
        links = connected(near if links is None else links.union(near))
        roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        open_members = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    rest = open_members.where("node != leader.node")
    uncompared = rest.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    open_nodes = rest.join(uncompared, "bucket", "left_semi").select("node", "root").distinct()
    if open_nodes.isEmpty():
        return connected(links.union(near))
    return connected(links.union(near).union(_near(_sharing_rare(open_nodes, sets, percent), nodes, sets, percent)))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of 3-word shingles overlap by 85 % or more."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, percent=85)
