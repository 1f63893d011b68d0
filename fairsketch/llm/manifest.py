"""A Merkle tree over the rows of a dataset, and a proof of each row's place in it.

Sixteen neighbours make a node, so the hexadecimal digits of a row's rank are its path from
the root. The digits are grouped away one after another, and each node takes in its children
as an array of structs. A block of three digits, at most 4096 rows, is built after a single
shuffle and stays one row; its digest is a leaf of the next level of blocks. On the way down
the arrays are exploded again and every child gets the digests of its siblings. Only whole
blocks are joined with their place in the level above.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.llm.ranks import ranked
from fairsketch.sources.tables import read_table
from fairsketch.workspace import written

#: Bits of a digit, and digits in a block.
_DIGIT, _DIGITS = 4, 3
_PATH = "array<struct<before:string,after:string>>"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row's values: each ``-`` if null, else its length in bytes, ``:`` and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _digests(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda n: n["digest"]), "")


def _above(total: Column, digits: int) -> Column:
    """How many nodes ``total`` leaves have ``digits`` levels up."""
    return F.shiftright(total + F.lit((1 << _DIGIT * digits) - 1), _DIGIT * digits)


def _blocks(nodes: DataFrame, keep: Sequence[str]) -> DataFrame:
    """tree, total, rank, digest and children of every block of ``nodes``.

    ``nodes`` has tree, total, rank, digest and the columns ``keep``.
    """
    digit = lambda up: F.shiftright("rank", _DIGIT * up).alias(f"up{up}")
    place = F.col("rank").bitwiseAND(F.lit((1 << _DIGIT) - 1)).alias("place")
    rows = nodes.select("tree", "total", *(digit(up) for up in range(1, _DIGITS + 1)), F.struct(place, "digest", *keep).alias("node"))
    rows = rows.repartition("tree", f"up{_DIGITS}")
    for level in range(1, _DIGITS + 1):
        upper = [f"up{up}" for up in range(level, _DIGITS + 1)]
        rows = rows.groupBy("tree", "total", *upper).agg(F.array_sort(F.collect_list("node")).alias("children"))
        # A tree ends with its first node that stands alone; from there on it is passed up as it is.
        ended = _above(F.col("total"), level - 1) == 1
        digest = F.when(ended, F.col("children")[0]["digest"]).otherwise(F.sha2(_digests(F.col("children")), 256))
        if level < _DIGITS:
            place = F.col(f"up{level}").bitwiseAND(F.lit((1 << _DIGIT) - 1)).alias("place")
            rows = rows.select("tree", "total", *upper[1:], F.struct(place, digest.alias("digest"), "children").alias("node"))
    return rows.select("tree", _above(F.col("total"), _DIGITS).alias("total"), F.col("total").alias("leaves"), F.col(f"up{_DIGITS}").alias("rank"), digest.alias("digest"), "children")


def _opened(blocks: DataFrame, keep: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """The nodes of ``blocks`` (with a column path), each with the path of its own."""
    rows = blocks
    for level in range(_DIGITS, 0, -1):
        beside = lambda n, k: F.struct(
            _digests(F.slice("children", F.lit(1), k)).alias("before"), _digests(F.slice("children", k + 2, F.lit(1 << _DIGIT))).alias("after"),
        )
        child = F.explode(F.transform("children", lambda n, k: F.struct(n.alias("node"), beside(n, k).alias("beside")))).alias("child")
        rows = rows.select("tree", "leaves", "rank", "path", *carry, child)
        ended = _above(F.col("leaves"), level - 1) == 1
        path = F.when(ended, F.col("path")).otherwise(F.concat(F.array("child.beside"), "path"))
        below = ["child.node.children"] if level > 1 else ["child.node.digest", *(f"child.node.{c}" for c in keep)]
        rank = F.col("rank") * (1 << _DIGIT) + F.col("child.node.place")
        rows = rows.select("tree", "leaves", rank.alias("rank"), path.alias("path"), *carry, *below)
    return rows.drop("leaves")


def _levels(nodes: DataFrame, keep: Sequence[str]) -> list[DataFrame]:
    """Blocks of ``nodes``, blocks of these, and so on until each tree is one block."""
    levels = [written(_blocks(nodes, keep), "blocks")]
    while (levels[-1].agg(F.max("total")).first()[0] or 0) > 1:
        levels.append(written(_blocks(levels[-1], []), "blocks"))
    return levels


def prove(rows: DataFrame, source: str, order: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """The columns ``keep`` and leaf, path, subroot and root of every row.

    ``rows`` has a column leaf with each row's digest. The rows of a source make a tree in the
    given order; the trees' roots, by source with null first, make the tree above. ``path``
    holds the digests before and after the row's node on every level, from the leaf up. Equal
    rows stand side by side, each with a proof of its own.
    """
    # A sign before each source keeps null apart from the empty name, and in front.
    tree = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    rows = rows.select(tree.alias("tree"), F.col("leaf").alias("digest"), *{*order, *keep})
    levels = _levels(ranked(rows, "tree", [*order, "digest"], "leaves"), keep)
    tops = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    above = _levels(ranked(tops, "tree", ["name"], "subroots"), ["name"])
    root = above[-1].first()
    known = above[-1].select("*", F.lit(None if root is None else root["digest"]).cast("string").alias("root"), F.array().cast(_PATH).alias("path"))
    for lower in [*reversed(above[:-1]), None]:
        known = _opened(known, ["name"] if lower is None else [], ["root"])
        if lower is not None:
            known = lower.join(known.drop("digest"), ["tree", "rank"])
    known = known.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("rank"), F.col("digest").alias("subroot"), "root", "path")
    for lower in reversed(levels):
        known = lower.join(known, ["tree", "rank"])
        known = _opened(known, keep if lower is levels[0] else [], ["subroot", "root"])
        if lower is not levels[0]:
            known = known.drop("digest")
    return known.select(*keep, F.col("digest").alias("leaf"), "path", "subroot", "root")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the digests beside its path lead to."""
    return F.aggregate(path, leaf, lambda digest, beside: F.sha2(F.concat(beside["before"], digest, beside["after"]), 256))


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The proof of every document, checked against the root on rows of which some are altered.

    In one document of five, chosen by its id, capital letters are made small before its leaf
    is computed again: the proof must fail there if the text had any, and hold elsewhere.
    """
    docs = read_table(spark, tables_dir, "documents")
    altered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    fields = [F.col(c) for c in FIELDS]
    leaves = written(docs.select(
        "doc_id", "source", row_digest(fields).alias("leaf"), F.when(altered, row_digest([*fields[:-1], small])).alias("altered"),
    ), "digests")
    proofs = prove(leaves, "source", ["doc_id"], ["doc_id", "altered"])
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.coalesce("altered", "leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
