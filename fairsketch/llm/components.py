"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairsketch.workspace import written


def _rewired(links: DataFrame, up: bool) -> DataFrame:
    """Point every node's neighbours at the smallest node around it.

    ``up`` moves the larger neighbours (links seen from both ends), else the smaller ones
    and the node itself (links seen from their larger end).
    """
    if up:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = links.groupBy("a").agg(F.least(F.min("b"), F.min("a")).alias("low"))
    # The negated key deals both sides out anew, so that Spark can split a node with many links.
    near = links.withColumn("key", F.negate("a")).join(low.select(F.negate("a").alias("key"), "low"), "key")
    if up:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        ends = F.explode(F.array("a", "b")).alias("a")
        moved = near.select(ends, F.col("low").alias("b")).where("a != b")
    return moved.distinct()


def connected(links: DataFrame) -> DataFrame:
    """Columns a and b of every node that has a link: the node, and the smallest node it reaches.

    ``links`` has long columns a and b. The smallest node of a component has no row. Each
    step halves the distances at least and is written, so that a lost executor costs one step.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        links = written(_rewired(_rewired(links, up=True), up=False), "components")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links
        before = state
