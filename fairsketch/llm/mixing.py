"""Mix sources to target weights: how often each document enters a training mix.

A source's target over its size says how often its documents are taken on average. The whole
part of that number holds for every document; the rest is a chance, and the cube method turns
all chances into yes or no. It moves three undecided documents at a time, along the one
direction that changes neither their expected number nor their expected words, until one of
them is decided. So the totals hold exactly, but for about ten documents that each group leaves
open. These meet those of other groups, and only the last of a whole source are landed.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.llm.ranks import ranked
from fairsketch.sources.tables import read_table
from fairsketch.workspace import written

#: Documents that one task decides together, on average.
GROUP = 4000
#: Documents that a group leaves open besides the last two; those of a whole source are decided together, by their words.
LANDED = 10
_UNITS = "source string, doc_id long, copy long, size long, whole long, chance double, place long, places long"


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """source, n, source_size, weight and target of each source of ``sized`` (source, size).

    Sources by name, null last, take ``weights`` in turn. Together the targets are ``share`` of
    all words; none exceeds ``most`` times its source, and what lies above goes to the others.
    """
    sources = written(sized.groupBy("source").agg(F.count("*").alias("n"), F.sum("size").alias("source_size")), "sources")
    named = sources.select("*", F.lit("").alias("all"), F.col("source").isNull().alias("unnamed"))
    turn = F.array(*(F.lit(float(w)) for w in weights))[(F.col("rank") % len(weights)).cast("int")]
    sources = written(ranked(named, "all", ["unnamed", "source"], "sources").select(*sources.columns, turn.alias("weight")), "sources")
    words = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    full, level = -1, 0.0
    while True:
        # The level rises until no further source reaches its limit.
        filled = F.col("source_size") * most <= F.col("weight") * level
        state = sources.agg(
            F.count_if(filled).alias("full"), F.coalesce(F.sum(F.when(filled, F.col("source_size") * most)), F.lit(0.0)).alias("taken"),
            F.sum(F.when(~filled, F.col("weight"))).alias("weight"),
        ).first()
        if state["full"] == full or not state["weight"]:
            break
        full, level = state["full"], (words - state["taken"]) / state["weight"]
    target = F.col("source_size") * most if not state["weight"] else F.least(F.col("source_size") * most, F.col("weight") * level)
    return sources.withColumn("target", target.cast("double"))


def fly(sizes: Sequence[int], chances: Sequence[float], draws: Sequence[float]) -> list[float]:
    """Decide all chances but two at most; their sum and the expected words stay as they are."""
    chances, open_ = [float(c) for c in chances], []
    for k, chance in enumerate(chances):
        if not 0 < chance < 1:
            continue
        open_.append(k)
        if len(open_) < 3:
            continue
        a, b, c = (int(sizes[i]) for i in open_)
        moves = [(i, v) for i, v in zip(open_, (c - b, a - c, b - a) if not a == b == c else (1, -1, 0), strict=True) if v]
        ahead = min(((1 - chances[i]) if v > 0 else chances[i]) / abs(v) for i, v in moves)
        back = min((chances[i] if v > 0 else (1 - chances[i])) / abs(v) for i, v in moves)
        step = ahead if draws[k] * (ahead + back) < back else -back
        for i, v in moves:
            moved = chances[i] + step * v
            chances[i] = float(round(moved)) if abs(moved - round(moved)) < 1e-9 else moved
        open_ = [i for i in open_ if 0 < chances[i] < 1]
    return chances


def land(sizes: Sequence[int], chances: Sequence[float]) -> list[float]:
    """Decide the last few chances together.

    Of all outcomes with as many documents as expected, rounded up or down, the one whose
    words come nearest to their expected number is taken.
    """
    open_ = [k for k, c in enumerate(chances) if 0 < c < 1]
    outcomes = (np.arange(1 << len(open_))[:, None] >> np.arange(len(open_))) & 1
    missed = outcomes - np.array([chances[k] for k in open_])
    words = np.abs(missed @ np.array([float(sizes[k]) for k in open_]))
    best = outcomes[np.argmin(np.where(np.abs(missed.sum(axis=1)) < 1, words, np.inf))]
    decided = dict(zip(open_, best.tolist(), strict=True))
    return [float(decided.get(k, c)) for k, c in enumerate(chances)]


def _decide(units: pd.DataFrame) -> pd.DataFrame:
    """Decide the documents of a group, in an order that the seed sets."""
    units = units.sort_values(["draw", "doc_id", "copy", "size"], ignore_index=True)
    sizes, chances, draws = (units[c].tolist() for c in ("size", "chance", "draw"))
    # Left for the end: the longest open document, the second, the fourth and so on, whose words
    # add up to nearly any number.
    open_ = sorted((k for k, c in enumerate(chances) if 0 < c < 1), key=lambda k: -sizes[k])
    later = {open_[(1 << j) - 1]: chances[open_[(1 << j) - 1]] for j in range(LANDED) if 1 << j <= len(open_)}
    chances = fly(sizes, [0.0 if k in later else c for k, c in enumerate(chances)], draws)
    chances = [later.get(k, c) for k, c in enumerate(chances)]
    last = units["places"].iat[0] == 1
    return units.assign(chance=land(sizes, chances) if last else chances).drop(columns="draw")


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """doc_id, source, size, source_size, target and times (how often the mix takes the row).

    Size is the number of words; null and empty texts have none. A null source is a source of
    its own, the last. Rows that repeat each other are decided one by one. The result depends
    on the rows and the seed alone, not on how they are spread. Other columns are not read.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = written(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"), size.alias("size")), "sizes")
    sources = written(source_targets(sized, weights, share, most), "targets")
    times = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    places = F.ceil(F.col("n") / GROUP)
    units = sized.groupBy("source", "doc_id", "size").agg(F.count("*").alias("copies"))
    units = units.join(sources, units["source"].eqNullSafe(sources["source"])).select(
        units["source"], "doc_id", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"), "size",
        F.floor(times).alias("whole"), (times - F.floor(times)).alias("chance"), places.alias("places"),
    )
    units = units.withColumn("place", F.pmod(F.xxhash64("doc_id", "copy", F.lit(seed)), "places"))
    decided, turn, more = None, 0, True
    while more:
        drawn = units.withColumn("draw", F.pmod(F.xxhash64("doc_id", "size", "copy", F.lit(seed), F.lit(turn)), F.lit(1 << 52)) / float(1 << 52))
        done = written(drawn.groupBy("source", "place").applyInPandas(_decide, _UNITS), "decided")
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        decided = done.where(~is_open) if decided is None else decided.union(done.where(~is_open))
        more, turn = not done.where(is_open).isEmpty(), turn + 1
        # A few documents of each group are left, so that many groups fit into one.
        met = GROUP // (LANDED + 2)
        units = done.where(is_open).withColumns({"place": F.floor(F.col("place") / met), "places": F.ceil(F.col("places") / met)})
    totals = sources.select(F.col("source").alias("of"), "source_size", "target")
    return decided.join(totals, decided["source"].eqNullSafe(totals["of"])).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("chance").cast("long")).alias("times"),
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, repeats counted."""
    mix = mix_sources(read_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))
