"""Heavy hitters of every prefix of an ordered stream, and their estimates from sketches.

The stream is given as counts of each item in each batch. Counting every prefix anew would cost
the number of batches times the stream. Here time is cut into spans that double in length. An
item can only be a heavy hitter somewhere in a span if its count at the span's end reaches the
k-th largest count at its start, so few items of each span are followed from batch to batch. A
sketch is followed only in the cells of items that are heavy hitters at some time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairsketch.operators.sketches import estimates_from_cells, sketch_cells
from fairsketch.operators.topk import top_k_with_ties
from fairsketch.sources.params import SketchSpec
from fairsketch.workspace import written


def _span(batch: Column, first: int) -> Column:
    """0 for the first batch id, 1 for the next two, 2 for the next four, and so on."""
    return (F.length(F.bin(batch - F.lit(first) + 1)) - 1).cast("int")


def prefix_sizes(counts: DataFrame) -> DataFrame:
    """``batch_id, n_items``: the items up to each batch, summed within spans and over them."""
    sizes = counts.groupBy("batch_id", "span").agg(F.sum("n").alias("n"))
    before = F.sum("n").over(Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1))
    spans = sizes.groupBy("span").agg(F.sum("n").alias("n")).select("span", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.sum("n").over(Window.partitionBy("span").orderBy("batch_id"))
    return sizes.withColumn("n", within).join(spans, "span").select("batch_id", (F.col("before") + F.col("n")).alias("n_items"))


def prefix_heavy_hitters(counts: DataFrame, k: int) -> DataFrame:
    """``batch_id, item, freq``: the k most frequent items of everything up to each batch, ties in.

    ``counts`` has batch_id, span, item and n, one row per batch and item.
    """
    by_item = Window.partitionBy("item").orderBy("span")
    spans = counts.groupBy("span", "item").agg(F.sum("n").alias("n"))
    last = counts.agg(F.max("span")).scalar()
    reached = spans.withColumns({"freq": F.sum("n").over(by_item), "until": F.coalesce(F.lead("span").over(by_item) - 1, last)})
    reached = reached.select("*", F.explode(F.sequence("span", "until")).alias("at"))
    reached = written(reached.select("item", "at", "freq", F.when(F.col("at") == F.col("span"), F.col("n")).otherwise(0).alias("n")), "reached")
    place = F.row_number().over(Window.partitionBy("at").orderBy(F.desc("freq")))
    least = reached.withColumn("place", place).where(F.col("place") <= k).groupBy((F.col("at") + 1).alias("at")).agg(
        F.when(F.count("*") == k, F.min("freq")).otherwise(0).alias("least")
    )
    followed = reached.join(least, "at", "left").where(F.col("freq") >= F.coalesce("least", F.lit(0)))
    followed = followed.select(F.col("at").alias("span"), "item", (F.col("freq") - F.col("n")).alias("before"))
    batches = counts.select("span", "batch_id").distinct()
    steps = batches.join(followed, "span").join(counts.select("batch_id", "item", "n"), ["batch_id", "item"], "left")
    so_far = F.sum(F.coalesce("n", F.lit(0))).over(Window.partitionBy("span", "item").orderBy("batch_id"))
    freqs = steps.select("batch_id", "item", (F.col("before") + so_far).cast("bigint").alias("freq")).where("freq > 0")
    return top_k_with_ties(freqs, "freq", k, by=["batch_id"])


def prefix_estimates(counts: DataFrame, queries: DataFrame, spec: SketchSpec) -> DataFrame:
    """``batch_id, item, freq, est_cm, est_cs``: what sketches of all items up to the batch say.

    ``queries`` has batch_id, item and freq; ``counts`` as above.
    """
    cell = ["role", "row_id", "bucket"]
    asked = sketch_cells(queries.select("item").distinct(), spec, ["item"])
    wanted = written(asked.select(cell).distinct(), "wanted_cells")  # at most the sketches' own cells
    added = sketch_cells(counts.groupBy("batch_id", "item").agg(F.sum("n").alias("n")), spec, ["batch_id"], "n")
    added = added.join(F.broadcast(wanted), cell).groupBy("batch_id", *cell).agg(F.sum("v").alias("added"))
    none = F.lit(None).cast("bigint")
    events = added.select("batch_id", *cell, "added", *(none.alias(c) for c in ("item", "freq", "sign"))).unionByName(
        queries.join(asked, "item").select("batch_id", *cell, F.lit(0).cast("bigint").alias("added"), "item", "freq", F.col("v").alias("sign"))
    )
    until = Window.partitionBy(cell).orderBy("batch_id").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    asked_then = events.withColumn("counter", F.sum("added").over(until)).where(F.col("item").isNotNull())
    return estimates_from_cells(asked_then, ["batch_id", "item", "freq"], spec.depth)


def errors_by_prefix(counts: DataFrame, spec: SketchSpec, k: int) -> DataFrame:
    """``batch_id, n_items, n_heavy, avg_rel_err_cm, avg_rel_err_cs`` after each batch of a stream.

    ``counts`` has batch_id, item and n. The errors are means over the heavy hitters up to then.
    """
    first = counts.agg(F.min("batch_id")).first()[0]
    counts = written(counts.withColumn("span", _span(F.col("batch_id"), first or 0)), "batch_counts")
    heavy = written(prefix_heavy_hitters(counts, k), "prefix_heavy_hitters")
    error = lambda role: F.avg(F.abs(F.col("freq") - F.col(f"est_{role}")) / F.col("freq")).alias(f"avg_rel_err_{role}")
    errors = prefix_estimates(counts, heavy, spec).groupBy("batch_id").agg(F.count("*").alias("n_heavy"), error("cm"), error("cs"))
    return prefix_sizes(counts).join(errors, "batch_id").select("batch_id", "n_items", "n_heavy", "avg_rel_err_cm", "avg_rel_err_cs")
