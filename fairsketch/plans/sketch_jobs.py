"""Count-Min and Count Sketch jobs over the item feed, with parameters from the tables.

Sketch shapes come from ``sketch_specs`` (depth, width, prime) and hash coefficients
from ``sketch_hashes`` (one pair per spec, role and row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.operators import frequency as fq
from fairsketch.operators import sketches as sk
from fairsketch.operators.ranges import exact_ranges, frequent_ranges, range_sketches
from fairsketch.operators.topk import rank_desc, top_k_with_ties
from fairsketch.plans.item_jobs import items
from fairsketch.sources.literals import literal_frame
from fairsketch.sources.params import SketchSpec, load_sketch_specs
from fairsketch.sources.tables import read_table
from fairsketch.workspace import new_run_dir, written


def specs(spark: SparkSession, tables_dir: str, spec_ids: list[int]) -> list[SketchSpec]:
    return load_sketch_specs(
        read_table(spark, tables_dir, "sketch_specs"), read_table(spark, tables_dir, "sketch_hashes"), spec_ids
    )


def histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``item, freq`` of the feed, written once: the jobs below build a sketch from it and query the sketch with it."""
    return written(fq.item_frequencies(items(spark, tables_dir)), "item_histogram")


def count_min_build(spark: SparkSession, tables_dir: str, spec_id: int = 11) -> DataFrame:
    """``row_id, bucket, counter``: the Count-Min sketch of the feed."""
    (spec,) = specs(spark, tables_dir, [spec_id])
    return sk.count_min_build(items(spark, tables_dir), spec)


def count_sketch_build(spark: SparkSession, tables_dir: str, spec_id: int = 4) -> DataFrame:
    """``row_id, bucket, counter``: the Count Sketch of the feed."""
    (spec,) = specs(spark, tables_dir, [spec_id])
    return sk.count_sketch_build(items(spark, tables_dir), spec)


def count_min_by_feed(spark: SparkSession, tables_dir: str, spec_id: int = 11) -> DataFrame:
    """``feed, row_id, bucket, counter``: one Count-Min sketch per feed, mergeable by summing."""
    (spec,) = specs(spark, tables_dir, [spec_id])
    return sk.count_min_build(items(spark, tables_dir), spec, by=["feed"])


def count_min_estimate(spark: SparkSession, tables_dir: str, spec_id: int = 11) -> DataFrame:
    """``item, estimate``: the Count-Min estimate of every distinct item."""
    (spec,) = specs(spark, tables_dir, [spec_id])
    freqs = histogram(spark, tables_dir)
    sketch = sk.count_min_build(freqs, spec, weight_col="freq")
    return sk.count_min_estimate(freqs, sketch, spec)


def count_sketch_estimate(spark: SparkSession, tables_dir: str, spec_id: int = 4) -> DataFrame:
    """``item, estimate``: the Count Sketch estimate of every distinct item."""
    (spec,) = specs(spark, tables_dir, [spec_id])
    freqs = histogram(spark, tables_dir)
    sketch = sk.count_sketch_build(freqs, spec, weight_col="freq")
    return sk.count_sketch_estimate(freqs, sketch, spec)


def _histogram_and_sketch(spark, tables_dir, sp: list[SketchSpec], roles=("cm", "cs")):
    """The exact histogram and the sketches built from it, so the feed is parsed once."""
    freqs = histogram(spark, tables_dir)
    return freqs, sk.build_sketches(freqs, sp, roles=roles, weight_col="freq")


def _shape(spark, sp: list[SketchSpec]) -> DataFrame:
    return literal_frame(spark, [(s.spec_id, s.width, s.depth) for s in sp], ["spec_id", "width", "depth"],
                         ["int", "int", "int"])


def _heavy_estimates(spark, tables_dir, spec_id: int, k: int) -> DataFrame:
    sp = specs(spark, tables_dir, [spec_id])
    freqs, sketch = _histogram_and_sketch(spark, tables_dir, sp)
    heavy = top_k_with_ties(freqs, "freq", k)
    return sk.estimate_frequencies(heavy, sketch, sp, by_residue=False)


def heavy_hitter_report(spark: SparkSession, tables_dir: str, spec_id: int = 15, k: int = 10) -> DataFrame:
    """``item, freq, est_cm, est_cs`` of the exact top-k items, by ascending item."""
    return _heavy_estimates(spark, tables_dir, spec_id, k).select("item", "freq", "est_cm", "est_cs").orderBy("item")


def sketch_error(spark: SparkSession, tables_dir: str, spec_id: int = 10, k: int = 20) -> DataFrame:
    """One row ``n_heavy, avg_rel_err_cm, avg_rel_err_cs`` over the exact top-k items."""
    est = _heavy_estimates(spark, tables_dir, spec_id, k)
    return sk.relative_errors(est, by=[]).select(
        F.col("n").alias("n_heavy"), "avg_rel_err_cm", "avg_rel_err_cs"
    )


def sketch_error_all_items(spark: SparkSession, tables_dir: str,
                           spec_ids: tuple[int, ...] = tuple(range(1, 15))) -> DataFrame:
    """Per spec: ``spec_id, width, depth, n_distinct, avg_rel_err_cm, avg_rel_err_cs``
    over every distinct item."""
    sp = specs(spark, tables_dir, list(spec_ids))
    freqs, sketch = _histogram_and_sketch(spark, tables_dir, sp)
    return sk.errors_over_all_items(freqs, sketch, sp).join(_shape(spark, sp), "spec_id").select(
        "spec_id", "width", "depth", F.col("n").alias("n_distinct"), "avg_rel_err_cm", "avg_rel_err_cs"
    )


def sketch_accuracy_sweep(spark: SparkSession, tables_dir: str,
                          spec_ids: tuple[int, ...] = tuple(range(8, 15)),
                          ks: tuple[int, ...] = (5, 10, 20, 50)) -> DataFrame:
    """Per (spec, k): ``spec_id, k, width, depth, n_heavy, avg_rel_err_cm, avg_rel_err_cs``.

    The exact histogram is ranked once; an item is a heavy hitter for every k at least
    its rank, so all k share one set of estimates.
    """
    sp = specs(spark, tables_dir, list(spec_ids))
    freqs, sketch = _histogram_and_sketch(spark, tables_dir, sp)
    ranked = rank_desc(freqs, "freq", max(ks))
    est = sk.estimate_frequencies(ranked, sketch, sp, keep=("freq", "rank"), by_residue=False)
    per_k = est.select("*", F.explode(F.array(*[F.lit(k) for k in ks])).alias("k")).where(F.col("rank") <= F.col("k"))
    return sk.relative_errors(per_k, by=["spec_id", "k"]).join(_shape(spark, sp), "spec_id").select(
        "spec_id", F.col("k").cast("int").alias("k"), "width", "depth", F.col("n").alias("n_heavy"),
        "avg_rel_err_cm", "avg_rel_err_cs",
    )


def sketch_frequent_items(spark: SparkSession, tables_dir: str, spec_id: int = 13, share: float = 0.005) -> DataFrame:
    """``item, est_cm, freq`` of items whose Count-Min estimate reaches ``share`` of the feed."""
    sp = specs(spark, tables_dir, [spec_id])
    freqs, sketch = _histogram_and_sketch(spark, tables_dir, sp, roles=("cm",))
    est = sk.estimate_frequencies(freqs, sketch, sp, roles=("cm",))
    n = freqs.agg(F.sum("freq")).scalar()
    return est.where(F.col("est_cm") >= F.lit(share) * n).select("item", "est_cm", "freq")


def merged_feed_sketch_estimate(spark: SparkSession, tables_dir: str, spec_id: int = 11, out_dir: str | None = None) -> DataFrame:
    """``item, est_merged, est_whole``: estimates from the feeds' sketches summed up, and from one sketch of all.

    Shows that sketches built where each feed arrives can replace one of the whole stream. The
    feeds' sketches are written as a table ``feed_sketches`` under ``out_dir``.
    """
    (spec,) = specs(spark, tables_dir, [spec_id])
    out_dir = out_dir or new_run_dir(spark, "merged_feed_sketch_estimate")
    count_min_by_feed(spark, tables_dir, spec_id).write.mode("overwrite").parquet(f"{out_dir}/feed_sketches")
    merged = sk.merge_sketches(spark.read.parquet(f"{out_dir}/feed_sketches").drop("feed"))
    freqs = histogram(spark, tables_dir)
    whole = sk.count_min_build(freqs, spec, weight_col="freq")
    estimate = lambda sketch, name: sk.count_min_estimate(freqs, sketch, spec).withColumnRenamed("estimate", name)
    return estimate(merged, "est_merged").join(estimate(whole, "est_whole"), "item")


def item_changes(spark: SparkSession, tables_dir: str, spec_id: int = 11, k: int = 20) -> DataFrame:
    """``item, freq_before, freq_after, change, est_change``: the items that changed most from morning to afternoon.

    Both halves of the day (UTC, by sending time) have a Count Sketch. Their difference is a
    sketch of the change, from which each item's change is estimated.
    """
    (spec,) = specs(spark, tables_dir, [spec_id])
    late = F.pmod(F.unix_micros("sent_at"), F.lit(86_400_000_000)) >= 43_200_000_000
    halves = items(spark, tables_dir).groupBy("item").agg(F.count_if(~late).alias("freq_before"), F.count_if(late).alias("freq_after"))
    halves = written(halves.withColumn("change", F.col("freq_after") - F.col("freq_before")), "half_days")
    before, after = (sk.count_sketch_build(halves, spec, weight_col=c) for c in ("freq_before", "freq_after"))
    most = top_k_with_ties(halves.withColumn("size", F.abs("change")), "size", k)
    keep = ["freq_before", "freq_after", "change"]
    difference = sk.subtract_sketches(after, before).select(F.lit(spec.spec_id).alias("spec_id"), F.lit("cs").alias("role"), "*")
    est = sk.estimate_frequencies(most, difference, [spec], keep=keep, by_residue=False, roles=("cs",))
    return est.select("item", *keep, F.col("est_cs").alias("est_change"))


def frequent_item_ranges(spark: SparkSession, tables_dir: str, spec_id: int = 16, percent: int = 1,
                         out_dir: str | None = None) -> DataFrame:
    """``level, first_item, est, freq``: items and ranges of values that hold ``percent`` % of the feed.

    A range of level v starts at ``first_item`` and holds 2**v values. The ranges come from the
    sketches alone, which are written as a table ``range_sketches`` under ``out_dir``; ``freq`` is
    their exact count beside the estimate.
    """
    (spec,) = specs(spark, tables_dir, [spec_id])
    freqs = histogram(spark, tables_dir)
    out_dir = out_dir or new_run_dir(spark, "frequent_item_ranges")
    range_sketches(freqs, spec).write.mode("overwrite").parquet(f"{out_dir}/range_sketches")
    found = frequent_ranges(spark.read.parquet(f"{out_dir}/range_sketches"), spec, percent)
    rows = spark.createDataFrame([(level, x, x << level, est) for level, x, est in found], "level int, range bigint, first_item bigint, est bigint")
    return exact_ranges(freqs, rows).select("level", "first_item", "est", "freq")
