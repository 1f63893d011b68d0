"""Count-Min and Count Sketch: build, merge, estimate and measure error.

A sketch is a sparse table ``row_id, bucket, counter`` (absent cells are 0). Several
sketches travel together in one table keyed by ``spec_id`` and ``role`` (``cm`` for
Count-Min, ``cs`` for Count Sketch).

Build: a hash depends on the item only through ``x mod p``, so items are first counted
by residue (at most p rows, pre-aggregated in every task), and only those rows are
expanded into one row per sketch row and summed per cell. Updates are additions, so
sketches of disjoint parts merge by summing cells, whatever the order or batching.

Estimate: every queried item is expanded into its D cells and joined to the sketch.
The sketch has at most D x W cells per spec, a size fixed by the spec and checked
before it is broadcast; beyond the limit the join is left to the planner.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairsketch.functions.hashing import bucket_of_residue, residue, sign_of_residue
from fairsketch.sources.params import SketchSpec

# Largest number of sketch cells broadcast to every task in an estimate join.
BROADCAST_CELL_LIMIT = 4_000_000


def _row_table(specs: Sequence[SketchSpec]) -> Column:
    """Literal array with one struct per (spec, sketch row) and its coefficients."""
    rows = []
    for s in specs:
        for r in range(s.depth):
            rows.append(
                F.struct(
                    F.lit(s.spec_id).alias("spec_id"),
                    F.lit(r).alias("row_id"),
                    F.lit(s.prime).cast("bigint").alias("p"),
                    F.lit(s.width).cast("bigint").alias("w"),
                    F.lit(s.cm[r][0]).cast("bigint").alias("cm_a"),
                    F.lit(s.cm[r][1]).cast("bigint").alias("cm_b"),
                    F.lit(s.cs_bucket[r][0]).cast("bigint").alias("cb_a"),
                    F.lit(s.cs_bucket[r][1]).cast("bigint").alias("cb_b"),
                    F.lit(s.cs_sign[r][0]).cast("bigint").alias("cs_a"),
                    F.lit(s.cs_sign[r][1]).cast("bigint").alias("cs_b"),
                )
            )
    return F.array(*rows)


def _primes(specs: Sequence[SketchSpec]) -> list[int]:
    return sorted({s.prime for s in specs})


def hashed_rows(df: DataFrame, specs: Sequence[SketchSpec], item_col: str, keep: list[str]) -> DataFrame:
    """Expand each row into one row per (spec, sketch row) with its cm bucket, cs bucket and sign."""
    x = F.col(item_col)
    rows = df.select(*keep, x.alias("_x"), F.inline(_row_table(specs)))
    r = residue(F.col("_x"), F.col("p"))
    return rows.select(
        *keep,
        "spec_id",
        "row_id",
        bucket_of_residue(r, F.col("cm_a"), F.col("cm_b"), F.col("p"), F.col("w")).cast("int").alias("cm_bucket"),
        bucket_of_residue(r, F.col("cb_a"), F.col("cb_b"), F.col("p"), F.col("w")).cast("int").alias("cs_bucket"),
        sign_of_residue(r, F.col("cs_a"), F.col("cs_b"), F.col("p"), F.col("w")).alias("sign"),
    )


def _residue_counts(items: DataFrame, prime: int, item_col: str, by: Sequence[str],
                    weight_col: str | None) -> DataFrame:
    """``*by, _x, n``: item counts by residue modulo ``prime`` (at most ``prime`` rows per key)."""
    n = F.count("*") if weight_col is None else F.sum(weight_col)
    return items.groupBy(*by, residue(F.col(item_col), prime).alias("_x")).agg(n.cast("bigint").alias("n"))


def _role_cells(hashed: DataFrame, roles: Sequence[str], keep: Sequence[str], weight: str | None) -> DataFrame:
    """One row per (row, role) of each hashed row: ``*keep, spec_id, row_id, role, bucket, v``.

    ``v`` is the weight for Count-Min and sign times weight for Count Sketch (with no
    weight column, 1 and the sign).
    """
    w = F.lit(1).cast("bigint") if weight is None else F.col(weight).cast("bigint")
    options = {
        "cm": F.struct(F.lit("cm").alias("role"), F.col("cm_bucket").alias("bucket"), w.alias("v")),
        "cs": F.struct(F.lit("cs").alias("role"), F.col("cs_bucket").alias("bucket"), (F.col("sign") * w).alias("v")),
    }
    unknown = set(roles) - set(options)
    if unknown:
        raise ValueError(f"unknown sketch roles {sorted(unknown)}")
    return hashed.select(*keep, "spec_id", "row_id", F.inline(F.array(*[options[r] for r in roles])))


def build_sketches(items: DataFrame, specs: Sequence[SketchSpec], item_col: str = "item",
                   by: Sequence[str] = (), roles: Sequence[str] = ("cm", "cs"),
                   weight_col: str | None = None) -> DataFrame:
    """``*by, spec_id, role, row_id, bucket, counter`` with non-zero counters.

    One aggregation by residue per distinct prime, then one aggregation per cell for
    all specs and roles together. With ``weight_col`` each row stands for that many
    occurrences (for example an exact histogram ``item, freq``), so a job that also
    needs the histogram reads its input once.
    """
    parts = []
    for p in _primes(specs):
        group = [s for s in specs if s.prime == p]
        counts = _residue_counts(items, p, item_col, by, weight_col)
        hashed = hashed_rows(counts, group, "_x", [*by, "n"])
        parts.append(_role_cells(hashed, roles, by, "n"))
    allcells = parts[0]
    for extra in parts[1:]:
        allcells = allcells.unionByName(extra)
    return (
        allcells.groupBy(*by, "spec_id", "role", "row_id", "bucket")
        .agg(F.sum("v").cast("bigint").alias("counter"))
        .where(F.col("counter") != 0)
    )


def count_min_build(items: DataFrame, spec: SketchSpec, item_col: str = "item", by: Sequence[str] = (),
                    weight_col: str | None = None) -> DataFrame:
    """``*by, row_id, bucket, counter``: each occurrence adds 1 to its bucket in every row."""
    cells = build_sketches(items, [spec], item_col, by, roles=("cm",), weight_col=weight_col)
    return cells.select(*by, "row_id", "bucket", "counter")


def count_sketch_build(items: DataFrame, spec: SketchSpec, item_col: str = "item",
                       weight_col: str | None = None) -> DataFrame:
    """``row_id, bucket, counter``: each occurrence adds its sign to its bucket in every row."""
    cells = build_sketches(items, [spec], item_col, roles=("cs",), weight_col=weight_col)
    return cells.select("row_id", "bucket", "counter")


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Cell-wise sum of sketches with the same spec (``row_id, bucket, counter`` plus keys)."""
    keys = [c for c in sketches[0].columns if c != "counter"]
    allc = sketches[0]
    for s in sketches[1:]:
        allc = allc.unionByName(s)
    return allc.groupBy(*keys).agg(F.sum("counter").cast("bigint").alias("counter")).where(F.col("counter") != 0)


def subtract_sketches(sketch: DataFrame, other: DataFrame) -> DataFrame:
    """Cell-wise difference: the sketch of what ``sketch`` has seen more of (or, below 0, less of)."""
    return merge_sketches(sketch, other.withColumn("counter", -F.col("counter")))


def _maybe_broadcast(df: DataFrame, rows_bound: int) -> DataFrame:
    """Broadcast ``df`` when its row count is bounded by ``rows_bound`` under the limit."""
    return F.broadcast(df) if rows_bound <= BROADCAST_CELL_LIMIT else df


def residue_estimates(residues: DataFrame, sketch: DataFrame, specs: Sequence[SketchSpec],
                      roles: Sequence[str] = ("cm", "cs")) -> DataFrame:
    """``spec_id, r, est_<role>`` for each distinct residue ``r`` (all specs share one prime)."""
    return cell_estimates(residues, "r", ["r"], sketch, specs, roles)


def cell_estimates(df: DataFrame, value_col: str, keys: Sequence[str], sketch: DataFrame,
                   specs: Sequence[SketchSpec], roles: Sequence[str] = ("cm", "cs")) -> DataFrame:
    """``spec_id, *keys, est_<role>``: estimates of ``value_col`` for each row of ``df``.

    Each row is expanded into its D cells per spec and wanted role and joined once to the
    sketch, whose size is bounded by the specs' D x W cells per role.
    """
    hashed = hashed_rows(df, specs, value_col, list(keys))
    cells = _role_cells(hashed, roles, keys, None).withColumnRenamed("v", "sign")
    table = sketch.select("spec_id", "role", "row_id", "bucket", "counter")
    joined = cells.join(
        _maybe_broadcast(table, len(roles) * sum(s.cells for s in specs)), ["spec_id", "row_id", "role", "bucket"], "left"
    )
    joined = joined.withColumn("counter", F.coalesce(F.col("counter"), F.lit(0)))
    return estimates_from_cells(joined, ["spec_id", *keys], max(s.depth for s in specs), roles)


def sketch_cells(df: DataFrame, spec: SketchSpec, keep: Sequence[str], weight_col: str | None = None) -> DataFrame:
    """``*keep, role, row_id, bucket, v``: the cells of both sketches that each row's ``item`` falls in.

    ``v`` is what the row adds there: its weight (1 without ``weight_col``), in a Count Sketch with a sign.
    """
    columns = [*keep, *([weight_col] if weight_col else [])]
    return _role_cells(hashed_rows(df, [spec], "item", columns), ("cm", "cs"), keep, weight_col).drop("spec_id")


def estimates_from_cells(cells: DataFrame, keys: Sequence[str], depth: int, roles: Sequence[str] = ("cm", "cs")) -> DataFrame:
    """``*keys, est_<role>`` from the counters (and signs) of the cells that each key falls in."""
    is_cm = F.col("role") == "cm"
    # The D signed Count Sketch counters become D columns of one hash aggregation; the
    # median is then taken from that short array, row by row.
    per_row = [
        F.max(F.when(~is_cm & (F.col("row_id") == i), F.col("sign") * F.col("counter"))).alias(f"_v{i}") for i in range(depth)
    ]
    least = F.min(F.when(is_cm, F.col("counter"))).cast("bigint").alias("est_cm")
    agg = cells.groupBy(*keys).agg(*([least] if "cm" in roles else []), *(per_row if "cs" in roles else []))
    estimates = {"cm": lambda: F.col("est_cm"),
                 "cs": lambda: median_of(F.array(*[F.col(f"_v{i}") for i in range(depth)])).alias("est_cs")}
    return agg.select(*keys, *[estimates[role]() for role in roles])


def median_of(values: Column) -> Column:
    """Median of the non-null numbers of a short array; the mean of the middle two for an
    even count."""
    v = F.array_sort(F.filter(values, lambda x: x.isNotNull()))
    n = F.size(v)
    lo = F.element_at(v, F.floor((n + 1) / 2).cast("int")).cast("double")
    hi = F.element_at(v, (F.floor(n / 2) + 1).cast("int")).cast("double")
    return F.when(n == 0, F.lit(0.0)).when(n % 2 == 1, lo).otherwise((lo + hi) / 2)


def estimate_frequencies(freqs: DataFrame, sketch: DataFrame, specs: Sequence[SketchSpec],
                         item_col: str = "item", keep: Sequence[str] = ("freq",),
                         by_residue: bool = True, roles: Sequence[str] = ("cm", "cs")) -> DataFrame:
    """``item, spec_id, *keep, est_<role>`` for every row of ``freqs`` and spec.

    ``est_cm`` is the least Count-Min counter over the D rows; ``est_cs`` the median over
    rows of sign times Count Sketch counter (the mean of the middle two for even D).
    ``sketch`` is a table from :func:`build_sketches` holding the wanted ``roles``.

    Items congruent modulo p share their cells. With ``by_residue`` (for large key sets)
    estimates are computed once per distinct residue (at most p of them) and joined
    back to the items; the residue table is broadcast when p times the number of specs
    is under the limit. Without it (for a few keys, such as heavy hitters) each key is
    estimated directly, saving the extra aggregation.
    """
    keep = list(keep)
    keys = freqs.select(F.col(item_col).alias("item"), *keep)
    if not by_residue:
        return cell_estimates(keys, "item", ["item", *keep], sketch, specs, roles).select(
            "item", "spec_id", *keep, *[f"est_{role}" for role in roles]
        )
    parts = []
    for p in _primes(specs):
        group = [s for s in specs if s.prime == p]
        keyed = keys.withColumn("r", residue(F.col("item"), p))
        est = residue_estimates(keyed.select("r").distinct(), sketch, group, roles)
        joined = keyed.join(_maybe_broadcast(est, p * len(group)), "r")
        parts.append(joined.select("item", "spec_id", *keep, *[f"est_{role}" for role in roles]))
    return reduce(DataFrame.unionByName, parts)


def errors_over_all_items(freqs: DataFrame, sketch: DataFrame, specs: Sequence[SketchSpec]) -> DataFrame:
    """Per spec: ``n, avg_rel_err_cm, avg_rel_err_cs`` over every row of ``item, freq``.

    Items with the same residue and count have the same error. They are counted together
    before anything is expanded by spec.
    """
    parts = []
    for p in _primes(specs):
        group = [s for s in specs if s.prime == p]
        alike = freqs.groupBy(residue(F.col("item"), p).alias("r"), "freq").agg(F.count("*").alias("alike"))
        est = residue_estimates(alike.select("r").distinct(), sketch, group)
        parts.append(alike.join(_maybe_broadcast(est, p * len(group)), "r").drop("r"))

    def mean_error(role: str) -> Column:
        error = F.abs(F.col("freq") - F.col(f"est_{role}")) / F.col("freq")
        return (F.sum(F.col("alike") * error) / F.sum("alike")).alias(f"avg_rel_err_{role}")

    errors = reduce(DataFrame.unionByName, parts).groupBy("spec_id")
    return errors.agg(F.sum("alike").alias("n"), mean_error("cm"), mean_error("cs"))


def _tagged(sketch: DataFrame, spec: SketchSpec, role: str) -> DataFrame:
    return sketch.select(F.lit(spec.spec_id).alias("spec_id"), F.lit(role).alias("role"), "row_id", "bucket", "counter")


def count_min_estimate(freqs: DataFrame, sketch: DataFrame, spec: SketchSpec) -> DataFrame:
    """``item, estimate``: least Count-Min counter of each item (never below its count)."""
    est = estimate_frequencies(freqs, _tagged(sketch, spec, "cm"), [spec], keep=(), roles=("cm",))
    return est.select("item", F.col("est_cm").alias("estimate"))


def count_sketch_estimate(freqs: DataFrame, sketch: DataFrame, spec: SketchSpec) -> DataFrame:
    """``item, estimate``: median over rows of sign times Count Sketch counter."""
    est = estimate_frequencies(freqs, _tagged(sketch, spec, "cs"), [spec], keep=(), roles=("cs",))
    return est.select("item", F.col("est_cs").alias("estimate"))


def relative_errors(estimates: DataFrame, by: Sequence[str] = ("spec_id",)) -> DataFrame:
    """Per key: ``n, avg_rel_err_cm, avg_rel_err_cs`` = mean of |freq - est| / freq."""
    return estimates.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.avg(F.abs(F.col("freq") - F.col("est_cm")) / F.col("freq")).alias("avg_rel_err_cm"),
        F.avg(F.abs(F.col("freq") - F.col("est_cs")) / F.col("freq")).alias("avg_rel_err_cs"),
    )
