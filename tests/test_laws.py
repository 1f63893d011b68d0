"""Laws the results must obey, checked on the test tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fairsketch.operators import sketches as sk
from fairsketch.operators.merge import merge_item_counts, merge_pickups, stored_table
from fairsketch.plans import clustering_jobs as cj
from fairsketch.plans import item_jobs as ij
from fairsketch.plans import maintenance_jobs as mj
from fairsketch.plans import sketch_jobs as kj
from fairsketch.plans import text_jobs as tj
from fairsketch.sources.point_files import ingest_point_lines, read_point_files
from fairsketch.sources.tables import read_table
from tests.compare import same_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_count_min_rows_sum_to_stream_length(spark, tables):
    n = ij.items(spark, tables).count()
    sums = kj.count_min_build(spark, tables).groupBy("row_id").agg(F.sum("counter").alias("s")).collect()
    assert len(sums) == 5 and all(r["s"] == n for r in sums)


def test_sketch_of_union_is_cellwise_sum(spark, tables):
    (spec,) = kj.specs(spark, tables, [4])
    items = ij.items(spark, tables)
    left, right = items.where(F.col("batch_id") % 2 == 0), items.where(F.col("batch_id") % 2 == 1)
    merged = sk.merge_sketches(sk.count_sketch_build(left, spec), sk.count_sketch_build(right, spec))
    ok, why = same_rows(merged.collect(), sk.count_sketch_build(items, spec).collect())
    assert ok, why


def test_count_min_by_feed_sums_to_whole_sketch(spark, tables):
    per_feed = kj.count_min_by_feed(spark, tables).groupBy("row_id", "bucket").agg(
        F.sum("counter").cast("bigint").alias("counter")
    )
    ok, why = same_rows(per_feed.collect(), kj.count_min_build(spark, tables).collect())
    assert ok, why


def test_count_min_never_underestimates(spark, tables):
    est = kj.count_min_estimate(spark, tables).join(ij.item_frequencies(spark, tables), "item")
    assert est.where(F.col("estimate") < F.col("freq")).count() == 0
    (spec,) = kj.specs(spark, tables, [11])
    by_residue = est.groupBy(F.pmod("item", F.lit(spec.prime))).agg(F.count_distinct("estimate").alias("d"))
    assert by_residue.where(F.col("d") > 1).count() == 0


def test_sketch_frequent_items_misses_nothing(spark, tables):
    n = ij.items(spark, tables).count()
    got = {r["item"] for r in kj.sketch_frequent_items(spark, tables).collect()}
    must = {r["item"] for r in ij.item_frequencies(spark, tables).where(F.col("freq") >= 0.005 * n).collect()}
    assert must <= got


def test_sweep_and_all_items_errors_are_consistent(spark, tables):
    sweep = {(r["spec_id"], r["k"]): r for r in kj.sketch_accuracy_sweep(spark, tables).collect()}
    assert len(sweep) == 28
    one = kj.sketch_error(spark, tables).first()
    assert sweep[(10, 20)]["n_heavy"] == one["n_heavy"]
    assert sweep[(10, 20)]["avg_rel_err_cm"] == pytest.approx(one["avg_rel_err_cm"])
    assert sweep[(10, 20)]["avg_rel_err_cs"] == pytest.approx(one["avg_rel_err_cs"])
    every = {r["spec_id"]: r for r in kj.sketch_error_all_items(spark, tables).collect()}
    assert sorted(every) == list(range(1, 15))
    assert all(r["avg_rel_err_cm"] >= 0 for r in every.values())
    n_distinct = ij.item_summary(spark, tables).first()["n_distinct"]
    assert all(r["n_distinct"] == n_distinct for r in every.values())


def test_approximations_meet_their_bounds(spark, tables):
    freqs = {r["item"]: r["freq"] for r in ij.item_frequencies(spark, tables).collect()}
    n = sum(freqs.values())
    got = {r["item"]: r["est"] for r in ij.approx_frequent_items(spark, tables).collect()}
    for item, f in freqs.items():
        if f >= 0.01 * n:
            assert item in got
        if f < 0.005 * n:
            assert item not in got
    for item, est in got.items():
        assert abs(est - freqs[item]) <= 0.005 * n
    exact = {r["feed"]: r["d"] for r in ij.items(spark, tables).groupBy("feed").agg(F.count_distinct("item").alias("d")).collect()}
    for r in ij.approx_distinct_items(spark, tables).collect():
        assert abs(r["n_distinct_est"] - exact[r["feed"]]) <= 0.03 * exact[r["feed"]]


def test_feed_line_quality_law_and_quarantine(spark, tables, scratch):
    rows = ij.feed_line_quality(spark, tables, out_dir=scratch).collect()
    assert all(r["n_valid"] + r["n_invalid"] == r["n_rows"] for r in rows)
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    assert quarantine.count() == sum(r["n_invalid"] for r in rows)
    assert quarantine.where(F.col("reason").isNull()).count() == 0


def test_integer_lines(spark):
    from fairsketch.sources.item_feed import with_items

    # made up for the test: one line per accepted or rejected form
    lines = ["7", "+7", "007", " -3\t", "\r42\r", "9223372036854775807", "-9223372036854775808",
             "9223372036854775808", "1.0", "1e3", "1_000", "1,2", "４２", "", "  ", "abc", "7 7"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r["item"] for r in with_items(df).collect()]
    assert got == [7, 7, 7, -3, 42, 2**63 - 1, -(2**63)] + [None] * 10


def test_a_small_load_rewrites_only_its_partitions(spark, scratch):
    path = f"{scratch}/counts"
    merge_item_counts(spark, path, spark.range(1000).select(F.lit(1).cast("bigint").alias("batch_id"), F.col("id").alias("item")))
    load = spark.createDataFrame([(2, 7), (2, 7), (2, 5000)], "batch_id bigint, item bigint")
    for _ in range(2):
        merge_item_counts(spark, path, load)
        stored = stored_table(spark, path)
        marks = {r["bucket"]: r["merged_to"] for r in stored.select("bucket", "merged_to").distinct().collect()}
        assert len(marks) == 64 and 1 <= sum(v == 2 for v in marks.values()) <= 2
        got = {r["item"]: (r["freq"], r["last_batch"]) for r in stored.collect()}
        assert len(got) == 1001 and got[7] == (3, 2) and got[5000] == (1, 2) and got[8] == (1, 1)


def test_a_merge_that_reached_some_partitions_only_is_made_good(spark, scratch):
    """A load is lost half-way: some partitions are put back as they were before it."""
    path, load = f"{scratch}/counts", lambda batch: spark.range(500).select(F.lit(batch).cast("bigint").alias("batch_id"), F.col("id").alias("item"))
    merge_item_counts(spark, path, load(1))
    before = spark.createDataFrame(stored_table(spark, path).where("bucket < 20").collect(), stored_table(spark, path).schema)
    merge_item_counts(spark, path, load(2))
    before.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)
    merge_item_counts(spark, path, load(2))
    assert {(r["freq"], r["last_batch"]) for r in stored_table(spark, path).collect()} == {(2, 2)}


def _items_cte():
    from fairsketch.plans.oracle_sql import sql_text

    sql = sql_text("item_frequencies")
    return sql[sql.index("items AS"):sql.index("\nSELECT item, CAST")]


def test_pickup_merge_survives_a_failed_load(spark, tables, scratch):
    raw = read_table(spark, tables, "pickups")
    path = f"{scratch}/pickups"
    merge_pickups(spark, path, raw.where(F.dayofmonth("loaded_at") < 5))
    good = stored_table(spark, path).collect()
    bad = raw.select("*", F.lit(None).alias("_x")).where(F.dayofmonth("loaded_at") >= 5).withColumn(
        "lat", F.when(F.col("pickup_id") % 7 == 0, F.raise_error("load failed")).otherwise(F.col("lat"))
    )
    with pytest.raises(Exception):
        merge_pickups(spark, path, bad)
    ok, why = same_rows(stored_table(spark, path).collect(), good)
    assert ok, why
    merge_pickups(spark, path, raw.where(F.dayofmonth("loaded_at") >= 5))
    ok, why = same_rows(stored_table(spark, path).drop("bucket").collect(), mj.pickup_points_upsert(spark, tables).collect())
    assert ok, why


def test_points_csv_round_trip(spark, tables, scratch):
    lines = cj.write_points_csv(spark, tables, out_dir=scratch)
    ids = lines.count()
    back = ingest_point_lines(read_point_files(spark, f"{scratch}/points_csv")).points
    assert back.count() == ids
    want = cj.labelled_ab(cj.pickup_points(spark, tables)).select(
        F.transform("point", lambda x: F.round(x, 4)).alias("point"), "grp"
    )
    ok, why = same_rows(back.select("point", "grp").collect(), want.collect())
    assert ok, why
    ordered = [r["line"] for r in lines.collect()]
    assert ordered != sorted(ordered)


def test_ingest_reasons_and_counts(spark, tables, scratch):
    cj.ingest_point_files(spark, tables, out_dir=scratch)
    counts = spark.read.parquet(f"{scratch}/file_counts").collect()
    total = read_table(spark, tables, "point_lines").count()
    assert sum(r["n_valid"] + r["n_rejected"] + r["n_blank"] for r in counts) == total
    reasons = {r["reason"] for r in spark.read.parquet(f"{scratch}/rejected").select("reason").distinct().collect()}
    assert reasons <= {"too_few_fields", "non_numeric_coordinate", "non_finite_coordinate", "empty_label",
                       "dimension_mismatch"}


def test_point_line_forms(spark):
    # made up for the test: a small file with a header, blanks, ragged and odd lines
    lines = ["x,y,label", "1.5,2,A", " 3 , 4 ,B\r", "", "  ", "5,6", "7,8,9,A", "nan,1,A", "1,inf,B", "2,2,",
             "1e3,2,A", ".5,-2.,c", "1,2,A"]
    df = spark.createDataFrame([(i, "f_1", i + 1, s) for i, s in enumerate(lines)],
                               "line_id bigint, file_name string, line_no bigint, line string")
    ing = ingest_point_lines(df)
    got = {r["line_id"]: (r["point"], r["grp"]) for r in ing.points.collect()}
    assert got == {1: ([1.5, 2.0], "A"), 2: ([3.0, 4.0], "B"), 11: ([0.5, -2.0], "c"), 12: ([1.0, 2.0], "A")}
    reasons = {r["line_id"]: r["reason"] for r in ing.rejected.collect()}
    assert reasons == {0: "non_numeric_coordinate", 5: "dimension_mismatch", 6: "dimension_mismatch",
                       7: "non_numeric_coordinate", 8: "non_numeric_coordinate", 9: "empty_label",
                       10: "non_numeric_coordinate"}
    (c,) = ing.file_counts.collect()
    assert (c["n_valid"], c["n_rejected"], c["n_blank"]) == (4, 7, 2)


def test_pickup_drop_report(spark, tables):
    raw = read_table(spark, tables, "pickups")
    drops = {r["reason"]: r["n"] for r in cj.pickup_drop_report(spark, tables).collect()}
    assert raw.count() - sum(drops.values()) == cj.pickup_points(spark, tables).count()


def test_word_laws(spark, tables):
    docs = tj.load_documents(spark, tables)
    per_doc = tj.document_word_counts(spark, tables).groupBy("doc_id").agg(F.sum("freq").alias("s"))
    spaces = docs.select("doc_id", (F.length("text") - F.length(F.regexp_replace("text", " ", "")) + 1).alias("s"))
    ok, why = same_rows(per_doc.collect(), spaces.collect())
    assert ok, why
    assert tj.word_document_frequency(spark, tables).where(F.col("n_docs") > F.col("freq")).count() == 0
    ok, why = same_rows(tj.word_count_salted(spark, tables).collect(), tj.word_count(spark, tables).collect())
    assert ok, why


def test_assignment_law_and_farthest(spark, tables):
    from fairsketch.sources.params import centers_of_set

    centers = centers_of_set(read_table(spark, tables, "seed_centers"), 2)
    rows = cj.assign_pickups(spark, tables).join(cj.pickup_points(spark, tables), "pickup_id").collect()
    for r in rows[:500]:
        d = [sum((x - c) ** 2 for x, c in zip(r["point"], cen)) for cen in centers]
        assert r["sq_dist"] == pytest.approx(min(d))
        assert r["cluster"] == d.index(min(d))
    far = cj.farthest_points(spark, tables).collect()
    assert len(far) >= min(100, len(rows))


def test_pickup_points_writes_drop_counts(spark, tables, scratch):
    kept = cj.pickup_points(spark, tables, out_dir=scratch).count()
    drops = spark.read.parquet(f"{scratch}/drop_counts").agg(F.sum("n")).first()[0]
    assert kept + drops == read_table(spark, tables, "pickups").count()
