"""Streams give the batch results, also across restarts and replayed micro-batches."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F
from fairsketch.sources.documents import read_documents
from fairsketch.sources.tables import read_table

SCALE = "sf0.001"


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, SCALE)


def write_parts(spark, df, folder, key, parts, prefix="part", first_mtime=1_700_000_000):
    """Write ``df`` as ``parts`` Parquet files split by ``key`` ranges, in increasing
    modification time, so a file stream sees them in that order."""
    lo, hi = df.agg(F.min(key), F.max(key)).first()
    step = (hi - lo) // parts + 1
    for p in range(parts):
        part = df.where((F.col(key) >= lo + p * step) & (F.col(key) < lo + (p + 1) * step))
        tmp = f"{folder}/_tmp{p}"
        part.coalesce(1).write.mode("overwrite").parquet(tmp)
        (f,) = [n for n in os.listdir(tmp) if n.endswith(".parquet")]
        os.rename(f"{tmp}/{f}", f"{folder}/{prefix}-{p:03d}.parquet")
        mtime = first_mtime + p
        os.utime(f"{folder}/{prefix}-{p:03d}.parquet", (mtime, mtime))


@pytest.fixture(scope="module")
def feed_parts(spark, tables, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feed"))
    write_parts(spark, read_table(spark, tables, "item_feed"), folder, "batch_id", 5)
    return folder


def rows(df):
    return df.collect()


def feed_of_tens(spark, folder, parts):
    """A feed of files that hold ten items of each listed batch, or those of them that are listed."""
    import datetime as dt

    # made up for the test: the items are the message ids
    base = dt.datetime(2026, 11, 2)
    schema = "msg_id bigint, batch_id bigint, sent_at timestamp, feed string, line string"
    os.makedirs(folder)
    for i, ids in enumerate(parts):
        rows = [(n, n // 10, base, "f1", str(n)) for n in ids]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/_t{i}")
        (f,) = [n for n in os.listdir(f"{folder}/_t{i}") if n.endswith(".parquet")]
        os.rename(f"{folder}/_t{i}/{f}", f"{folder}/p{i}.parquet")
        os.utime(f"{folder}/p{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def feed_in_no_order(spark, folder, line="string(id)"):
    """900 messages in batches of ten, made up for the test, dealt over 90 files."""
    feed = spark.range(900).selectExpr("id as msg_id", "id div 10 as batch_id", "timestamp '2026-11-02' as sent_at", "'f1' as feed", f"{line} as line")
    feed.repartition(90).write.parquet(folder)
    return folder


def micro_batches(run_dir):
    return len([n for n in os.listdir(f"{run_dir}/checkpoint/commits") if n.isdigit()])


def test_text_files_as_documents(spark, scratch):
    with open(f"{scratch}/docs.txt", "w") as file:
        file.write("one two\n\nthree\n")
    assert sorted(r["text"] for r in read_documents(spark, scratch, partitions=2).collect()) == ["", "one two", "three"]
