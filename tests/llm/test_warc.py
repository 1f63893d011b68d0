"""WARC archives: what is written comes back, and copies become revisits."""

from __future__ import annotations

import hashlib

from fairsketch.llm.warc import read_archive, write_archive


def expected(rows):
    out = []
    for page, _, html in rows:
        data = (html or "").encode()
        same = [p for p, _, h in rows if (h or "") == (html or "")]
        newest = max((p for p in same if p is not None), default=None)
        copy = len(data) >= 1000 and page != newest
        out.append((page or -1, len(data), hashlib.sha1(data).hexdigest(), "revisit" if copy else "response", newest if copy else None))
    return sorted(out, key=str)


def test_round_trip(spark, scratch):
    long = "é<p>\r\n\r\n" * 200
    rows = [(k, f"http://x/{k} y", long if k % 3 else f"{k}" * 600) for k in range(1, 60)]
    rows += [(70, None, None), (71, "u", ""), (72, "u\nv", "small"), (73, "u", "small"), (None, "u", long)]
    df = spark.createDataFrame([(*r, 7) for r in rows], "page_id long, url string, html string, size int").repartition(4)
    manifest = write_archive(df, f"file:{scratch}/a", roll_bytes=2000)
    assert sum(r.records for r in manifest.collect()) == len(rows) and manifest.count() > 8
    got = [(r.page_id or -1, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in read_archive(spark, f"file:{scratch}/a").collect()]
    assert sorted(got, key=str) == expected(rows)


def test_repeated_rows_and_empty_table(spark, scratch):
    df = spark.createDataFrame([(1, "u", "x" * 2000)] * 3, "page_id long, url string, html string")
    write_archive(df, f"file:{scratch}/b")
    got = sorted((r.record_type, r.refers_to) for r in read_archive(spark, f"file:{scratch}/b").collect() if r.refers_to)
    assert got == [("revisit", 1)] * 2
    write_archive(df.limit(0), f"file:{scratch}/c")
    assert read_archive(spark, f"file:{scratch}/c").collect() == []


def test_ranges_follow_the_records(spark, scratch):
    """Other shuffle settings give as many files; a folder without a scheme lies where Spark looks for it."""
    rows = [(k, f"u{k}", f"{k} " * (400_000 if k == 7 else 5)) for k in range(95)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            manifest = write_archive(df, f"{scratch}/r{n}", shard_records=10)
            assert {r.file[:6] for r in manifest.collect()} == {f"{k:06d}" for k in range(10)}
            assert {(r.page_id, r.payload_bytes) for r in read_archive(spark, f"{scratch}/r{n}").collect()} == {(k, len(h)) for k, _, h in rows}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
