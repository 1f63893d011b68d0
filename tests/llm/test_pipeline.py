"""The pipeline on made-up documents: what each stage takes out, and what it leaves alone."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages(spark, scratch):
    rng = random.Random(14)
    prose = lambda: " ".join(f"w{rng.randrange(9000)}" for _ in range(120))
    item = " ".join(f"q{k}" for k in range(30))
    texts = [prose() for _ in range(40)]
    texts += [texts[0], texts[1] + " more", f"{prose()} {item}", f"{prose()} password=made4thetest {prose()}", "too short", None]
    rows = [(k, t, "en", "s", len(t or "")) for k, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append({r.doc_id: r.text for r in docs.collect()})
    assert [len(x) for x in left] == [44, 42, 41, 41]
    assert "password=" not in left[-1][43] and "[SECRET]" in left[-1][43] and left[-1][5] == texts[5]
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} == set(left[-1])


def test_odd_rows(spark, scratch):
    """Made-up rows without ids, repeated rows, and a further column; then no rows at all."""
    rng = random.Random(15)
    prose = lambda: " ".join(f"w{rng.randrange(9000)}" for _ in range(120))
    item = " ".join(f"q{k}" for k in range(30))
    once, secret = prose(), f"{prose()} password=made4thetest"
    rows = [(k, prose()) for k in range(30)] + [(None, prose()), (None, "too short"), (None, f"{prose()} {item}"), (None, secret)]
    rows += [(50, once)] * 4 + [(None, None), (51, "")]
    df = spark.createDataFrame([(i, t, "en", None, 0, 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long, key int")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    df.repartition(3).write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
    left = [(r.doc_id, r.text) for r in docs.collect()]
    want = [*rows[:31], (None, secret.replace("password=made4thetest", "[SECRET]")), (50, once)]
    assert sorted(left, key=str) == sorted(want, key=str)
    assert len(corpus_pipeline.run(spark, scratch).collect()) == 33
    none = spark.read.parquet(f"{scratch}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, scratch).collect() == []
