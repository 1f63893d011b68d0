"""Merkle proofs against a tree built in plain Python, on made-up rows."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from fairsketch.llm.manifest import document_proofs, folded, prove, row_digest

H = lambda text: hashlib.sha256(text.encode()).hexdigest()


def climb(leaves):
    """The root over ``leaves``, and each leaf's siblings from the bottom up."""
    nodes = [(leaf, [k]) for k, leaf in enumerate(leaves)]
    proofs = [""] * len(leaves)
    while len(nodes) > 1:
        above = []
        for at in range(0, len(nodes), 16):
            run = nodes[at : at + 16]
            for k, (_, below) in enumerate(run):
                for leaf in below:
                    proofs[leaf] += "".join(d for j, (d, _) in enumerate(run) if j != k)
            above.append((H("".join(d for d, _ in run)), [leaf for _, below in run for leaf in below]))
        nodes = above
    return nodes[0][0], proofs


def brute(rows):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append((row[0], H("".join(map(field, row)))))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    subs = {s: climb([leaf for _, leaf in sorted(trees[s])]) for s in names}
    root, above = climb([subs[s][0] for s in names])
    return sorted(
        (i, leaf, subs[s][0], root, H(proof + above[k]))
        for k, s in enumerate(names) for (i, leaf), proof in zip(sorted(trees[s]), subs[s][1], strict=True)
    )


def test_proofs(spark, scratch):
    rng = random.Random(1)
    sources = [None, "", "=", "é", "big", *(f"s{k}" for k in range(20))]
    sizes = {"big": 4500, "=": 1, "é": 17, None: 256, "": 257}
    rows = [(s, k) for s in sources for k in range(sizes.get(s, rng.randint(1, 20)))]
    rows = [(i, s, rng.choice([None, "en"]), rng.choice([None, 5]), rng.choice([None, "", "Ünï", "low", "Caps"])) for i, (s, _) in enumerate(rows)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    df.repartition(5).write.parquet(f"{scratch}/documents.parquet")
    got = document_proofs(spark, scratch).collect()
    assert sorted(tuple(r[:5]) for r in got) == brute(rows)
    texts = {r[0]: r[4] for r in rows}
    import zlib

    for r in got:
        changed = zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and any(c in "C" for c in texts[r.doc_id] or "")
        assert r.verified == (r.folded_root == r.root) == (not changed)


def test_odd_rows(spark):
    """Repeated rows, null ids, no rows, and columns named like the operator's own."""
    schema = "doc_id long, source string, digest string, total int"
    df = spark.createDataFrame([(1, "a", "x", 1)] * 40 + [(None, "a", None, None), (2, None, "y", 0)], schema)
    df = df.withColumn("leaf", row_digest([F.col(c) for c in ("doc_id", "source", "digest")]))
    got = prove(df, "source", ["doc_id"], ["doc_id"]).withColumn("up", folded(F.col("leaf"), F.col("path"))).collect()
    assert len(got) == 42 and all(r.up == r.root for r in got)
    assert prove(df.limit(0), "source", ["doc_id"], ["doc_id"]).collect() == []
