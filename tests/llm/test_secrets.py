"""Secret spans against Python's regular expressions. All credentials are made up."""

from __future__ import annotations

import hashlib
import random
import re
import time

from pyspark.sql import functions as F

from fairsketch.llm.secrets import character_model, document_secrets, find_secrets, listed, masked

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def brute(text):
    text, out = text or "", []
    out += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    out += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(out))


def test_base_spans(spark):
    rng = random.Random(8)
    parts = ["token", "Secret", "API_KEY", "apikey", "passwd", "=", ":", " ", "'", '"', "abc123", "é", "\U0001f511", "x", "AKIA", "AKIA" + "Q7" * 9, "0af" * 9, "=="]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(600)] + [None, "", "token=abcdef" * 300]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, base int")
    got = {r.doc_id: r.b for r in find_secrets(df).select("doc_id", listed(F.col("base")).alias("b")).collect()}
    assert got == {i: brute(t) for i, t in enumerate(texts)}
    assert find_secrets(df.limit(0)).collect() == []


def test_counts_by_kind(spark, scratch):
    """Each kind is counted by itself, wherever its spans stand among the others."""
    key, number = "AKIA" + "Q7" * 9, "0af" * 9
    texts = [f'token = "{number}"', f"{key} {key}", f"{number} {key} secret=abcdef {number}", "token=abcdef " * 3, "", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in document_secrets(spark, scratch).collect()}
    kinds = lambda text: [span.split(":")[0] for span in brute(text).split(",")]
    digest = lambda text: hashlib.sha256(brute(text).encode()).hexdigest()
    assert got == {i: (*(kinds(t).count(k) for k in ("assign", "access", "hex")), digest(t)) for i, t in enumerate(texts)}


def test_random_strings_and_masks(spark):
    rng = random.Random(9)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    made = lambda n: "".join(rng.choices(alphabet, k=n))
    names = ["connection", "manager", "factory", "handler", "request", "service", "internal", "configuration"]
    ordinary = lambda: "".join(w.capitalize() for w in rng.choices(names, k=3))
    samples = [("key", True, made(30)) for _ in range(500)] + [("name", False, ordinary()) for _ in range(500)]
    model = character_model(spark.createDataFrame(samples, "kind string, random boolean, value string"))
    rows = [(k, f"é see {made(32)} here" if k % 2 else f"call {ordinary()} now") for k in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_secrets(df, model).join(df, "doc_id").select("doc_id", F.size("spans").alias("n"), masked(F.col("text"), F.col("spans")).alias("m"))
    got = {r.doc_id: (r.n, r.m) for r in found.collect()}
    assert sum((got[k][0] == 1) == (k % 2 == 1) for k in got) >= 196
    assert sum(got[k][1] == "é see [SECRET] here" for k in got) >= 97


def test_hashes_do_not_hide_other_keys(spark):
    """Made-up mixed-case keys are found among many made-up hashes, by the documents' own model."""
    rng = random.Random(10)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    names = ["connection", "manager", "factory", "handler", "request", "service", "internal", "configuration"]
    keys = ["see " + "".join(rng.choices(alphabet, k=32)) for _ in range(200)]
    ordinary = ["call " + "".join(rng.choices(names, k=3)) for _ in range(400)]
    hashes = [" ".join("".join(rng.choices("0123456789abcdef", k=40)) for _ in range(20)) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(keys + ordinary + hashes)), "doc_id long, text string")
    found = {r.doc_id for r in find_secrets(df).where("size(spans) > size(base)").collect()}
    assert len(found & set(range(200))) >= 190
    assert not found - set(range(200))


def test_ordinary_strings_stay(spark):
    """Made-up order numbers, dates, UUIDs, paths and rulers are left alone; made-up keys are found."""
    rng = random.Random(11)
    draw = lambda alphabet, n: "".join(rng.choices(alphabet, k=n))
    digits, hexadecimal = "0123456789", "0123456789abcdef"
    mixed = digits + "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    uuid = lambda: "-".join(draw(hexadecimal, n) for n in (8, 4, 4, 4, 12))
    plain = ["order 2024010112000012 shipped", "0" * 16, "=" * 60, "-" * 80, "see /usr/local/share/package/config", "2024-01-01_12-00-00", "user_profile_settings_page"]
    plain += [uuid() for _ in range(200)] + [f"order {draw(digits, 16)}" for _ in range(200)]
    keys = [f"é {draw(mixed, 32)}" for _ in range(200)]
    df = spark.createDataFrame(list(enumerate(plain + keys)), "doc_id long, text string")
    found = {r.doc_id for r in find_secrets(df).where("size(spans) > size(base)").collect()}
    assert not [plain[k] for k in found if k < len(plain)]
    assert len(found) >= 190


def test_long_texts(spark):
    """Megabytes of made-up matches, and one long encoded string, take seconds."""
    rng = random.Random(12)
    many = "é token=abcdef1 0af0af0af0af0af0af0af0af0af " * 110_000
    blob = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=1_000_000))
    df = spark.createDataFrame([(0, many), (1, blob)], "doc_id long, text string")
    started = time.time()
    found = find_secrets(df).join(df, "doc_id").select("doc_id", F.size("spans").alias("n"), masked(F.col("text"), F.col("spans")).alias("m"))
    got = {r.doc_id: (r.n, r.m) for r in found.collect()}
    assert time.time() - started < 60
    assert got == {0: (220_000, "é [SECRET] [SECRET] " * 110_000), 1: (1, "[SECRET]")}
