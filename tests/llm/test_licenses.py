"""Licence notices: plain phrases against a word-by-word search, misspelt notices by hand."""

from __future__ import annotations

import random
import re

from fairsketch.llm.licenses import PHRASES, find_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lowered)
    at = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k : k + phrase.count(" ") + 1] == phrase.split()]
    starts = [k for k, _ in at]
    return len(words), len(at), min(starts, default=None), max(starts, default=None), ",".join(sorted({b for _, b in at}))


def test_plain_phrases(spark):
    rng = random.Random(6)
    parts = ["MIT", "mit", "License", "license", "Apache", "general", "public", "é", "x1", "licensé"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "-", "\n", ", ", "\x7f"]) for _ in range(rng.randrange(60))) for _ in range(200)]
    rows = list(enumerate([*texts, None, "", "...", "mit license " * 20000]))
    df = spark.createDataFrame([(i, t, "z") for i, t in rows], "doc_id long, text string, labels string")
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in find_licenses(df).collect()}
    assert got == {i: brute(t) for i, t in rows}
    assert find_licenses(df.limit(0)).collect() == []


def test_misspelt_notices(spark):
    rows = [
        (1, "one two. Licensed under the Apache Licence, Version 2.0. three"),
        (2, "Lisensed under CC-BY NC 4.0"),
        (3, "Redistributions and use in sorce and binary forms, with"),
        (4, "he was licensed to drive under the bridge"),
    ]
    got = {r.doc_id: r for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].labels for i in (1, 2, 3, 4)] == ["apache", "cc-by-nc", "bsd", ""]
    assert got[1].spans == "apache:2:9:1" and got[1].base_labels == "" and 0.9 < got[1].score < 1
    assert got[4].score == 0
