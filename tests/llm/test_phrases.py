"""Collocations against counts of every phrase in plain Python, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from fairsketch.llm.phrases import collocations


def brute(rows, least, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            run = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(run)
            counts[lang].update(tuple(run[i : i + k]) for k in range(1, 5) for i in range(len(run) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = defaultdict(int)
        for p, a in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i : i + k]] = max(inside[p[i : i + k]], a)
        found = []
        for p, a in frequent.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if 100 * inside[p] < 80 * a or not inside[p]:
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def test_phrases_match_brute_force(spark):
    rng = random.Random(5)
    vocabulary = ["New", "york", "City", "é", "É", "of", "the", "a b", "x\x1cy", " ", "-", "(b)", *(f"w{k}" for k in range(15))]
    gaps = [" "] * 12 + ["  ", "\t", ", ", "\n", ".", "\x0b", "!"]

    def text():
        return "".join(w + rng.choice(gaps) for _ in range(rng.randint(0, 60)) for w in rng.choice([[rng.choice(vocabulary)], ["New", "york"], ["state", "Of", "the", "Art"]]))

    rows = [(rng.choice(["en", "en", "en", "de", None, "und", ""]), text()) for _ in range(900)]
    rows += [("en", None), ("en", ""), *[("de", "again and again")] * 40, ("fr", "very long text " * 20_000)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, phrase int").repartition(6)
    for top in (2000, 7):
        assert sorted(tuple(r) for r in collocations(df, 30, top).collect()) == brute(rows, 30, top)
    assert collocations(df.limit(0)).collect() == []
