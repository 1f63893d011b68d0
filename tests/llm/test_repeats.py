"""Repeated passages against a search that compares every window with every other."""

from __future__ import annotations

import random

from fairsketch.llm.repeats import WINDOW, remove_repeats

SPACES = " \t\n\x0b\x0c\r"


def split(text):
    for c in SPACES:
        text = (text or "").replace(c, " ")
    return [w for w in text.split(" ") if w]


def brute(rows):
    texts = [(i, split(t)) for i, t in rows]
    first = {}
    for i, words in texts:
        for k in range(len(words) - WINDOW + 1):
            key = tuple(words[k : k + WINDOW])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, words in texts:
        gone = set()
        for k in range(len(words) - WINDOW + 1):
            if first[tuple(words[k : k + WINDOW])] < i:
                gone.update(range(k, k + WINDOW))
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out)


def made_texts():
    """Made-up texts that share passages of many lengths, with runs of one word."""
    rng = random.Random(7)
    pool = [f"w{k}" for k in range(40)] + ["é", "ß", "a", "a", "a"]
    passages = [[rng.choice(pool) for _ in range(rng.choice([5, 12, 13, 14, 20, 60]))] for _ in range(30)]
    passages += [["a"] * 12, ["a"] * 13, ["a"] * 30, ["a", "b"] * 12]
    rows = []
    for i in range(150):
        words = []
        for _ in range(rng.randrange(5)):
            words += rng.choice(passages) + [rng.choice(pool) for _ in range(rng.randrange(9))]
        rows.append((i, "".join(w + rng.choice([" ", "  ", "\n", "\t"]) for w in words)))
    return rows


def test_matches_brute_force(spark):
    rows = made_texts() + [(500, None), (501, ""), (502, " \n "), (503, "one"), (503, "two words"), (3, made_texts()[3][1])]
    rows += [(600 + k, rows[k % 40][1]) for k in range(90)]
    rows.append((504, " ".join(f"x{k % 977}" for k in range(60000))))
    rows.append((505, " ".join(f"x{k % 977}" for k in range(5, 40000))))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert sorted(tuple(r) for r in remove_repeats(df).collect()) == brute(rows)


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(empty).collect() == []
    text = " ".join(f"v{k}" for k in range(20))
    df = spark.createDataFrame([(None, text, 1, "x"), (4, text, 2, "y")], "doc_id long, text string, id int, kept_text string")
    got = {r.doc_id: r.n_removed for r in remove_repeats(df).collect()}
    assert got == {4: 0, None: 20}
