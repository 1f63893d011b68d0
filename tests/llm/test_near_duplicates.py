"""Near-duplicate groups against a comparison of every pair of documents."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from fairsketch.llm.components import connected
from fairsketch.llm.near_duplicates import estimated_similarity, near_duplicates, registers


def brute(rows, k, percent):
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j : j + k]) for j in range(len(words) - k + 1)} or ({tuple(words)} if words else set())
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if sets[a] and sets[b] and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    return sorted((i, len(sets[i]), find(i), find(i) == i) for i in sets)


def made_texts():
    """Made-up documents: groups of edited copies, exact copies, and texts of their own."""
    rng = random.Random(3)
    pool = [f"word{k}" for k in range(400)]
    rows = []
    for group in range(25):
        base = [rng.choice(pool) for _ in range(rng.choice([2, 3, 9, 40, 150]))]
        for _ in range(rng.choice([1, 2, 3, 12])):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                words[rng.randrange(len(words))] = rng.choice(pool)
            rows.append((len(rows), " ".join(w.upper() if rng.random() < 0.1 else w for w in words)))
    return rows + [(900, None), (901, ""), (902, " \t"), (903, "A"), (904, "a"), (905, "b a"), (906, "a b")]


def test_matches_all_pairs(spark):
    rows = made_texts()
    df = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, component_id long").repartition(4)
    for k, percent in ((3, 85), (5, 80)):
        assert sorted(tuple(r) for r in near_duplicates(df, k, percent).collect()) == brute(rows, k, percent)


def test_copies_among_texts_on_a_template(spark):
    """Made-up forms, each just below the limit to the others, and one edited copy of each."""
    template = [f"form{k}" for k in range(220)]
    rows = []
    for k in range(200):
        words = template + [f"own{k}x{j}" for j in range(21)]
        rows.append((len(rows), " ".join(words)))
        for at in range(222, 241, 4):
            words[at] = f"edit{k}x{at}"
        rows.append((len(rows), " ".join(words)))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    want = brute(rows, 3, 85)
    assert sum(not r[3] for r in want) == 200
    assert sorted(tuple(r) for r in near_duplicates(df, 3, 85).collect()) == want


def test_estimate_is_close():
    rng = np.random.default_rng(5)
    for share in (0.3, 0.6, 0.9):
        common = int(share * 2000 / (1 + share))
        pool = rng.integers(0, 2**64, 2000 - common, dtype=np.uint64)
        x, y = pool[:1000], pool[1000 - common :]
        rows = registers([x, y])
        got = estimated_similarity(rows[:1], rows[1:], np.array([len(x)]), np.array([len(y)]))
        assert abs(got[0] - common / (2000 - common)) < 0.2


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []
    rows = near_duplicates(spark.createDataFrame([(None, "a b c"), (3, "a b c"), (None, "")], schema)).collect()
    assert sorted((r.n_shingles, r.component_id or 0, r.kept) for r in rows) == [(0, 0, True), (1, 3, False), (1, 3, True)]


def test_components_of_a_chain(spark):
    chain = [(k, k + 1) for k in range(1, 60)] + [(100, 101), (7, 7), (101, 100)]
    got = {r.a: r.b for r in connected(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{k: 1 for k in range(2, 61)}, 101: 100}
