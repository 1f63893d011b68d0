"""Benchmark leaks: whole, reordered and partial items in made-up documents."""

from __future__ import annotations

import random
import time

from fairsketch.llm.decontamination import find_leaks, tiles


def brute_tiles(item, text, least):
    """Tiling by trying every pair of places for the longest common stretch, again and again."""
    used_item, used_text, total = set(), set(), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] and i + n not in used_item and j + n not in used_text:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return total
        used_item |= set(range(i, i + n))
        used_text |= set(range(j, j + n))
        total += n


def test_tiles_match_brute_force():
    rng = random.Random(12)
    for _ in range(150):
        item = [rng.randint(1, 4) for _ in range(rng.randint(0, 25))]
        text = [rng.randint(1, 4) for _ in range(rng.randint(0, 40))]
        found = tiles(item, text, 3)
        assert all(item[i : i + n] == text[j : j + n] for i, j, n in found)
        assert sum(n for *_, n in found) == brute_tiles(item, text, 3)


def test_leaks(spark):
    rng = random.Random(13)
    word = lambda: f"w{rng.randrange(5000)}"
    items = [(k, [word() for _ in range(30)]) for k in range(20)]
    around = lambda: " ".join(word() for _ in range(50))
    rows = [(k, f"{around()} {' '.join(w).upper()}, {around()}") for k, w in items[:10]]
    rows += [(100 + k, f"{' '.join(w[15:])}. {around()} {' '.join(w[:15])}") for k, w in items[10:]]
    rows += [(200 + k, f"{around()} {' '.join(w[:12])} {around()}") for k, w in items]
    rows += [(300, None), (301, ""), (0, rows[0][1]), (None, " ".join(items[3][1]))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, id int").repartition(3)
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in items] + [(77, "not there"), (78, None), (79, " ,")], "item_id long, text string")
    got = sorted(((r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()), key=str)
    assert got == sorted([(k, k) for k in range(10)] + [(100 + k, k) for k in range(10, 20)] + [(None, 3)], key=str)
    assert find_leaks(docs, benchmark.limit(0)).collect() == find_leaks(docs.limit(0), benchmark).collect() == []


def test_repeated_words_and_short_items(spark):
    """Made-up number grids against each other, an item that all texts share a phrase with, and items of few words."""
    rng = random.Random(14)
    started = time.time()
    assert tiles([7] * 400, [7] * 4000, 5)[0] == (0, 0, 400)
    assert time.time() - started < 1
    word = lambda: f"w{rng.randrange(5000)}"
    phrase = "which of the following is the best answer"
    items = [(k, f"{phrase} {' '.join(word() for _ in range(20))}") for k in range(30)] + [(50, "0 " * 400), (51, "Paris, Texas"), (52, "xyzzy")]
    rows = [(k, f"{phrase} {' '.join(word() for _ in range(60))}") for k in range(100)]
    rows += [(200, "0 " * 4000), (201, "a b paris texas c"), (202, "paris in texas"), (203, "xyzzy!"), (204, f"x {items[3][1]} y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(200, 50), (201, 51), (203, 52), (204, 3)]
