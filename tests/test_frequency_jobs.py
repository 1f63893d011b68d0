"""Changes, ranges, overlaps and recent heavy hitters of the feed against counts in plain Python."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import timezone
from statistics import median

import pytest

from fairsketch.plans import item_jobs as ij
from fairsketch.plans import sketch_jobs as kj
from fairsketch.sources.item_feed import feed_items
from fairsketch.sources.tables import read_table
from tests.compare import same_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def feed(spark, tables):
    return feed_items(read_table(spark, tables, "item_feed")).select("batch_id", "sent_at", "feed", "item").collect()


def place(spec, ab, x):
    return (ab[0] * x + ab[1]) % spec.prime % spec.width


def top(counts, k):
    """The k largest, ties in."""
    least = sorted(counts.values(), reverse=True)[:k][-1]
    return {x: n for x, n in counts.items() if n >= least}


def test_changes(spark, tables, feed):
    (spec,) = kj.specs(spark, tables, [11])
    before, after, cells = Counter(), Counter(), Counter()
    for r in feed:
        late = r.sent_at.astimezone(timezone.utc).hour >= 12
        (after if late else before)[r.item] += 1
        for row in range(spec.depth):
            sign = 1 if place(spec, spec.cs_sign[row], r.item) % 2 == 0 else -1
            cells[row, place(spec, spec.cs_bucket[row], r.item)] += sign if late else -sign
    want = []
    for x in top({x: abs(after[x] - before[x]) for x in before | after}, 20):
        signs = [1 if place(spec, ab, x) % 2 == 0 else -1 for ab in spec.cs_sign]
        est = median(s * cells[row, place(spec, spec.cs_bucket[row], x)] for row, s in enumerate(signs))
        want.append((x, before[x], after[x], after[x] - before[x], float(est)))
    ok, why = same_rows(kj.item_changes(spark, tables).collect(), want)
    assert ok, why


def test_ranges(spark, tables, feed):
    (spec,) = kj.specs(spark, tables, [16])
    freqs = Counter(r.item for r in feed)
    want, examined = [], [(63, -1), (63, 0)]
    exact = [Counter() for _ in range(64)]
    for level in range(64):
        for x, n in freqs.items():
            exact[level][x >> level] += n
    cells = [Counter() for _ in range(64)]
    for level in range(64):
        for x, n in exact[level].items():
            for row, ab in enumerate(spec.cm):
                cells[level][row, place(spec, ab, x)] += n
    while examined:
        level, x = examined.pop()
        est = min(cells[level][row, place(spec, ab, x)] for row, ab in enumerate(spec.cm))
        if 100 * est >= len(feed):
            want.append((level, x << level, est, exact[level][x]))
            examined += [(level - 1, 2 * x), (level - 1, 2 * x + 1)] if level else []
    ok, why = same_rows(kj.frequent_item_ranges(spark, tables).collect(), want)
    assert ok, why
    missed = {(v, x << v) for v in range(64) for x, n in exact[v].items() if 100 * n >= len(feed)} - {r[:2] for r in want}
    assert not missed


def test_merged_sketches_say_what_one_says(spark, tables, feed):
    freqs = Counter(r.item for r in feed)
    got = kj.merged_feed_sketch_estimate(spark, tables).collect()
    assert {r["item"] for r in got} == set(freqs) and len(got) == len(freqs)
    assert all(r["est_merged"] == r["est_whole"] >= freqs[r["item"]] for r in got)


def test_overlaps(spark, tables, feed):
    of = defaultdict(set)
    for r in feed:
        of[r.feed].add(r.item)
    got = {(r.feed_a, r.feed_b): r for r in ij.feed_overlap(spark, tables).collect()}
    assert set(got) == {(a, b) for a in of for b in of if a < b}
    for (a, b), r in got.items():
        union, common = len(of[a] | of[b]), len(of[a] & of[b])
        assert (r.n_union, r.n_common) == (union, common)
        assert max(abs(r.est_union - union), abs(r.est_common - common)) <= max(1, 0.03 * union)
