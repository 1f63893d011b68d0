"""Mixing: targets as shared out by hand, totals met, no document taken too often."""

from __future__ import annotations

import random

from fairsketch.llm.mixing import fly, mix_sources


def shared(sizes):
    """Targets by name: reshare what lies above twice a source until nothing does."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(names)}
    full, left = set(), 1.5 * sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in full]
        part = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = {s for s in open_ if part[s] > 2 * sizes[s]}
        if not above:
            return part | {s: 2.0 * sizes[s] for s in full}
        full |= above
        left -= sum(2.0 * sizes[s] for s in above)


def test_flight_keeps_totals():
    rng = random.Random(3)
    for _ in range(200):
        n = rng.randint(0, 60)
        sizes, chances = [rng.choice([0, 7, rng.randint(1, 900)]) for _ in range(n)], [rng.choice([0.0, 1.0, rng.random()]) for _ in range(n)]
        done = fly(sizes, chances, [rng.random() for _ in range(n)])
        assert sum(0 < c < 1 for c in done) <= 2 and all(0 <= c <= 1 for c in done)
        assert abs(sum(done) - sum(chances)) < 1e-6
        assert abs(sum(c * s for c, s in zip(done, sizes)) - sum(c * s for c, s in zip(chances, sizes))) < 1e-4


def test_mix(spark):
    rng = random.Random(4)
    names = ["hot"] * 9 + ["b", "c", "", "é", None]
    rows = [(k, rng.choice(names), "word " * min(int(rng.paretovariate(1.1) * 5), 2000), 0) for k in range(9000)]
    rows += [(90_000, "c", None, 1), (90_001, None, "", 1), (None, "b", "no id", 1), *[(7, "b", "the same row", 1)] * 5, (90_002, "void", " \n", 2)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    got = mix_sources(df.repartition(3)).collect()
    assert sorted((str(r.doc_id), str(r.source), r.size) for r in got) == sorted((str(i), str(s), len((t or "").split())) for i, s, t, _ in rows)
    sizes, taken, times = {}, {}, {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.times
        times.setdefault(r.source, []).append(r.times)
        assert 0 <= r.times <= 2
    want = shared(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and abs(r.target - want[r.source]) <= 1e-9 * want[r.source]
    for s, target in want.items():
        assert abs(taken[s] - target) <= max(0.001 * target, 15)
        if target:
            assert abs(sum(times[s]) - target / sizes[s] * len(times[s])) <= 2
    assert sorted(map(str, mix_sources(df.repartition(7)).collect())) == sorted(map(str, got))
    assert mix_sources(df.limit(0)).collect() == []
