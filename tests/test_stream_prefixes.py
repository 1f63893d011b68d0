"""Streams followed batch by batch, and feeds read as text lines, against plain Python."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from statistics import median

import pytest

from fairsketch.operators.prefixes import errors_by_prefix
from fairsketch.plans.sketch_jobs import specs
from tests.compare import same_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def brute_errors(rows, spec, k):
    """Both sketches filled item by item, and asked after every batch."""
    p, w = spec.prime, spec.width
    place = lambda x, ab: (ab[0] * x + ab[1]) % p % w
    sign = lambda x, ab: 1 if place(x, ab) % 2 == 0 else -1
    batches, freq = defaultdict(list), Counter()
    for batch, item in rows:
        batches[batch].append(item)
    cm, cs = Counter(), Counter()
    for batch in sorted(batches):
        for x in batches[batch]:
            freq[x] += 1
            for r in range(spec.depth):
                cm[r, place(x, spec.cm[r])] += 1
                cs[r, place(x, spec.cs_bucket[r])] += sign(x, spec.cs_sign[r])
        least = sorted(freq.values(), reverse=True)[:k][-1]
        heavy = [x for x, f in freq.items() if f >= least]
        est_cm = [min(cm[r, place(x, spec.cm[r])] for r in range(spec.depth)) for x in heavy]
        est_cs = [median(sign(x, spec.cs_sign[r]) * cs[r, place(x, spec.cs_bucket[r])] for r in range(spec.depth)) for x in heavy]
        mean = lambda est: sum(abs(freq[x] - e) / freq[x] for x, e in zip(heavy, est, strict=True)) / len(heavy)
        yield batch, sum(freq.values()), len(heavy), mean(est_cm), mean(est_cs)


def test_errors_in_small_sketches(spark, tables):
    """A narrow sketch of even depth, and items of equal counts."""
    (spec,) = specs(spark, tables, [15])
    rows = [(b, x) for b in range(5, 40) for x in {b % 7, b % 5, -b % 3, 7}]
    counts = spark.createDataFrame([(*key, n) for key, n in Counter(rows).items()], "batch_id long, item long, n long")
    ok, why = same_rows(errors_by_prefix(counts, spec, 3).collect(), list(brute_errors(rows, spec, 3)))
    assert ok, why
    assert errors_by_prefix(counts.limit(0), spec, 3).collect() == []


def brute_lines(rows):
    found = defaultdict(list)
    for feed, line in rows:
        found[feed].append(f"{line}\n")
    for feed, texts in found.items():
        lines = re.split("\r\n|\r|\n", "".join(texts))[:-1]
        items = [int(x) for x in (line.strip(" \t") for line in lines) if re.fullmatch("[+-]?[0-9]+", x) and -(2**63) <= int(x) < 2**63]
        yield feed, len(lines), len(items), len(set(items)), max(items, default=None)
