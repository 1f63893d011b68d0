"""Service over time and choices of sites against NumPy; thresholds and keywords by group by hand."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fairsketch.operators.site_choice import best_sites
from fairsketch.operators.words import group_keywords
from fairsketch.plans.clustering_jobs import clean_points
from fairsketch.sources.params import centers_of_set
from fairsketch.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def seeds(spark, tables, set_id=1):
    return np.array(centers_of_set(read_table(spark, tables, "seed_centers"), set_id))


def dated(spark, tables, column):
    """Arrays of points, labels and UTC dates of the A and B pickups (the session runs in UTC)."""
    points = clean_points(spark, tables, (column,)).where(F.col("grp").isin("A", "B"))
    rows = points.select("point", "grp", F.to_date(column).alias("day")).collect()
    return (np.array([r[0] for r in rows], dtype=float).reshape(-1, 2), np.array([r[1] for r in rows], dtype=object),
            np.array([r[2] for r in rows], dtype=object))


def sizes(grp):
    return int((grp == "A").sum()), int((grp == "B").sum())


def test_tied_sites_and_no_points(spark):
    rows = [([0.0], "A"), ([10.0], "B")]
    df = spark.createDataFrame(rows, "point array<double>, grp string")
    got = best_sites(df, [[0.0]], [[7.0], [10.0], [10.0]], 4).collect()
    assert [(r.n_new, r.sites, r.phi) for r in got] == [(0, [], 100.0), (1, [1], 0.0), (2, [0, 1], 0.0), (3, [0, 1, 2], 0.0)]
    got = best_sites(df.limit(0), [[0.0]], [[7.0], [10.0]], 1).collect()
    assert [tuple(r) for r in got] == [(0, [], 0.0, 0.0, 0.0), (1, [0], 0.0, 0.0, 0.0)]


def test_keywords_by_hand(spark):
    docs = spark.createDataFrame([("p", "a a a b"), ("q", "b c"), ("q", "b")], "corpus string, text string")
    got = {(r.corpus, r.word): (r.freq, r.freq_elsewhere, r.score) for r in group_keywords(docs, "corpus", 5).collect()}
    assert got.keys() == {("p", "a"), ("q", "b"), ("q", "c")}
    assert got["p", "a"] == (3, 0, pytest.approx(6 * math.log(7 / 4)))
    assert got["q", "b"] == (2, 1, pytest.approx(2 * (2 * math.log(2 / (9 / 7)) + math.log(1 / (12 / 7)))))
    assert group_keywords(docs.where("corpus = 'p'"), "corpus", 5).collect() == []
