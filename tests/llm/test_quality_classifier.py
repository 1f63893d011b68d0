"""The quality classifier on labelled documents it hasn't learned from, and on odd tables."""

from __future__ import annotations

import os

import numpy as np

from fairsketch.llm.quality_classifier import isotonic, score_quality
from fairsketch.sources.tables import read_table


def test_held_out_accuracy(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.1")
    docs, labels = (read_table(spark, tables, name) for name in ("documents", "labels"))
    rows = score_quality(docs, labels).where("held_out").join(labels, "doc_id").select("score", "quality").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert all(0 <= r.score <= 1 for r in rows)
    order = np.mean([(g > b) + (g == b) / 2 for g in good for b in bad])
    right = (np.mean([g >= 0.3 for g in good]) + np.mean([b < 0.3 for b in bad])) / 2
    assert order > 0.95 and right > 0.9, (order, right)


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, 5.0), (2, "", 5.0), (None, "a b", 5.0), (2, "x", 5.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, None), (2, 3)], "doc_id long, quality int")
    rows = score_quality(df, labels).collect()
    assert len(rows) == 4 and {r.score for r in rows} == {0.5}
    assert score_quality(df.limit(0), labels).collect() == []


def test_isotonic():
    assert isotonic(np.array([1.0, 0, 3, 2]), np.array([1.0, 1, 3, 4])).tolist() == [0.5, 0.5, 5 / 7, 5 / 7]
