"""The training jobs against plain NumPy versions on the same clean points."""

from __future__ import annotations

import os
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from fairsketch.operators.assignment import assign_clusters, nearest_cluster, nearest_sq_dist
from fairsketch.operators.audit import kmeans, scores
from fairsketch.plans import clustering_jobs as cj
from fairsketch.sources.params import centers_of_set
from fairsketch.sources.tables import read_table

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, SCALE)


@pytest.fixture(scope="module")
def pickup_arrays(spark, tables):
    rows = cj.pickup_points(spark, tables).collect()
    x = np.array([r["point"] for r in rows], dtype=float)
    grp = np.array([r["grp"] for r in rows], dtype=object)
    return x, grp


def seeds(spark, tables, set_id):
    return np.array(centers_of_set(read_table(spark, tables, "seed_centers"), set_id))


def close(a, b, rel=1e-6):
    return np.allclose(np.asarray(a, dtype=float), np.asarray(b, dtype=float), rtol=rel, atol=1e-9)


def ab(x, grp):
    m = (grp == "A") | (grp == "B")
    return x[m], grp[m]


def test_randomized_seeding_and_default_training(spark, tables):
    seeds_df = cj.init_centers_kmeans_parallel(spark, tables).collect()
    assert 1 <= len(seeds_df) <= 4
    trained = cj.kmeans_default(spark, tables).collect()
    assert 1 <= len(trained) <= 4 and all(np.isfinite(r["center"]).all() for r in trained)
    fair = cj.fair_kmeans_default_seeding(spark, tables).collect()
    assert sum(r["n_a"] + r["n_b"] for r in fair) == cj.group_counts(spark, tables).first()["n"]


@pytest.mark.parametrize("k", [2, 200])
def test_points_of_another_dimension_have_no_cluster(spark, k):
    points = spark.createDataFrame([([1.0, 0.0, 0.0],), ([1.0, 0.0],), ([1.0, 0.0, 0.0, 5.0],), (None,)], "point array<double>")
    got = assign_clusters(points, [[float(i), 0.0, 0.0] for i in range(k)]).collect()
    assert [(r["cluster"], r["sq_dist"]) for r in got] == [(1, 0.0), (None, None), (None, None), (None, None)]


def test_one_cluster_has_the_mean_as_its_centre(spark):
    points = spark.createDataFrame([([1.0, 2.0],), ([3.0, 6.0],)], "point array<double>")
    assert kmeans(points, 1, 5) == [[2.0, 4.0]]


def test_steps_assign_points_like_the_assignment(spark):
    """Ties go to the lowest cluster; points that are null or of another dimension get none."""
    points = [[0.0, 0.0], [1.0, 0.0], [2.0, 0.0], [9.0, 9.0], [1.0], [], None, [1.0, 2.0, 3.0], [None, 1.0], [float("nan"), 1.0]]
    df = spark.createDataFrame([(p,) for p in points], "point array<double>").coalesce(1)
    centers = [[2.0, 0.0], [0.0, 0.0], [2.0, 0.0], [8.0, 8.0]]
    got = assign_clusters(df, centers).withColumn("step", nearest_cluster(F.col("point"), centers)).collect()
    assert [r.step for r in got] == [r.cluster for r in got] == [1, 0, 0, 3, None, None, None, None, 0, 0]
    costs = df.select(nearest_sq_dist(F.col("point"), centers).alias("c")).collect()
    assert [str(r.c) for r in costs] == [str(r.sq_dist) for r in got]


def test_scoring_millions_of_points_takes_seconds(spark):
    rows = spark.range(3_000_000).select(F.array(F.rand(1), F.rand(2)).alias("point"), F.lit("A").alias("grp")).persist()
    centers = [[i / 4, j / 4] for i in range(4) for j in range(4)]
    try:
        assert scores(rows, {"all": centers, "some": centers[:8]})["all"]["n_a"] == rows.count()
        started = time.time()
        scores(rows, {"all": centers, "some": centers[:8]})
        assert time.time() - started < 6
    finally:
        rows.unpersist()
