"""Many clusterings in one pass against NumPy, each group worked out for itself."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fairsketch.operators.joint_kmeans import fair, lloyd
from fairsketch.sources.params import centers_of_set
from fairsketch.sources.point_files import ingest_point_lines
from fairsketch.sources.tables import read_table
from tests.compare import same_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def seeds(spark, tables, set_id):
    return np.array(centers_of_set(read_table(spark, tables, "seed_centers"), set_id))


def labelled(points, *keys):
    """Arrays of points and labels by key, for groups A and B."""
    found = {}
    for r in points.where(F.col("grp").isin("A", "B")).collect():
        found.setdefault(tuple(r[k] for k in keys), []).append((r["point"], r["grp"]))
    return {k: (np.array([p for p, _ in v], dtype=float), np.array([g for _, g in v], dtype=object)) for k, v in found.items()}


def test_lines_stay_with_their_files(spark, tables):
    """However many files there are, no plan deals lines out by file name."""
    from fairsketch.sources import point_files

    lines = read_table(spark, tables, "point_lines")
    ingested = point_files.ingest_point_lines(lines).points
    assert "Exchange hashpartitioning(file_name" not in ingested._jdf.queryExecution().executedPlan().toString()
    parsed = point_files.parse_lines(lines)
    columns = ["line_id", "file_dim"]
    in_parts = point_files._with_dimensions(parsed, "file_name", most=2).select(columns)
    ok, why = same_rows(in_parts.collect(), point_files._with_dimensions(parsed, "file_name").select(columns).collect())
    assert ok, why
