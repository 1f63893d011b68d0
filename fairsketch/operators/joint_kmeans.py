"""Several k-means clusterings trained in the same passes over one set of points.

Each pass finds every point's nearest centre in each clustering and aggregates the clusters of
all of them; only these few rows come back, and each clustering then moves its centres by its
own rule. Points of few coordinates are assigned by compiled expressions, those of many, such as
embeddings, in NumPy: a task sums up all its vectors and hands on one row per cluster and label.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairsketch.functions.geometry import nearest_center
from fairsketch.operators.kmeans import Centers, GroupStats, fair_update, lloyd_update, persisted
from fairsketch.operators.point_stats import COLUMN_DIMENSIONS, point_stats

Stats = dict[tuple[int, str], GroupStats]
_SUMS = "name string, cluster int, grp string, n bigint, moved array<double>, sq_dist double"


def lloyd(stats: Stats, centers: Centers) -> Centers:
    """Move every centre to the mean of its points, whatever their label."""
    merged = {}
    for i in {cluster for cluster, _ in stats}:
        parts = [s for (cluster, _), s in stats.items() if cluster == i]
        n = sum(s.n for s in parts)
        merged[i] = GroupStats(n, [sum(s.n * v for s, v in zip(parts, x, strict=True)) / n for x in zip(*(s.mean for s in parts), strict=True)], 0.0)
    return lloyd_update(merged, centers)


def fair(stats: Stats, centers: Centers) -> Centers:
    """Move every centre by a fair step."""
    return fair_update(stats, centers)[0]


def _sums(sets: dict[str, Centers]) -> Callable:
    """For each cluster and label of a task's vectors: their number, and their sums relative to the centre."""
    tables = {name: np.array(centers, dtype=float) for name, centers in sets.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, int, str], list] = {}
        for batch in batches:
            if not len(batch):
                continue
            points = batch["point"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            labels = np.array(batch["grp"].to_pylist(), dtype=object)
            for name, centers in tables.items():
                distances = np.stack([((points - c) ** 2).sum(axis=1) for c in centers])
                cluster = distances.argmin(axis=0)
                moved, nearest = points - centers[cluster], distances.min(axis=0)
                for i in np.unique(cluster).tolist():
                    for label in {*labels[cluster == i]}:
                        own = (cluster == i) & (labels == label)
                        total = found.setdefault((name, i, label), [0, np.zeros(points.shape[1]), 0.0])
                        total[0] += int(own.sum())
                        total[1] += moved[own].sum(axis=0)
                        total[2] += float(nearest[own].sum())
        columns = list(zip(*((*key, n, v.tolist(), q) for key, (n, v, q) in found.items()), strict=True)) or [()] * 6
        kinds = (pa.string(), pa.int32(), pa.string(), pa.int64(), pa.list_(pa.float64()), pa.float64())
        names = [c.split()[0] for c in _SUMS.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

    return run


def joint_stats(points: DataFrame, sets: dict[str, Centers]) -> dict[str, Stats]:
    """Size, mean and scatter of each cluster and label, for every named set of centres.

    ``points`` has ``point`` (as many coordinates as the centres) and ``grp`` (no nulls).
    """
    dim = len(next(iter(sets.values()))[0])
    found: dict[str, Stats] = {name: {} for name in sets}
    if dim > COLUMN_DIMENSIONS:
        parts = points.select("point", "grp").mapInArrow(_sums(sets), _SUMS)
        moved = vector_to_array(Summarizer.sum(array_to_vector("moved"))).alias("moved")
        for r in parts.groupBy("name", "cluster", "grp").agg(F.sum("n").alias("n"), moved, F.sum("sq_dist").alias("sq_dist")).collect():
            shift = [v / r["n"] for v in r["moved"]]
            mean = [c + v for c, v in zip(sets[r["name"]][r["cluster"]], shift, strict=True)]
            found[r["name"]][r["cluster"], r["grp"]] = GroupStats(r["n"], mean, max(r["sq_dist"] - r["n"] * sum(v * v for v in shift), 0.0))
        return found
    nearest = [F.struct(F.lit(name).alias("name"), nearest_center(F.col("point"), centers)["cluster"].alias("cluster")) for name, centers in sets.items()]
    assigned = points.select("point", "grp", F.inline(F.array(*nearest)))
    for r in point_stats(assigned, ["name", "cluster", "grp"], dim).collect():
        found[r["name"]][r["cluster"], r["grp"]] = GroupStats(r["n"], list(r["mean"]), r["sse"])
    return found


Rule = Callable[[Stats, Centers], Centers]


def take_steps(points: DataFrame, centers: dict[str, Centers], rules: dict[str, Rule], iterations: int) -> dict[str, Centers]:
    """Take exactly ``iterations`` steps with each named set of centres by its own rule.

    Every step reads ``points`` once, so they should be persisted.
    """
    current = {name: [[float(v) for v in c] for c in found] for name, found in centers.items()}
    for _ in range(iterations):
        stats = joint_stats(points, current)
        current = {name: rules[name](stats[name], found) for name, found in current.items()}
    return current


def train_together(points: DataFrame, starts: dict[str, tuple[Centers, Rule]],
                   iterations: int) -> tuple[dict[str, Centers], dict[str, Stats]]:
    """Take exactly ``iterations`` steps from each start by its own rule (``lloyd`` or ``fair``).

    Returns the final centres, and the statistics of the clusters that they make.
    """
    centers, rules = ({name: start[i] for name, start in starts.items()} for i in (0, 1))
    with persisted(points) as cached:
        final = take_steps(cached, centers, rules, iterations)
        return final, joint_stats(cached, final)


def label_costs(stats: Stats, centers: Centers, label: str) -> tuple[int, float]:
    """How many points a label has, and their mean squared distance to their centres (0 without any)."""
    own = [(s, centers[cluster]) for (cluster, grp), s in stats.items() if grp == label]
    n = sum(s.n for s, _ in own)
    total = sum(s.sse + s.n * sum((a - b) ** 2 for a, b in zip(s.mean, c, strict=True)) for s, c in own)
    return n, total / n if n else 0.0
