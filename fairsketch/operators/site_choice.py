"""Choose new sites so that the worse-off group of points comes off best.

Each point keeps the squared distance to its nearest site. Which of several possible sites to
add is decided by trying every choice of a given number of them: a task works out the costs of
all choices for a batch of points at once and hands on their sums alone, so the rows shuffled
depend on the number of choices and never on the number of points.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairsketch.sources.literals import literal_frame

Sites = list[list[float]]
Choice = tuple[int, ...]

#: Choices whose objective lies this close to the least one, relative to it, are tied.
TIE = 1e-9
#: Points worked on at once; a task holds one row of distances for each possible site.
BLOCK = 1 << 14


def _squares(points: np.ndarray, sites: Sites) -> np.ndarray:
    """One row for each site: its squared distance to every point."""
    return np.stack([((points - np.array(site)) ** 2).sum(axis=1) for site in sites])


def _choice_costs(existing: Sites, possible: Sites, most: int) -> Callable:
    """Sum up what each choice of at most ``most`` sites costs a task's points, by label."""

    def add(totals: np.ndarray, at: dict[Choice, int], nearest: np.ndarray, squares: np.ndarray, chosen: Choice) -> None:
        totals[at[chosen]] += nearest.sum()
        if len(chosen) < most:
            for site in range(chosen[-1] + 1 if chosen else 0, len(squares)):
                add(totals, at, np.minimum(nearest, squares[site]), squares, (*chosen, site))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = {choice: i for i, choice in enumerate(choices(len(possible), most))}
        totals: dict[str, np.ndarray] = {}
        counts: dict[str, int] = {}
        for batch in batches:
            labels = np.array(batch["grp"].to_pylist(), dtype=object)
            points = batch["point"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            for label in {*labels}:
                own = points[labels == label]
                counts[label] = counts.get(label, 0) + len(own)
                total = totals.setdefault(label, np.zeros(len(at)))
                for start in range(0, len(own), BLOCK):
                    block = own[start : start + BLOCK]
                    add(total, at, _squares(block, existing).min(axis=0), _squares(block, possible), ())
        for label, total in totals.items():
            columns = [pa.array([label] * len(at)), pa.array(range(len(at)), pa.int32()), pa.array([counts[label]] * len(at)), pa.array(total)]
            yield pa.RecordBatch.from_arrays(columns, ["grp", "choice", "n", "total"])

    return run


def choices(n_possible: int, most: int) -> list[Choice]:
    """Every choice of up to ``most`` of the possible sites: smaller ones first, then in numeric order."""
    return [c for size in range(most + 1) for c in combinations(range(n_possible), size)]


def best_sites(points: DataFrame, existing: Sites, possible: Sites, most: int) -> DataFrame:
    """``n_new, sites, cost_a, cost_b, phi``: the best choice of each number of new sites up to ``most``.

    ``points`` has ``point`` (as many coordinates as the sites) and ``grp`` (A or B). A group's
    cost is the mean squared distance to the nearest existing or new site, 0 without points;
    the choice with the least ``phi``, the larger of both, wins. Of tied choices the first in
    numeric order does. Numbers beyond the possible sites have no row.
    """
    tried = choices(len(possible), most)
    sums = points.select("point", "grp").mapInArrow(
        _choice_costs(existing, possible, most), "grp string, choice int, n bigint, total double"
    )
    costs = {label: [0.0] * len(tried) for label in ("A", "B")}
    for r in sums.groupBy("grp", "choice").agg((F.sum("total") / F.sum("n")).alias("cost")).collect():
        costs[r["grp"]][r["choice"]] = r["cost"]
    phi = [max(pair) for pair in zip(costs["A"], costs["B"], strict=True)]
    rows = []
    for size in range(min(most, len(possible)) + 1):
        same_size = [i for i, choice in enumerate(tried) if len(choice) == size]
        limit = min(phi[i] for i in same_size) * (1 + TIE)
        best = next(i for i in same_size if phi[i] <= limit)
        rows.append((size, list(tried[best]), costs["A"][best], costs["B"][best], phi[best]))
    return literal_frame(
        points.sparkSession, rows, ["n_new", "sites", "cost_a", "cost_b", "phi"], ["int", "array<int>", "double", "double", "double"]
    )
