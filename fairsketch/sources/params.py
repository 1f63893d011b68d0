"""Small parameter tables: starting centres and sketch shapes with hash coefficients.

These tables are fixed in size (a few centres, a few sketch rows), so they are read
once and brought to the driver, where they become literals of the Spark plans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairsketch.functions.hashing import MAX_PRIME

Centers = list[list[float]]


def centers_of_set(seed_centers: DataFrame, set_id: int) -> Centers:
    """The centres of one set, ordered by cluster id (copies of a row count once)."""
    rows = (
        seed_centers.where(F.col("set_id") == set_id)
        .select("cluster", "center")
        .dropDuplicates(["cluster"])
        .orderBy("cluster")
        .collect()
    )
    if not rows:
        raise ValueError(f"no centres in set {set_id}")
    ids = [r["cluster"] for r in rows]
    if ids != list(range(len(ids))):
        raise ValueError(f"cluster ids of set {set_id} are not 0..K-1: {ids}")
    return [[float(v) for v in r["center"]] for r in rows]


@dataclass(frozen=True)
class SketchSpec:
    """Shape and hash coefficients of a Count-Min sketch and a Count Sketch.

    ``cm``, ``cs_bucket`` and ``cs_sign`` hold one ``(a, b)`` pair per row.
    """

    spec_id: int
    depth: int
    width: int
    prime: int
    cm: tuple[tuple[int, int], ...]
    cs_bucket: tuple[tuple[int, int], ...]
    cs_sign: tuple[tuple[int, int], ...]

    def __post_init__(self):
        if self.depth < 1 or self.width < 1:
            raise ValueError("depth and width must be positive")
        if not 2 <= self.prime <= MAX_PRIME:
            raise ValueError(f"prime must lie in [2, {MAX_PRIME}]")
        for role in ("cm", "cs_bucket", "cs_sign"):
            pairs = getattr(self, role)
            if len(pairs) != self.depth:
                raise ValueError(f"{role} needs {self.depth} coefficient pairs")
            for a, b in pairs:
                if not (1 <= a < self.prime and 0 <= b < self.prime):
                    raise ValueError(f"{role} pair {(a, b)} out of range")

    @property
    def cells(self) -> int:
        return self.depth * self.width


def load_sketch_specs(specs: DataFrame, hashes: DataFrame, spec_ids: list[int]) -> list[SketchSpec]:
    """Read the given sketch specs and their coefficient pairs."""
    shape = {
        r["spec_id"]: r
        for r in specs.where(F.col("spec_id").isin(spec_ids)).collect()
    }
    pairs: dict[tuple[int, str], dict[int, tuple[int, int]]] = {}
    for r in hashes.where(F.col("spec_id").isin(spec_ids)).collect():
        pairs.setdefault((r["spec_id"], r["role"]), {})[r["row_id"]] = (int(r["a"]), int(r["b"]))
    out = []
    for sid in spec_ids:
        if sid not in shape:
            raise ValueError(f"unknown sketch spec {sid}")
        s = shape[sid]
        depth = int(s["depth"])

        def rows(role: str) -> tuple[tuple[int, int], ...]:
            got = pairs.get((sid, role), {})
            return tuple(got[i] for i in range(depth) if i in got)

        out.append(
            SketchSpec(sid, depth, int(s["width"]), int(s["prime"]), rows("cm"), rows("cs_bucket"), rows("cs_sign"))
        )
    return out
