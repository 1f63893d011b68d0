"""Small tables built from driver-side values as literals.

A table made this way is a projection of one generated row, so the planner knows it is
tiny and joins against it by broadcast, unlike a table made from a local collection of
unknown size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def literal_frame(spark: SparkSession, rows: Sequence[Sequence], names: Sequence[str],
                  types: Sequence[str]) -> DataFrame:
    """A DataFrame of ``rows`` with columns ``names`` of SQL ``types``."""
    if not rows:
        schema = ", ".join(f"{n} {t}" for n, t in zip(names, types, strict=True))
        return spark.createDataFrame([], schema)
    structs = [
        F.struct(*[F.lit(v).cast(t).alias(n) for v, n, t in zip(row, names, types, strict=True)]) for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))
