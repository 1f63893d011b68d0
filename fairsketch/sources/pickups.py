"""Labelled GPS pickups turned into clean points for clustering.

A pickup is kept when both ``lat`` and ``lon`` are non-null and finite; it is kept once
per ``pickup_id`` (repeated loads are identical copies). Its label is ``grp`` with
ASCII white space trimmed and its case kept, so ``"a"`` and ``"C"`` are labels of their
own and a null label stays null. ``point = [lat, lon]``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairsketch.functions.parsing import is_finite, strip_ascii


def clean_pickups(pickups: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """``pickup_id, lat, lon, grp, *extra, point``: finite pickups, once per id, trimmed label.

    Rows sharing a pickup id are identical copies, so one hash aggregation over the
    projected columns (``distinct``) keeps each pickup once; only the columns the
    caller needs are read and shuffled.
    """
    return (
        pickups.where(is_finite(F.col("lat")) & is_finite(F.col("lon")))
        .select("pickup_id", "lat", "lon", "grp", *extra)
        .distinct()
        .withColumn("grp", strip_ascii(F.col("grp")))
        .withColumn("point", F.array(F.col("lat").cast("double"), F.col("lon").cast("double")))
    )


def pickup_points(pickups: DataFrame) -> DataFrame:
    """``pickup_id, point, grp``: one clean labelled point per pickup."""
    return clean_pickups(pickups).select("pickup_id", "point", "grp")


def labelled_ab(points: DataFrame, label_a: str = "A", label_b: str = "B") -> DataFrame:
    """Keep only the points of the two groups."""
    return points.where(F.col("grp").isin(label_a, label_b))


def pickup_drop_counts(pickups: DataFrame) -> DataFrame:
    """``reason, n``: how many input rows cleaning drops, and why.

    Reasons: ``null_coordinate``, ``non_finite_coordinate`` and ``repeated_pickup``
    (a further copy of an already kept pickup id). One aggregation pass plus one
    count of distinct kept ids.
    """
    lat, lon = F.col("lat"), F.col("lon")
    reason = (
        F.when(lat.isNull() | lon.isNull(), F.lit("null_coordinate"))
        .when(~(is_finite(lat) & is_finite(lon)), F.lit("non_finite_coordinate"))
    )
    tagged = pickups.withColumn("reason", reason)
    bad = tagged.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count("*").alias("n"))
    kept = tagged.where(F.col("reason").isNull()).agg(
        (F.count("*") - F.count_distinct("pickup_id")).alias("n")
    ).select(F.lit("repeated_pickup").alias("reason"), "n")
    return bad.unionByName(kept)
