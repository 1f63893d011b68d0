"""Writing labelled points as shuffled headerless CSV text, readable by the point reader."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def points_as_csv_lines(points: DataFrame, shuffle_seed: int = 0, point_col: str = "point",
                        grp_col: str = "grp", id_col: str = "pickup_id") -> DataFrame:
    """``line``: coordinates with exactly four decimals, then the label, comma-separated.

    Rows are put in a pseudo-random order given by a hash of the seed and the point's
    id, so the order does not follow the ids and does not change when a task reruns.
    """
    coords = F.concat_ws(",", F.transform(F.col(point_col), lambda x: F.format_string("%.4f", x)))
    return (
        points.select(
            F.concat_ws(",", coords, F.col(grp_col)).alias("line"),
            F.xxhash64(F.lit(shuffle_seed), F.col(id_col)).alias("_order"),
        )
        .orderBy("_order")
        .select("line")
    )


def write_csv_lines(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the ``line`` column as text files, one line per row, no header."""
    lines.write.mode(mode).text(path)
