"""How fairly sites serve both groups over time: on unseen pickups, day by day, and with new sites."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.functions.timeparts import utc_date
from fairsketch.operators import joint_kmeans as jk
from fairsketch.operators.audit import scores
from fairsketch.operators.kmeans import StepStore, persisted
from fairsketch.operators.site_choice import best_sites
from fairsketch.plans.clustering_jobs import clean_points
from fairsketch.sources.literals import literal_frame
from fairsketch.sources.params import centers_of_set
from fairsketch.sources.pickups import labelled_ab
from fairsketch.sources.tables import read_table
from fairsketch.workspace import committed, new_run_dir

COSTS = ["n_a", "n_b", "cost_a", "cost_b", "phi"]
COST_TYPES = ["bigint", "bigint", "double", "double", "double"]
NO_POINTS = dict(zip(COSTS, (0, 0, 0.0, 0.0, 0.0), strict=True))


def _points_by_day(spark: SparkSession, tables_dir: str, time_col: str) -> DataFrame:
    """``point, grp, day`` of the A and B pickups, with the UTC date of a time column; those without a time are left out."""
    points = labelled_ab(clean_points(spark, tables_dir, (time_col,))).where(F.col(time_col).isNotNull())
    return points.select("point", "grp", utc_date(F.col(time_col)).alias("day"))


def fairness_holdout(spark: SparkSession, tables_dir: str, set_id: int = 1, iterations: int = 5) -> DataFrame:
    """``method, part, n_a, n_b, cost_a, cost_b, phi``: do centres serve both groups as well on unseen pickups?

    Standard and fair k-means train on the pickups before the latest day (part ``train``) and
    are scored on those and on the latest day's (part ``test``). Without earlier pickups the
    seeds stay as they are.
    """
    start = centers_of_set(read_table(spark, tables_dir, "seed_centers"), set_id)
    rules = {"standard": jk.lloyd, "fair": jk.fair}
    with persisted(_points_by_day(spark, tables_dir, "picked_at")) as points:
        latest = F.lit(points.agg(F.max("day")).first()[0]).cast("date")
        parts = {"train": points.where(F.col("day") < latest), "test": points.where(F.col("day") == latest)}
        final = jk.take_steps(parts["train"], {method: start for method in rules}, rules, iterations)
        found = {part: scores(of_part, final) for part, of_part in parts.items()}
    rows = [(m, part, *(found[part].get(m, NO_POINTS)[c] for c in COSTS)) for m in rules for part in parts]
    return literal_frame(spark, rows, ["method", "part", *COSTS], ["string", "string", *COST_TYPES])


def fair_centres_refresh(spark: SparkSession, tables_dir: str, set_id: int = 1, iterations: int = 5,
                         state_dir: str | None = None) -> DataFrame:
    """``day, n_a, n_b`` and the costs before and after: fair centres kept up to date as pickups are loaded.

    Each day's pickups are first scored under the centres at hand; these then take fair steps
    on everything loaded so far and are scored again. Each day's centres are saved as a table
    ``step=<days since 1970>`` under ``state_dir`` (a fresh folder under the checkpoint folder
    by default). A run given the folder of an earlier one trains only the days after the last
    saved one, and returns the same rows.
    """
    seeds = centers_of_set(read_table(spark, tables_dir, "seed_centers"), set_id)
    store = StepStore(spark, state_dir or new_run_dir(spark, "fair_centres_refresh"))
    _, centers = store.resume(seeds, 0)
    saved = set(committed(spark, store.path, "step="))
    rows = []
    with persisted(_points_by_day(spark, tables_dir, "loaded_at")) as points:
        days = [r["day"] for r in points.select("day").distinct().orderBy("day").collect()]
        for day in days:
            number, before = (day - date(1970, 1, 1)).days, centers
            if number in saved:
                centers = store.read(number)
            else:
                saved.clear()  # what was saved for later days didn't know this one
                so_far = points.where(F.col("day") <= F.lit(day))
                centers = jk.take_steps(so_far, {"fair": before}, {"fair": jk.fair}, iterations)["fair"]
                store.save(number, centers)
            found = scores(points.where(F.col("day") == F.lit(day)), {"before": before, "after": centers})
            costs = (found[when][c] for when in ("before", "after") for c in COSTS[2:])
            rows.append((day, found["after"]["n_a"], found["after"]["n_b"], *costs))
    names = [f"{c}_{when}" for when in ("before", "after") for c in COSTS[2:]]
    return literal_frame(spark, rows, ["day", "n_a", "n_b", *names], ["date", "bigint", "bigint", *["double"] * 6])


def fair_site_choice(spark: SparkSession, tables_dir: str, existing_set: int = 1, possible_set: int = 3,
                     most: int = 3) -> DataFrame:
    """``n_new, sites, cost_a, cost_b, phi``: which possible sites to add so that the worse-off group comes off best."""
    seeds = read_table(spark, tables_dir, "seed_centers")
    points = labelled_ab(clean_points(spark, tables_dir))
    return best_sites(points, centers_of_set(seeds, existing_set), centers_of_set(seeds, possible_set), most)
