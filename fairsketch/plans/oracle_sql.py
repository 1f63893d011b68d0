"""Reference SQL for the jobs, as DuckDB queries over the input tables.

Each ``<name>.sql`` file beside the jobs states what a job returns, over views named
after the input tables. The tests run both and compare the results; the SQL is a
test of the Spark jobs, not a way to run them.
"""

from __future__ import annotations

from importlib import resources

# Jobs whose result is stated by a SQL file of another name.
SHARED = {
    "word_count_salted": "word_count",
}


def sql_text(name: str) -> str:
    """The SQL of the file ``<name>.sql``."""
    return resources.files("fairsketch.plans").joinpath(f"{name}.sql").read_text()


def sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("fairsketch.plans").iterdir() if p.name.endswith(".sql"))


def by_query() -> dict[str, str]:
    """SQL per job name, for every job that has reference SQL."""
    out = {n: sql_text(n) for n in sql_names() if n not in ("admitted_item_summary", "admitted_heavy_hitters")}
    for job, name in SHARED.items():
        out[job] = sql_text(name)
    return out
