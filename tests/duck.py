"""DuckDB over the test tables, each registered as a view under its table name."""

from __future__ import annotations

import os

import duckdb

TABLES = ["item_feed", "pickups", "point_lines", "text_docs", "seed_centers", "sketch_specs", "sketch_hashes"]


def connect(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows(con, sql: str) -> list[tuple]:
    return con.execute(sql).fetchall()
