"""Helpers for comparing a Spark result with a DuckDB reference query as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

SOURCE_TABLES = ("tbox_lines", "abox_lines", "type_queries")


def duckdb_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = [d[0] for d in rel.description]
    picked = [names.index(c) for c in columns]
    return [tuple(_norm(row[i]) for i in picked) for row in rel.fetchall()]


def multiset_diff(left: list[tuple], right: list[tuple], show: int = 5) -> str | None:
    a, b = Counter(left), Counter(right)
    if a == b:
        return None
    only_left = list((a - b).items())[:show]
    only_right = list((b - a).items())[:show]
    return (
        f"{len(left)} vs {len(right)} rows; only in first: {only_left}; only in second: {only_right}"
    )


def close_enough(estimate: float, exact: float) -> bool:
    """Estimate tolerance: 5% relative at 1,000 and above, otherwise within 50."""
    if math.isnan(estimate):
        return False
    if exact >= 1000:
        return abs(estimate - exact) <= 0.05 * exact
    return abs(estimate - exact) <= 50
