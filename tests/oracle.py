"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = ("accel_readings", "participants", "rate_ticks", "feed_plans")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if v is None:
        return ("null",)
    return ("v", v)


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in df.collect())


def sql_rows(root: str, sql: str) -> list[tuple]:
    con = duck(root)
    return sorted(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def sql_columns(root: str, sql: str) -> list[str]:
    con = duck(root)
    return [d[0] for d in con.execute(sql).description]


def assert_matches(df: DataFrame, root: str, sql: str) -> None:
    assert df.columns == sql_columns(root, sql)
    got, want = rows_of(df), sql_rows(root, sql)
    assert len(got) == len(want), (len(got), len(want))
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, diffs[:5]
