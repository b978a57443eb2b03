"""Run reference SQL in DuckDB over a folder of tables and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "venue coordinator participant organizer funder conference conf_session talk extra admission management hosting "
    "venue_capacity funder_budget"
).split()


def data_root(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        elif os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=_key)


def diff(df, con, sql: str) -> str | None:
    """None when the Spark result and the SQL result hold the same rows and column names."""
    cols, expected = rows_of_sql(con, sql)
    if list(df.columns) != cols:
        return f"columns differ: {df.columns} vs {cols}"
    got = rows_of_spark(df)
    if got == expected:
        return None
    gs, es = set(got), set(expected)
    return (
        f"{len(got)} rows vs {len(expected)} expected; "
        f"only in result: {sorted(gs - es, key=_key)[:3]}; only expected: {sorted(es - gs, key=_key)[:3]}"
    )
