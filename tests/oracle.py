"""Compare Spark results with DuckDB statements over the same stored tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["case_reports", "vaccination_feed", "feed_lines", "chart_cubes", "cohort_labels"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of_spark(df, digits: int = 9):
    return sorted((tuple(_norm(v, digits) for v in tuple(r)) for r in df.collect()), key=_key)


def rows_of_sql(con, sql: str, digits: int = 9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same_rows(df, con, sql: str, digits: int = 9):
    """Same column names and the same multiset of rows (floats rounded to ``digits`` places)."""
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    assert df.columns == names, (df.columns, names)
    got = rows_of_spark(df, digits)
    want = sorted((tuple(_norm(v, digits) for v in r) for r in rel.fetchall()), key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
