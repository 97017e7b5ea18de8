"""Compare a Spark result with the same result computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("raw_pings", "landing_lines", "trucks", "roster_loads")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _close(a, b, rel=1e-9, abs_=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(got, want, columns=None, rel=1e-9, abs_=1e-6):
    got = sorted(got, key=_sort_key)
    want = sorted(want, key=_sort_key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs oracle {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        if not all(_close(a, b, rel, abs_) for a, b in zip(g, w)):
            raise AssertionError(f"rows differ ({columns}):\n spark  {g}\n oracle {w}")


def assert_matches_sql(df, tables_dir, sql, rel=1e-9, abs_=1e-6):
    con = duck(tables_dir)
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, sql), df.columns, rel, abs_)
