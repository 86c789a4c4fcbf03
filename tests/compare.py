"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "bar_archive",
    "bar_messages",
    "tick_messages",
    "trade_log",
    "listings",
    "metrics_snapshot",
    "watchlists",
]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else str(v) if math.isnan(v) else round(v, 6)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            if math.isnan(a) or math.isnan(b):
                return math.isnan(a) and math.isnan(b)
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, tables_dir: str, sql: str) -> None:
    """Assert a DataFrame equals the SQL result as a multiset of rows."""
    got_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    columns, want = duckdb_rows(tables_dir, sql)
    want_rows = [tuple(_norm(v) for v in r) for r in want]
    assert list(spark_df.columns) == columns, (spark_df.columns, columns)
    assert len(got_rows) == len(want_rows), (len(got_rows), len(want_rows))
    got_sorted = sorted(got_rows, key=_key)
    want_sorted = sorted(want_rows, key=_key)
    for g, w in zip(got_sorted, want_sorted):
        assert len(g) == len(w) and all(_close(a, b) for a, b in zip(g, w)), (g, w)
