"""Comparing the rows of Spark jobs with those of DuckDB statements and of
plain Python."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["asset_records", "asset_responses", "price_requests", "balance_requests",
          "eth_usd_hourly", "collection_registry", "token_registry"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), repr(round(x, 6)) if isinstance(x, float) else repr(x))
                 for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple]) -> None:
    assert len(got) == len(want), f"row counts differ: {len(got)} != {len(want)}"
    g, w = sorted(got, key=_key), sorted(want, key=_key)
    for i, (a, b) in enumerate(zip(g, w)):
        assert len(a) == len(b), f"row {i}: widths differ"
        for x, y in zip(a, b):
            assert _close(x, y), f"row {i} differs: {a} != {b}"
