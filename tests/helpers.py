"""Comparison helpers: typed rows from Spark and DuckDB as order-insensitive multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

STORE_AND_TRIP_TABLES = ("trips", "landing_files", "experiments", "runs", "run_metrics", "run_params", "run_tags")


def duck(tables_dir: str):
    con = duckdb.connect()
    for name in STORE_AND_TRIP_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9) if abs(value) < 1e6 else float(f"{value:.12g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc)
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, con, sql: str):
    expected = con.sql(sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in expected.columns]
    got = as_multiset(spark_df.collect())
    want = as_multiset(expected.fetchall())
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
