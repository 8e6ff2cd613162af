"""Comparing Spark results with DuckDB and with expected rows."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = [
    "case_wide",
    "indicator_extract",
    "indicator_obs",
    "economy_meta",
    "region_label",
    "income_label",
    "course_week",
    "course_session",
    "population",
]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    # floats sort by a rounded value, so tiny summation differences keep rows aligned
    return tuple(
        (x is None, type(x).__name__, f"{x:.5g}" if isinstance(x, float) else str(x)) for x in row
    )


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def normalised(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same_rows(actual, expected):
    a, b = normalised(actual), normalised(expected)
    if not (len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))):
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} vs {len(b)} rows; only actual {sorted(sa - sb, key=_key)[:3]}; "
            f"only expected {sorted(sb - sa, key=_key)[:3]}"
        )


def rows(df):
    return [tuple(r) for r in df.collect()]


def write_tables(spark, folder: str, tables: dict):
    """Write small DataFrames as ``<folder>/<name>.parquet``."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
