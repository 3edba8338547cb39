"""Comparison helpers: run reference SQL in DuckDB over a dataset folder and compare results as
multisets of rows, with floating-point values rounded."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ["incident_raw", "coord_override", "comuna_zone", "comuna_population", "holiday"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    return cols, [normalize(r) for r in res.fetchall()]


def _value(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    return v


def normalize(row) -> tuple:
    return tuple(_value(v) for v in row)


def _key(row):
    return tuple((v is None, type(v).__name__ if v is not None else "", v if v is not None else 0) for v in row)


def spark_rows(df) -> list[tuple]:
    return [normalize(r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    a, e = sorted(actual, key=_key), sorted(expected, key=_key)
    if a != e:
        sa, se = set(a), set(e)
        raise AssertionError(
            f"{len(a)} rows vs {len(e)} expected; only actual: {list(sa - se)[:5]}; only expected: {list(se - sa)[:5]}"
        )
