"""Row-multiset comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v != 0 else "0"
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, int):
        return format(Decimal(v), "f")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def normalize_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(sql: str, folder: str, tables: list[str]):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    try:
        return con.execute(sql).fetchall()
    finally:
        con.close()


def assert_same_rows(spark_df, expected_rows, label: str = "") -> None:
    got = normalize_rows(spark_df.collect())
    want = normalize_rows(expected_rows)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"{label}: {sum(got.values())} rows vs {sum(want.values())}; "
                             f"unexpected {extra}; missing {missing}")
