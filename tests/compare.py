"""Multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = ("property_docs", "json_files", "job_runs", "customer", "orders", "nation")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the folder's tables as views under their names."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    """A hashable, engine-neutral form of one value."""
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df: DataFrame) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    names = [c for c in rel.columns]
    order = [names.index(c) for c in columns]
    return Counter(tuple(norm(r[i]) for i in order) for r in rel.fetchall())


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    extra = list((left - right).elements())[:limit]
    missing = list((right - left).elements())[:limit]
    return f"only in Spark: {extra}\nonly in SQL: {missing}"


def round_half_up(value: float) -> float:
    """Two-decimal rounding, half away from zero, of the shortest decimal text of ``value``."""
    return float(decimal.Decimal(repr(value)).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP))
