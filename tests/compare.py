"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = ["click_master", "click_messages", "click_json_lines", "result_objects", "events"]


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(_norm(x) for x in r) for r in df.collect()]


def _sort_key(v):
    if v is None:
        return (0,)
    if isinstance(v, tuple):
        return (2, tuple(_sort_key(x) for x in v))
    if isinstance(v, float):
        return (1, f"{v:.5g}")
    return (1, repr(v))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff(df: DataFrame, root: str, sql: str, limit: int = 5) -> str | None:
    """None when the two results hold the same rows (in any order) under the
    same column names, floats equal to a relative 1e-7; otherwise a short
    description of the difference."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(root, sql)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} duckdb {d_cols}"
    cs, cd = Counter(s_rows), Counter(d_rows)
    if cs == cd:
        return None
    only_s = sorted((cs - cd).elements(), key=_sort_key)
    only_d = sorted((cd - cs).elements(), key=_sort_key)
    if len(only_s) == len(only_d) and all(_close(a, b) for a, b in zip(only_s, only_d)):
        return None
    return (f"{len(s_rows)} spark rows vs {len(d_rows)} duckdb rows; "
            f"only in spark: {only_s[:limit]}; only in duckdb: {only_d[:limit]}")
