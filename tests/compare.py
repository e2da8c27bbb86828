"""Helpers comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(v):
    if isinstance(v, float):
        return (1, round(v, 5))
    if isinstance(v, tuple):
        return (2, tuple(_key(x) for x in v))
    if v is None:
        return (0, 0)
    return (3, str(v))


def _close(a, b, tol=1e-7):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows: list[tuple], duck: list[tuple], tol: float = 1e-7) -> None:
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=lambda r: tuple(_key(v) for v in r))
    right = sorted((tuple(_norm(v) for v in r) for r in duck), key=lambda r: tuple(_key(v) for v in r))
    assert len(left) == len(right), f"row counts differ: spark {len(left)} duckdb {len(right)}"
    for a, b in zip(left, right):
        assert _close(a, b, tol), f"rows differ:\n spark  {a}\n duckdb {b}"
