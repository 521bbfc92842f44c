"""Row-set comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import DataFrame


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df: DataFrame) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def sql_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same(df: DataFrame, con, sql: str) -> None:
    got, want = rows_of(df), sql_rows(con, sql)
    if got != want:
        extra = list((got - want).elements())[:5]
        missing = list((want - got).elements())[:5]
        raise AssertionError(f"rows differ: {sum(got.values())} vs {sum(want.values())}; "
                             f"unexpected {extra}; missing {missing}")


def assert_columns(df: DataFrame, spec: str) -> None:
    """``spec`` like ``'n bigint, month string'``: names and Spark type names."""
    want = [tuple(part.strip().split(" ", 1)) for part in spec.split(",")]
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    assert got == [(n, t.strip()) for n, t in want], got
