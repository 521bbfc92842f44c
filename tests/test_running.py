"""Skew-safe running aggregates equal plain windows, for hot and ordinary keys."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.operators.running import running_min_after, running_sum
from tests.compare import rows_of


def _rows(n_hot: int, seed: int = 5):
    rnd = random.Random(seed)
    base = dt.datetime(2015, 1, 1)
    out = []
    for i in range(n_hot):
        out.append((1, base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 5)), i, rnd.choice([-1, 1, 2])))
    for k in range(2, 40):
        for i in range(rnd.randrange(1, 6)):
            out.append((k, base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 5)), i, rnd.choice([-1, 1])))
    # Same instant twice for the hot key, to exercise the tie column.
    out.append((1, base, 10_000, 3))
    out.append((1, base, 10_001, -2))
    return out


def test_running_sum_matches_plain_window(spark):
    df = spark.createDataFrame(_rows(400), "k long, ts timestamp_ntz, i long, v long")
    w = Window.partitionBy("k").orderBy("ts", "i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = rows_of(df.withColumn("s", F.sum("v").over(w)))
    for unit in ("hour", "day", "year"):
        got = running_sum(df, ["k"], "ts", "v", "s", tie=["i"], unit=unit)
        assert rows_of(got.select("k", "ts", "i", "v", "s")) == want


def test_running_min_after_matches_plain_window(spark):
    rows = [(k, ts, i, None if i % 7 == 0 else ts) for k, ts, i, _ in _rows(300, seed=9)]
    df = spark.createDataFrame(rows, "k long, ts timestamp_ntz, i long, e timestamp_ntz")
    w = Window.partitionBy("k").orderBy("ts", "i").rowsBetween(1, Window.unboundedFollowing)
    want = rows_of(df.withColumn("m", F.min("e").over(w)))
    for unit in ("hour", "day", "year"):
        got = running_min_after(df, ["k"], ["ts", "i"], "ts", "e", "m", unit=unit)
        assert rows_of(got.select("k", "ts", "i", "e", "m")) == want
