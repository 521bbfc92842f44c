"""Running aggregates per key that stay balanced under heavy key skew.

A plain ``sum().over(Window.partitionBy(key).orderBy(ts))`` sends every row
of a key to one task; a bestseller with a third of all loans would then be
sorted and summed by a single core.  Here every key's timeline is cut into
days.  The window runs per key and day, so a hot key spreads over as many
tasks as it has days, and one total for each key and day carries the level
from day to day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    value: str | Sequence[str],
    out: str | Sequence[str],
    tie: Sequence[str] = (),
    unit: str = "day",
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows of the same key up to this row.

    Rows are ordered by ``ts`` then ``tie``; the frame includes the current
    row.  ``value`` and ``out`` may be lists to compute several sums over the
    same ordering at once.  Keys and ``ts`` must be non-NULL.
    """
    values = [value] if isinstance(value, str) else list(value)
    outs = [out] if isinstance(out, str) else list(out)
    cut = df.withColumn("_cut", F.date_trunc(unit, ts))
    here = [*keys, "_cut"]
    before = Window.partitionBy(*keys).orderBy("_cut").rowsBetween(Window.unboundedPreceding, -1)
    totals = cut.groupBy(*here).agg(*[F.sum(v).alias(f"_total_{o}") for v, o in zip(values, outs)])
    carried = totals.select(*here, *[F.coalesce(F.sum(f"_total_{o}").over(before), F.lit(0)).alias(f"_carried_{o}") for o in outs])
    within = Window.partitionBy(*here).orderBy(ts, *tie).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    level = {o: (F.sum(v).over(within) + F.col(f"_carried_{o}")).cast("long") for v, o in zip(values, outs)}
    return cut.join(carried, here).withColumns(level).select(*df.columns, *outs)


def running_min_after(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], ts: str, value: str, out: str, unit: str = "day"
) -> DataFrame:
    """Add ``out`` = minimum of ``value`` over strictly later rows of the key.

    Rows are ordered by ``order``, whose first column is the timestamp ``ts``.
    NULL values are ignored, as ``min`` does.  Keys and ``ts`` must be non-NULL.
    """
    after = (1, Window.unboundedFollowing)
    cut = df.withColumn("_cut", F.date_trunc(unit, ts))
    here = [*keys, "_cut"]
    least = cut.groupBy(*here).agg(F.min(value).alias("_least"))
    later = least.select(*here, F.min("_least").over(Window.partitionBy(*keys).orderBy("_cut").rowsBetween(*after)).alias("_later"))
    within = Window.partitionBy(*here).orderBy(*order).rowsBetween(*after)
    return cut.join(later, here).withColumn(out, F.least(F.min(value).over(within), "_later")).select(*df.columns, out)


def running_max_before(df: DataFrame, keys: Sequence[str], ts: str, value: str, out: str, tie: Sequence[str] = (), unit: str = "day") -> DataFrame:
    """Add ``out`` = maximum of ``value`` over strictly earlier rows of the key, NULL for the first.

    Rows are ordered by ``ts`` then ``tie``.  Keys and ``ts`` must be non-NULL.
    """
    before = (Window.unboundedPreceding, -1)
    cut = df.withColumn("_cut", F.date_trunc(unit, ts))
    here = [*keys, "_cut"]
    most = cut.groupBy(*here).agg(F.max(value).alias("_most"))
    earlier = most.select(*here, F.max("_most").over(Window.partitionBy(*keys).orderBy("_cut").rowsBetween(*before)).alias("_earlier"))
    within = Window.partitionBy(*here).orderBy(ts, *tie).rowsBetween(*before)
    return cut.join(earlier, here).withColumn(out, F.greatest(F.max(value).over(within), "_earlier")).select(*df.columns, out)
