"""Exact integer arithmetic for means of large microsecond sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(a: Column, m: Column) -> Column:
    """Floor of ``a / m`` for a positive divisor, exact on decimals.

    ``div`` truncates toward zero; subtracting the non-negative remainder
    first makes the quotient exact and floored for negative ``a`` too.
    """
    return ((a - F.pmod(a, m)) / m).cast("decimal(38,0)")


def rounded_mean(total: Column, n: Column) -> Column:
    """``total / n`` rounded to the nearest integer, halves toward +infinity.

    ``total`` should be a decimal sum (a 64-bit sum of microseconds overflows
    after a few million nine-day loans).  Returns NULL when ``n`` is 0.
    """
    num = F.lit(2).cast("decimal(38,0)") * total.cast("decimal(38,0)") + n.cast("decimal(38,0)")
    den = F.lit(2).cast("decimal(38,0)") * n.cast("decimal(38,0)")
    return F.when(n > 0, floor_div(num, den).cast("long"))


def decimal_sum(c: Column) -> Column:
    """Overflow-safe sum of a 64-bit column."""
    return F.sum(c.cast("decimal(38,0)"))
