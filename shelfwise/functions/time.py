"""Time arithmetic on zone-less timestamps.

All instants are ``timestamp_ntz``: adding 14 days is always exactly
1,209,600 seconds, whatever the session time zone or daylight saving.
Literals are built from strings, because a Python ``datetime`` literal is
zoned in Spark.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT_POLICY, ORIGIN, Policy

MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value: str | _dt.datetime) -> Column:
    """A zone-less timestamp literal from ``'YYYY-MM-DD hh:mm:ss[.ffffff]'``."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed microseconds from ``start`` to ``end``; NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def add_micros(ts: Column | str, micros: Column | int) -> Column:
    """``ts`` shifted by a whole number of microseconds."""
    amount = micros if isinstance(micros, Column) else F.lit(micros)
    return F.timestamp_add("MICROSECOND", amount, _col(ts))


def loan_due(start: Column | str, policy: Policy = DEFAULT_POLICY) -> Column:
    """Due instant of a loan: its start plus the loan period."""
    return add_micros(start, F.lit(policy.loan_micros))


def hours_to_timestamp(hours: Column | str, origin: str = ORIGIN) -> Column:
    """Float hours after ``origin`` to a timestamp, rounded half to even.

    The product with 3.6e9 is rounded to a whole microsecond with banker's
    rounding (``bround``); NULL stays NULL.
    """
    micros = F.bround(_col(hours) * F.lit(float(MICROS_PER_HOUR)), 0).cast("long")
    return add_micros(ts_literal(origin), micros)


def capped_end(
    start_ts: Column | str,
    start_hours: Column | str,
    end_hours: Column | str,
    policy: Policy = DEFAULT_POLICY,
) -> Column:
    """End of a loan from raw hours, its length clamped to 0..loan period.

    The duration is clamped and rounded on its own and added to the already
    converted start, so the end never passes the due instant.  ``least`` and
    ``greatest`` skip NULLs, hence the explicit guard for an open loan.
    """
    d = _col(end_hours) - _col(start_hours)
    clamped = F.greatest(F.least(d, F.lit(float(policy.loan_hours))), F.lit(0.0))
    micros = F.bround(clamped * F.lit(float(MICROS_PER_HOUR)), 0).cast("long")
    return F.when(_col(end_hours).isNotNull(), add_micros(start_ts, micros))


def month_label(ts: Column | str) -> Column:
    """Calendar month as ``yyyy-MM`` (upper-case MM: month, not minutes)."""
    return F.date_format(_col(ts), "yyyy-MM")


def day_of(ts: Column | str) -> Column:
    """Calendar date of a zone-less timestamp."""
    return F.to_date(_col(ts))


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Whole calendar days from the start's date to the end's date."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))
