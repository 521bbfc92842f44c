"""Column expressions used across the library (all JVM-side built-ins)."""

from shelfwise.functions.time import (
    add_micros,
    calendar_days,
    capped_end,
    day_of,
    hours_to_timestamp,
    loan_due,
    micros_between,
    month_label,
    ts_literal,
)
from shelfwise.functions.numeric import floor_div, rounded_mean

__all__ = [
    "add_micros",
    "calendar_days",
    "capped_end",
    "day_of",
    "floor_div",
    "hours_to_timestamp",
    "loan_due",
    "micros_between",
    "month_label",
    "rounded_mean",
    "ts_literal",
]
