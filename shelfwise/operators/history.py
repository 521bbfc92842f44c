"""Loan and hold history: de-duplication, as-of cuts and derived columns.

Loans may arrive with identical repeated rows (a loan id appearing twice is
always the same loan), so most reports start from ``distinct_loans``, which
keeps one row per ``loan_id`` with a single shuffle on that key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.config import AS_OF, DEFAULT_POLICY, ORIGIN, Policy
from shelfwise.functions.time import (
    capped_end,
    hours_to_timestamp,
    loan_due,
    micros_between,
    ts_literal,
)
from shelfwise.operators.catalog import next_ids, rebase_ids


def distinct_loans(loans: DataFrame) -> DataFrame:
    """One row per loan id (identical repeats collapse)."""
    return loans.dropDuplicates(["loan_id"])


def open_at(start: Column, end: Column, at: Column) -> Column:
    """An interval ``[start, end)`` is open at ``at``; NULL end means open."""
    return (start <= at) & (end.isNull() | (end > at))


def _at(at: str | _dt.datetime | Column) -> Column:
    return at if isinstance(at, Column) else ts_literal(at)


def loans_as_of(loans: DataFrame, at: str | _dt.datetime = AS_OF) -> DataFrame:
    """Loans started by ``at``; those returned after ``at`` reopen.

    Repeated rows stay repeated.  Cutting at a later and then an earlier
    instant equals cutting at the earlier one.
    """
    t = _at(at)
    return loans.where(F.col("loan_start") <= t).withColumn(
        "loan_end", F.when(F.col("loan_end") <= t, F.col("loan_end"))
    )


def holds_as_of(queues: DataFrame, at: str | _dt.datetime = AS_OF) -> DataFrame:
    """Holds placed by ``at``; those ended after ``at`` are waiting again."""
    t = _at(at)
    return queues.where(F.col("queue_start") <= t).withColumn(
        "queue_end", F.when(F.col("queue_end") <= t, F.col("queue_end"))
    )


def with_loan_due(loans: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Replace ``loan_due`` by start plus the loan period."""
    return loans.withColumn("loan_due", loan_due("loan_start", policy))


def with_durations(df: DataFrame, kind: str = "loan") -> DataFrame:
    """Add ``duration_us``: elapsed microseconds of a loan or hold, NULL while open."""
    start, end = (("loan_start", "loan_end") if kind == "loan" else ("queue_start", "queue_end"))
    return df.withColumn("duration_us", micros_between(start, end))


def apply_defaults(df: DataFrame, column: str = "queue_start", now: str | _dt.datetime | None = None) -> DataFrame:
    """Fill a start column that a load left out with one load instant.

    ``now`` is fixed once per load (the driver's wall clock when not given),
    so every row of a run gets the same value.  A column that is present is
    left alone, explicit NULLs included.
    """
    if column in df.columns:
        return df
    if now is None:
        now = _dt.datetime.now().replace(tzinfo=None)
    return df.withColumn(column, _at(now))


def raw_loans_to_table(
    loan_hours: DataFrame, origin: str = ORIGIN, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Simulator loans (0-based ids, float hours) to the loans table layout.

    Ids gain one, the start is converted from hours, the end is the start
    plus the clamped duration, and the due instant is start plus the period.
    """
    rebased = rebase_ids(loan_hours)
    start = hours_to_timestamp("loan_start", origin)
    return rebased.select(
        (F.col("seq") + 1).alias("loan_id"),
        "book_id",
        "user_id",
        "queue_id",
        start.alias("loan_start"),
        loan_due(start, policy).alias("loan_due"),
        capped_end(start, "loan_start", "loan_end", policy).alias("loan_end"),
    )


def raw_holds_to_table(hold_hours: DataFrame, origin: str = ORIGIN) -> DataFrame:
    """Simulator holds to the queues table layout."""
    rebased = rebase_ids(hold_hours)
    return rebased.select(
        (F.col("seq") + 1).alias("queue_id"),
        hours_to_timestamp("queue_start", origin).alias("queue_start"),
        hours_to_timestamp("queue_end", origin).alias("queue_end"),
        "user_id",
        "book_id",
    )


def load_history(
    loan_hours: DataFrame,
    hold_hours: DataFrame,
    at: str = AS_OF,
    origin: str = ORIGIN,
    policy: Policy = DEFAULT_POLICY,
) -> tuple[DataFrame, DataFrame]:
    """Raw simulated history to ``(loans, queues)`` cut at ``at``."""
    loans = loans_as_of(raw_loans_to_table(loan_hours, origin, policy), at)
    queues = holds_as_of(raw_holds_to_table(hold_hours, origin), at)
    return loans, queues


def number_batch(
    loans: DataFrame, queues: DataFrame, stored_loans: DataFrame, stored_queues: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """``(loans, queues)`` of a batch, renumbered after the stored rows in the order of their ids.

    A loan's ``queue_id`` follows its hold.  ``lost_hold`` marks loans whose
    hold is not in the batch; their ``queue_id`` is NULL.
    """
    holds = next_ids(stored_queues, queues.withColumnRenamed("queue_id", "seq"), "queue_id", "seq")
    old = loans.withColumnsRenamed({"loan_id": "seq", "queue_id": "hold_seq"})
    # Most loans come from no hold: their own number spreads them over the tasks of the join.
    taken = next_ids(stored_loans, old, "loan_id", "seq").withColumn("hold", F.coalesce("hold_seq", F.negative("seq")))
    followed = taken.join(holds.select(F.col("seq").alias("hold"), "queue_id"), "hold", "left")
    lost = F.col("hold_seq").isNotNull() & F.col("queue_id").isNull()
    return followed.select(*loans.columns, lost.alias("lost_hold")), holds.select(*queues.columns)
