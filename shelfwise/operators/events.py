"""Circulation events: turning history into a log and a log back into history.

An event is identified by ``(kind, entity_id)``: the loan or hold id plus
whether it started or ended.  Folding is a per-entity aggregate (at most
two events per entity), so it has no skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.config import (
    DEFAULT_POLICY,
    EVENT_KINDS,
    HOLD_ENDED,
    HOLD_PLACED,
    LOAN_ENDED,
    LOAN_STARTED,
    Policy,
)
from shelfwise.functions.time import loan_due
from shelfwise.operators.history import distinct_loans

EVENT_COLUMNS = ["ts", "kind", "entity_id", "user_id", "book_id", "queue_id"]


def _explode(df: DataFrame, id_col: str, start: str, end: str, started: str, ended: str, link: Column) -> DataFrame:
    return df.select(
        F.col(id_col).alias("entity_id"),
        "user_id",
        "book_id",
        link.alias("queue_id"),
        F.explode(
            F.array(
                F.struct(F.col(start).alias("ts"), F.lit(started).alias("kind")),
                F.struct(F.col(end).alias("ts"), F.lit(ended).alias("kind")),
            )
        ).alias("e"),
    ).where(F.col("e.ts").isNotNull() | (F.col("e.kind") == started)).select(
        F.col("e.ts").alias("ts"), F.col("e.kind").alias("kind"), "entity_id", "user_id", "book_id", "queue_id"
    )


def circulation_events(loans: DataFrame, queues: DataFrame) -> DataFrame:
    """One start event per loan and hold, and one end event per recorded end."""
    loan_events = _explode(
        distinct_loans(loans), "loan_id", "loan_start", "loan_end", LOAN_STARTED, LOAN_ENDED, F.col("queue_id")
    )
    hold_events = _explode(
        queues, "queue_id", "queue_start", "queue_end", HOLD_PLACED, HOLD_ENDED, F.lit(None).cast("long")
    )
    return loan_events.unionByName(hold_events)


def is_well_formed(ts: Column, kind: Column) -> Column:
    """An event needs a time and one of the four known kinds."""
    return ts.isNotNull() & kind.isNotNull() & kind.isin(*EVENT_KINDS)


def quarantined_events(log: DataFrame) -> DataFrame:
    """Delivered rows that cannot be used (no time, or unknown kind)."""
    return log.where(~F.coalesce(is_well_formed(F.col("ts"), F.col("kind")), F.lit(False)))


def clean_events(log: DataFrame) -> DataFrame:
    """Each well-formed event once, with the earliest arrival time of its copies.

    Repeated deliveries agree on every column but ``ingest_ts``; a per-event
    minimum over a struct led by ``ingest_ts`` picks the earliest copy with
    map-side combining.
    """
    ok = log.where(is_well_formed(F.col("ts"), F.col("kind")))
    first = ok.groupBy("kind", "entity_id").agg(
        F.min(F.struct("ingest_ts", "ts", "user_id", "book_id", "queue_id")).alias("e")
    )
    return first.select(
        F.col("e.ts").alias("ts"),
        "kind",
        "entity_id",
        F.col("e.user_id").alias("user_id"),
        F.col("e.book_id").alias("book_id"),
        F.col("e.queue_id").alias("queue_id"),
        F.col("e.ingest_ts").alias("ingest_ts"),
    )


def fold_loans(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Loans from clean events: a start opens a loan, an end closes it."""
    ev = events.where(F.col("kind").isin(LOAN_STARTED, LOAN_ENDED))
    started = F.col("kind") == LOAN_STARTED
    g = ev.groupBy("entity_id").agg(
        F.max(F.when(started, F.struct("ts", "book_id", "user_id", "queue_id"))).alias("s"),
        F.max(F.when(~started, F.col("ts"))).alias("loan_end"),
    )
    return g.where(F.col("s").isNotNull()).select(
        F.col("entity_id").alias("loan_id"),
        F.col("s.book_id").alias("book_id"),
        F.col("s.user_id").alias("user_id"),
        F.col("s.queue_id").alias("queue_id"),
        F.col("s.ts").alias("loan_start"),
        loan_due(F.col("s.ts"), policy).alias("loan_due"),
        "loan_end",
    )


def fold_holds(events: DataFrame) -> DataFrame:
    """Holds from clean events: placed opens a hold, ended closes it."""
    ev = events.where(F.col("kind").isin(HOLD_PLACED, HOLD_ENDED))
    placed = F.col("kind") == HOLD_PLACED
    g = ev.groupBy("entity_id").agg(
        F.max(F.when(placed, F.struct("ts", "user_id", "book_id"))).alias("s"),
        F.max(F.when(~placed, F.col("ts"))).alias("queue_end"),
    )
    return g.where(F.col("s").isNotNull()).select(
        F.col("entity_id").alias("queue_id"),
        F.col("s.ts").alias("queue_start"),
        "queue_end",
        F.col("s.user_id").alias("user_id"),
        F.col("s.book_id").alias("book_id"),
    )


def fold_events(log: DataFrame, policy: Policy = DEFAULT_POLICY) -> tuple[DataFrame, DataFrame]:
    """Rebuild ``(loans, queues)`` from a raw circulation log."""
    events = clean_events(log)
    return fold_loans(events, policy), fold_holds(events)


def reconcile_loans(loans: DataFrame, log: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Differences between stored loans and those that the event log implies: ``(loan_id, difference)``.

    A difference is ``only_stored``, ``only_in_log`` or the name of a column
    whose values differ.  Of repeated deliveries, one with a value counts.
    """
    columns = ["book_id", "user_id", "queue_id", "loan_start", "loan_due", "loan_end"]
    started = F.col("kind") == LOAN_STARTED
    of_start = {"ts": "loan_start", "book_id": "book_id", "user_id": "user_id", "queue_id": "queue_id"}
    implied = (
        log.where(F.col("kind").isin(LOAN_STARTED, LOAN_ENDED))
        .groupBy(F.col("entity_id").alias("loan_id"))
        .agg(*[F.max(F.when(started, F.col(c))).alias(name) for c, name in of_start.items()],
             F.max(F.when(~started, F.col("ts"))).alias("loan_end"))
        .where(F.col("loan_start").isNotNull())
        .withColumn("loan_due", loan_due("loan_start", policy))
    )
    side = lambda df, name: df.select("loan_id", F.struct(*columns).alias(name))
    both = side(distinct_loans(loans), "stored").join(side(implied, "logged"), "loan_id", "full")
    differing = F.filter(
        F.array(*[F.when(~F.col(f"stored.{c}").eqNullSafe(F.col(f"logged.{c}")), c) for c in columns]), lambda c: c.isNotNull()
    )
    found = (
        F.when(F.col("logged").isNull(), F.array(F.lit("only_stored")))
        .when(F.col("stored").isNull(), F.array(F.lit("only_in_log")))
        .otherwise(differing)
    )
    return both.select("loan_id", F.explode(found).alias("difference"))
