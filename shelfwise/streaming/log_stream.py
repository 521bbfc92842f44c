"""Streaming jobs over the circulation event log.

The log is read as a file stream with a declared schema.  Delivery is
at-least-once and out of order: an event ``(kind, entity_id)`` may arrive
several times and days late.  Every job therefore de-duplicates on the
event key with keyed streaming state (no watermark, since no lateness limit
is acceptable; the state is one small row per event and belongs in the
RocksDB state store on a cluster) and only then aggregates.  Aggregates are
sums and counts, which commute, so late events simply update their own
key.  Results are kept in changelog tables (see ``changelog``) and each
query's checkpoint lets a stopped job resume without loss or repeats.

All jobs run with ``availableNow``: they process everything that has
arrived and stop, which suits scheduled runs; the same queries run
continuously with a processing-time trigger.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.config import (
    DEFAULT_POLICY,
    HOLD_ENDED,
    HOLD_PLACED,
    LOAN_ENDED,
    LOAN_STARTED,
    Policy,
)
from shelfwise.functions.time import day_of, loan_due, month_label, ts_literal
from shelfwise.operators.events import is_well_formed
from shelfwise.operators.state import can_borrow, can_request
from shelfwise.schema import LENDING_LOG, LOANS, QUEUES
from shelfwise.sources.tables import read_if_stored
from shelfwise.streaming.changelog import merge_batches, read_latest, write_batch


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its outputs and its checkpoints."""

    out: str
    checkpoints: str

    def table(self, name: str) -> str:
        return f"{self.out.rstrip('/')}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.checkpoints.rstrip('/')}/{name}"


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The event log at ``path`` (a Parquet file or folder) as a stream.

    The path is turned into a one-match glob with its parent as base path,
    so a single file and a folder of part files are read the same way and
    new files dropped into a folder are picked up.
    """
    parent, leaf = posixpath.split(path.rstrip("/"))
    pattern = f"{parent}/{leaf[:-1]}[{leaf[-1]}]" if leaf else path
    reader = spark.readStream.schema(LENDING_LOG).option("basePath", parent)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


def distinct_events(stream: DataFrame) -> DataFrame:
    """Well-formed events, each ``(kind, entity_id)`` once, across all batches."""
    return stream.where(is_well_formed(F.col("ts"), F.col("kind"))).dropDuplicates(["kind", "entity_id"])


def _run(query_writer, name: str, paths: StreamPaths) -> None:
    q = query_writer.option("checkpointLocation", paths.checkpoint(name)).trigger(availableNow=True).start()
    q.awaitTermination()


def _keyed(agg: DataFrame, name: str, paths: StreamPaths) -> None:
    table = paths.table(name)
    _run(
        agg.writeStream.outputMode("update").foreachBatch(lambda df, i: write_batch(df, i, table)),
        name,
        paths,
    )


# clean_lending_log ---------------------------------------------------------

# The clean event table has the delivered columns, one row per event.
CLEAN_EVENTS = LENDING_LOG


def run_clean_lending_log(spark: SparkSession, source: str, paths: StreamPaths) -> None:
    """Quarantine malformed deliveries and keep each event once, earliest arrival.

    Two queries share the source: malformed rows go to an append-only
    ``quarantine`` table through the exactly-once file sink; well-formed
    rows are reduced per event to the copy with the earliest ``ingest_ts``.
    """
    stream = read_log_stream(spark, source)
    bad = stream.where(~F.coalesce(is_well_formed(F.col("ts"), F.col("kind")), F.lit(False)))
    _run(bad.writeStream.format("parquet").option("path", paths.table("quarantine")), "quarantine", paths)
    good = stream.where(is_well_formed(F.col("ts"), F.col("kind")))
    first = good.groupBy("kind", "entity_id").agg(
        F.min(F.struct("ingest_ts", "ts", "user_id", "book_id", "queue_id")).alias("e")
    ).select(
        F.col("e.ts").alias("ts"), "kind", "entity_id", F.col("e.user_id").alias("user_id"),
        F.col("e.book_id").alias("book_id"), F.col("e.queue_id").alias("queue_id"),
        F.col("e.ingest_ts").alias("ingest_ts"),
    )
    _keyed(first, "events", paths)


def read_clean_events(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The clean event table: every well-formed event once."""
    return read_latest(spark, paths.table("events"), ["kind", "entity_id"], CLEAN_EVENTS)


def read_quarantine(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.schema(LENDING_LOG).parquet(paths.table("quarantine"))


# stream_book_availability -------------------------------------------------

def _loan_delta() -> F.Column:
    return F.when(F.col("kind") == LOAN_STARTED, 1).when(F.col("kind") == LOAN_ENDED, -1).otherwise(0)


def _hold_delta() -> F.Column:
    return F.when(F.col("kind") == HOLD_PLACED, 1).when(F.col("kind") == HOLD_ENDED, -1).otherwise(0)


BOOK_ON_LOAN = StructType().add("book_id", "long").add("on_loan", "long")


def run_book_availability(spark: SparkSession, source: str, paths: StreamPaths) -> None:
    """Keep copies out per book current: +1 per loan start, -1 per return."""
    ev = distinct_events(read_log_stream(spark, source)).where(F.col("kind").isin(LOAN_STARTED, LOAN_ENDED))
    agg = ev.groupBy("book_id").agg(F.sum(_loan_delta()).cast("long").alias("on_loan"))
    _keyed(agg, "book_on_loan", paths)


def read_book_availability(spark: SparkSession, paths: StreamPaths, books: DataFrame) -> DataFrame:
    """Copies out from the stream state, copies owned from the catalogue."""
    state = read_latest(spark, paths.table("book_on_loan"), ["book_id"], BOOK_ON_LOAN)
    return state.join(books.select("book_id", "total_quantity"), "book_id", "left").select(
        "book_id", "total_quantity", "on_loan", (F.col("total_quantity") - F.col("on_loan")).alias("available")
    )


# stream_user_standing -----------------------------------------------------

USER_COUNTS = StructType().add("user_id", "long").add("n_loans", "long").add("n_holds", "long")


def run_user_standing(spark: SparkSession, source: str, paths: StreamPaths) -> None:
    """Keep each borrower's open loans and holds current."""
    ev = distinct_events(read_log_stream(spark, source))
    agg = ev.groupBy("user_id").agg(
        F.sum(_loan_delta()).cast("long").alias("n_loans"), F.sum(_hold_delta()).cast("long").alias("n_holds")
    )
    _keyed(agg, "user_counts", paths)


def read_user_standing(spark: SparkSession, paths: StreamPaths, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    s = read_latest(spark, paths.table("user_counts"), ["user_id"], USER_COUNTS)
    return s.withColumns({
        "can_borrow": can_borrow(F.col("n_loans"), policy),
        "can_request": can_request(F.col("n_loans"), F.col("n_holds"), policy),
    })


# stream_monthly_book_loans ------------------------------------------------

MONTHLY_LOANS = StructType().add("month", "string").add("book_id", "long").add("loan_count", "long")


def run_monthly_book_loans(spark: SparkSession, source: str, paths: StreamPaths) -> None:
    """Count loans started per calendar month and book; late events update their month."""
    ev = distinct_events(read_log_stream(spark, source)).where(F.col("kind") == LOAN_STARTED)
    agg = ev.groupBy(month_label("ts").alias("month"), "book_id").agg(F.count(F.lit(1)).alias("loan_count"))
    _keyed(agg, "monthly_book_loans", paths)


def read_monthly_book_loans(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_latest(spark, paths.table("monthly_book_loans"), ["month", "book_id"], MONTHLY_LOANS)


# stream_daily_circulation -------------------------------------------------

DAILY_EVENTS = StructType().add("day", "date").add("kind", "string").add("n_events", "long")


def run_daily_circulation(spark: SparkSession, source: str, paths: StreamPaths) -> None:
    """Count events per calendar day and kind; late events update their own day."""
    ev = distinct_events(read_log_stream(spark, source))
    agg = ev.groupBy(day_of("ts").alias("day"), "kind").agg(F.count(F.lit(1)).alias("n_events"))
    _keyed(agg, "daily_circulation", paths)


def read_daily_circulation(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_latest(spark, paths.table("daily_circulation"), ["day", "kind"], DAILY_EVENTS)


# upsert_loans_from_log ----------------------------------------------------

def _upsert(df: DataFrame, batch_id: int, paths: StreamPaths, policy: Policy) -> None:
    started = df.where(F.col("s").isNotNull())
    loans = started.where(F.col("family") == "loan").select(
        F.col("entity_id").alias("loan_id"),
        F.col("s.book_id").alias("book_id"),
        F.col("s.user_id").alias("user_id"),
        F.col("s.queue_id").alias("queue_id"),
        F.col("s.ts").alias("loan_start"),
        loan_due(F.col("s.ts"), policy).alias("loan_due"),
        F.col("e.ts").alias("loan_end"),
    )
    holds = started.where(F.col("family") == "hold").select(
        F.col("entity_id").alias("queue_id"),
        F.col("s.ts").alias("queue_start"),
        F.col("e.ts").alias("queue_end"),
        F.col("s.user_id").alias("user_id"),
        F.col("s.book_id").alias("book_id"),
    )
    write_batch(loans, batch_id, paths.table("loans"))
    write_batch(holds, batch_id, paths.table("queues"))


def run_upsert_from_log(spark: SparkSession, source: str, paths: StreamPaths, policy: Policy = DEFAULT_POLICY) -> None:
    """Maintain the loans and queues tables from start and end events.

    State per loan or hold keeps the earliest delivered copy of its start
    event and of its end event, so repeated deliveries need no separate
    de-duplication.  An end that arrives before its start waits in state
    and is applied when the start arrives; only records with a start are
    written.  At the end of a run all batches are merged into the stored tables.
    """
    stream = read_log_stream(spark, source)
    ev = stream.where(is_well_formed(F.col("ts"), F.col("kind")))
    is_start = F.col("kind").isin(LOAN_STARTED, HOLD_PLACED)
    family = F.when(F.col("kind").isin(LOAN_STARTED, LOAN_ENDED), "loan").otherwise("hold")
    agg = ev.groupBy(family.alias("family"), "entity_id").agg(
        F.min(F.when(is_start, F.struct("ingest_ts", "ts", "book_id", "user_id", "queue_id"))).alias("s"),
        F.min(F.when(~is_start, F.struct("ingest_ts", "ts"))).alias("e"),
    )
    _run(
        agg.writeStream.outputMode("update").foreachBatch(lambda df, i: _upsert(df, i, paths, policy)),
        "upsert",
        paths,
    )
    merge_batches(spark, paths.table("loans"), ["loan_id"], LOANS)
    merge_batches(spark, paths.table("queues"), ["queue_id"], QUEUES)


def read_upserted_loans(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_latest(spark, paths.table("loans"), ["loan_id"], LOANS)


def read_upserted_holds(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_latest(spark, paths.table("queues"), ["queue_id"], QUEUES)


# stream_overdue_alerts ----------------------------------------------------

OVERDUE_ALERTS = (
    StructType()
    .add("loan_id", "long")
    .add("user_id", "long")
    .add("book_id", "long")
    .add("loan_start", "timestamp_ntz")
    .add("loan_due", "timestamp_ntz")
)


_WATCHED_LOANS = StructType([*OVERDUE_ALERTS.fields]).add("loan_end", "timestamp_ntz")


def _write_by_due_day(loans: DataFrame, batch_id: int, path: str) -> None:
    """Store one batch's rows under the day they are due; a replayed batch replaces its own rows."""
    dated = loans.withColumns({"due_day": day_of("loan_due"), "batch_id": F.lit(batch_id)}).hint("rebalance", "due_day")
    writer = dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("due_day", "batch_id").parquet(path)


def _read_due_days(spark: SparkSession, path: str, days: list[date], schema: StructType, before_batch: int) -> DataFrame:
    """Current rows of the loans due on ``days``, as they were before a batch; other days are not looked at."""
    listed = ",".join(day.isoformat() for day in days)
    return read_latest(spark, path, ["loan_id"], schema, before_batch, f"due_day={{{listed}}}")


def _alert(df: DataFrame, batch_id: int, paths: StreamPaths, policy: Policy, lateness: str) -> None:
    spark = df.sparkSession
    watched, alerts, clocks = (paths.table(name) for name in ("loans_by_due_day", "overdue_alerts", "alert_clock"))
    columns = OVERDUE_ALERTS.fieldNames()
    # Several results come from one batch: its rows are stored first.
    write_batch(df, batch_id, paths.table("changed_loans"))
    df = spark.read.schema(df.schema).parquet(f"{paths.table('changed_loans')}/batch_id={batch_id}")
    changed = df.where("s is not null").select(
        F.col("entity_id").alias("loan_id"), "s.user_id", "s.book_id", F.col("s.ts").alias("loan_start"),
        loan_due(F.col("s.ts"), policy).alias("loan_due"), F.col("e.ts").alias("loan_end"),
    )

    stored = read_if_stored(spark, f"{clocks}/batch_id={batch_id - 1}", "clock timestamp_ntz").first()
    before = stored["clock"] if stored else None
    latest = df.agg(F.max("last_event") - F.expr(f"INTERVAL {lateness}")).first()[0]
    clock = max((c for c in (before, latest) if c is not None), default=None)
    write_batch(spark.createDataFrame([(clock,)], "clock timestamp_ntz"), batch_id, clocks)

    if clock is None:
        _write_by_due_day(changed, batch_id, watched)
        return
    # Only what is not due yet is looked at again; the rest of the batch is settled now.
    _write_by_due_day(changed.where(F.col("loan_due") >= ts_literal(clock)), batch_id, watched)
    overdue = changed.where("loan_end is null").where(F.col("loan_due") < ts_literal(clock)).select(columns)
    if before is not None:
        days = [r[0] for r in overdue.select(day_of("loan_due")).distinct().collect()]
        if days:
            overdue = overdue.join(_read_due_days(spark, alerts, days, OVERDUE_ALERTS, batch_id), "loan_id", "left_anti").select(columns)
        days = [before.date() + timedelta(n) for n in range((clock.date() - before.date()).days + 1)]
        due = _read_due_days(spark, watched, days, _WATCHED_LOANS, batch_id).where("loan_end is null")
        due = due.where((F.col("loan_due") >= ts_literal(before)) & (F.col("loan_due") < ts_literal(clock)))
        overdue = overdue.unionByName(due.join(changed, "loan_id", "left_anti").select(columns))
    _write_by_due_day(overdue, batch_id, alerts)


def run_overdue_alerts(
    spark: SparkSession, source: str, paths: StreamPaths, lateness: str = "1 day", policy: Policy = DEFAULT_POLICY
) -> None:
    """Emit each loan once when event time passes its due instant with no return seen.

    State per loan keeps its start and its end, however late either arrives.
    The clock is the latest event time of any loan less ``lateness``, which
    leaves returns some time to arrive.  After each batch the open loans that
    the clock has passed are alerted, unless an earlier batch did so.  Loans are
    stored by the day they are due, so a batch reads the days that its clock has
    passed and not the history.  All deliveries of an event tell the same.
    """
    ev = read_log_stream(spark, source).where(
        is_well_formed(F.col("ts"), F.col("kind")) & F.col("kind").isin(LOAN_STARTED, LOAN_ENDED)
    )
    is_start = F.col("kind") == LOAN_STARTED
    agg = ev.groupBy("entity_id").agg(
        F.min(F.when(is_start, F.struct("ingest_ts", "ts", "book_id", "user_id"))).alias("s"),
        F.min(F.when(~is_start, F.struct("ingest_ts", "ts"))).alias("e"),
        F.max("ts").alias("last_event"),
    )
    writer = agg.writeStream.outputMode("update")
    _run(writer.foreachBatch(lambda df, i: _alert(df, i, paths, policy, lateness)), "overdue_alerts", paths)


def read_overdue_alerts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_latest(spark, paths.table("overdue_alerts"), ["loan_id"], OVERDUE_ALERTS)
