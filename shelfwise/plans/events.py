"""Jobs over circulation events: batch conversions and streaming jobs.

Streaming jobs read ``<root>/lending_log.parquet`` as a stream, run until
everything that has arrived is processed, and return the resulting table.
Outputs and checkpoints go under ``out`` or, by default, a fresh run
folder under the session's shared checkpoint folder; pass the same ``out``
again to resume a stopped job from its checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import events
from shelfwise.session import run_folder
from shelfwise.sources.sinks import write_table
from shelfwise.sources.tables import load_table, table_path
from shelfwise.streaming import log_stream as ls


def _paths(spark: SparkSession, out: str | None, job: str) -> ls.StreamPaths:
    base = out if out is not None else run_folder(spark, job)
    return ls.StreamPaths(out=f"{base}/tables", checkpoints=f"{base}/checkpoints")


def circulation_events(spark: SparkSession, root: str) -> DataFrame:
    return events.circulation_events(load_table(spark, root, "loans"), load_table(spark, root, "queues"))


def fold_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Loans rebuilt from the event log; the holds rebuilt with them are stored under ``out`` as ``queues``."""
    loans, holds = events.fold_events(load_table(spark, root, "lending_log"))
    write_table(holds, out or run_folder(spark, "fold_events"), "queues", mode="errorifexists")
    return loans


def reconcile_loans_with_log(spark: SparkSession, root: str) -> DataFrame:
    return events.reconcile_loans(load_table(spark, root, "loans"), load_table(spark, root, "lending_log"))


def fold_events_holds(spark: SparkSession, root: str) -> DataFrame:
    _loans, holds = events.fold_events(load_table(spark, root, "lending_log"))
    return holds


def clean_lending_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    paths = _paths(spark, out, "clean_lending_log")
    ls.run_clean_lending_log(spark, table_path(root, "lending_log"), paths)
    return ls.read_clean_events(spark, paths)


def stream_book_availability(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    paths = _paths(spark, out, "stream_book_availability")
    ls.run_book_availability(spark, table_path(root, "lending_log"), paths)
    return ls.read_book_availability(spark, paths, load_table(spark, root, "books"))


def stream_user_standing(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    paths = _paths(spark, out, "stream_user_standing")
    ls.run_user_standing(spark, table_path(root, "lending_log"), paths)
    return ls.read_user_standing(spark, paths)


def stream_monthly_book_loans(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    paths = _paths(spark, out, "stream_monthly_book_loans")
    ls.run_monthly_book_loans(spark, table_path(root, "lending_log"), paths)
    return ls.read_monthly_book_loans(spark, paths)


def stream_daily_circulation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    paths = _paths(spark, out, "stream_daily_circulation")
    ls.run_daily_circulation(spark, table_path(root, "lending_log"), paths)
    return ls.read_daily_circulation(spark, paths)


def upsert_loans_from_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    paths = _paths(spark, out, "upsert_loans_from_log")
    ls.run_upsert_from_log(spark, table_path(root, "lending_log"), paths)
    return ls.read_upserted_loans(spark, paths)


def stream_overdue_alerts(spark: SparkSession, root: str, out: str | None = None, lateness: str = "1 day") -> DataFrame:
    paths = _paths(spark, out, "stream_overdue_alerts")
    ls.run_overdue_alerts(spark, table_path(root, "lending_log"), paths, lateness=lateness)
    return ls.read_overdue_alerts(spark, paths)
