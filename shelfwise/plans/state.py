"""Jobs that rebuild lending state or audit it from recorded history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.config import AS_OF, DEFAULT_POLICY
from shelfwise.operators import graph, history, replay, reports, state, stock
from shelfwise.session import cut_lineage, run_folder
from shelfwise.sources.sinks import write_table
from shelfwise.sources.tables import load_table, table_path


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, root, n) for n in names]


def open_loans(spark: SparkSession, root: str, at: str = AS_OF) -> DataFrame:
    return state.open_loans(*_t(spark, root, "loans"), at=at)


def open_holds(spark: SparkSession, root: str, at: str = AS_OF) -> DataFrame:
    return state.open_holds(*_t(spark, root, "queues"), at=at)


def loans_as_of(spark: SparkSession, root: str, at: str = AS_OF) -> DataFrame:
    return history.loans_as_of(*_t(spark, root, "loans"), at=at)


def holds_as_of(spark: SparkSession, root: str, at: str = AS_OF) -> DataFrame:
    return history.holds_as_of(*_t(spark, root, "queues"), at=at)


def user_standing(spark: SparkSession, root: str, at: str = AS_OF) -> DataFrame:
    return state.user_standing(*_t(spark, root, "users", "loans", "queues"), at=at)


def book_availability(spark: SparkSession, root: str, at: str = AS_OF) -> DataFrame:
    return state.book_availability(*_t(spark, root, "books", "loans"), at=at)


def next_in_line(spark: SparkSession, root: str, at: str = AS_OF) -> DataFrame:
    return state.next_in_line(*_t(spark, root, "queues", "loans"), at=at)


def classify_requests(spark: SparkSession, root: str) -> DataFrame:
    return state.classify_requests(*_t(spark, root, "requests", "loans", "queues", "books"))


def request_outcomes_monthly(spark: SparkSession, root: str) -> DataFrame:
    requests, loans, queues, books = _t(spark, root, "requests", "loans", "queues", "books")
    return reports.request_outcomes_monthly(state.classify_requests(requests, loans, queues, books, keep_time=True))


def stock_ledger(spark: SparkSession, root: str) -> DataFrame:
    return state.stock_ledger(*_t(spark, root, "loans", "books"))


def peak_concurrent_loans(spark: SparkSession, root: str) -> DataFrame:
    return state.peak_concurrent_loans(*_t(spark, root, "loans", "books"))


def audit_limits(spark: SparkSession, root: str) -> DataFrame:
    return state.audit_limits(*_t(spark, root, "loans", "queues", "books", "users"))


def audit_handoffs(spark: SparkSession, root: str) -> DataFrame:
    return state.audit_handoffs(*_t(spark, root, "loans", "queues"))


def audit_hold_order(spark: SparkSession, root: str) -> DataFrame:
    return state.audit_hold_order(*_t(spark, root, "queues"))


def reconcile_closeout(spark: SparkSession, root: str) -> DataFrame:
    return state.reconcile_closeout(*_t(spark, root, "loans", "queues"))


def hold_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return state.hold_outcomes(*_t(spark, root, "queues", "loans"))


def with_loan_due(spark: SparkSession, root: str) -> DataFrame:
    return history.with_loan_due(*_t(spark, root, "loans")).select("loan_id", "loan_start", "loan_due")


def with_durations(spark: SparkSession, root: str) -> DataFrame:
    loans = history.distinct_loans(*_t(spark, root, "loans"))
    return history.with_durations(loans).select("loan_id", "book_id", "user_id", "duration_us")


def handoff_chains(spark: SparkSession, root: str) -> DataFrame:
    return graph.handoff_chains(*_t(spark, root, "loans"))


def co_borrow_components(spark: SparkSession, root: str) -> DataFrame:
    return graph.co_borrow_components(*_t(spark, root, "loans"))


def branch_rebalance_candidates(spark: SparkSession, root: str, at: str = AS_OF) -> DataFrame:
    return state.branch_rebalance_candidates(*_t(spark, root, "books", "loans", "queues"), at=at)


def request_wait_to_loan(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Waits of queued requests; ``request_waits`` under ``out`` holds them per month of request."""
    waits = cut_lineage(state.request_waits(*_t(spark, root, "requests", "queues", "loans")))
    monthly = waits.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_queued"), F.count("loan_id").alias("n_served"), F.avg("wait_us").alias("mean_wait_us")
    )
    monthly.write.parquet(table_path(out or run_folder(spark, "request_wait_to_loan"), "request_waits"))
    return waits


def assign_copies(spark: SparkSession, root: str) -> DataFrame:
    return stock.assign_copies(*_t(spark, root, "loans"))


def stock_out_periods(spark: SparkSession, root: str) -> DataFrame:
    return stock.stock_out_periods(*_t(spark, root, "loans", "books", "requests"))


def hold_ready_dates(spark: SparkSession, root: str, at: str = AS_OF) -> DataFrame:
    return stock.hold_ready_dates(*_t(spark, root, "queues", "loans", "books"), at=at)


def simulate_lending(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replay all requests from full shelves; ``queues``, ``loans`` and ``closeout`` under ``out`` hold what follows from them.

    How long a borrower would keep a book is not recorded: a length of 24 hours up to
    the loan period, made from the request's id, stands in for it.  ``closeout`` lists
    the copies not returned and the holds still waiting at the end.
    """
    target = out or run_folder(spark, "simulate_lending")
    requests, books = _t(spark, root, "requests", "books")
    keep_hours = F.least(F.lit(DEFAULT_POLICY.loan_hours), 24 + F.pmod("request_id", F.lit(457)))
    replayed = replay.replay_requests(requests, books, keep_hours)
    write_table(replay.replayed_holds(replayed), target, "queues", mode="errorifexists")
    write_table(replay.replayed_loans(replayed), target, "loans", mode="errorifexists")
    queues, loans = _t(spark, target, "queues", "loans")
    oversold = state.peak_concurrent_loans(loans, books).where("oversold").count()
    if oversold:
        raise RuntimeError(f"{oversold} books were lent beyond their copies")
    write_table(state.reconcile_closeout(loans, queues), target, "closeout", mode="errorifexists")
    return replayed.select("request_id", "status", "loan_start", "loan_end")
