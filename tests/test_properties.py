"""Properties that must hold on any history, checked on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.operators import history, reports, state
from shelfwise.sources.tables import load_table
from tests.compare import rows_of


@pytest.fixture(scope="module")
def tables(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return {n: load_table(spark, root, n) for n in ("loans", "queues", "books")}


def test_as_of_cuts_compose(tables):
    t1, t2 = "2015-06-01 00:00:00", "2015-09-15 12:00:00"
    loans, queues = tables["loans"], tables["queues"]
    assert rows_of(history.loans_as_of(history.loans_as_of(loans, t2), t1)) == rows_of(history.loans_as_of(loans, t1))
    assert rows_of(history.holds_as_of(history.holds_as_of(queues, t2), t1)) == rows_of(history.holds_as_of(queues, t1))


def test_last_ledger_row_equals_availability(tables):
    ledger = state.stock_ledger(tables["loans"], tables["books"])
    last = ledger.withColumn(
        "rk", F.row_number().over(Window.partitionBy("book_id").orderBy(F.desc("ts")))
    ).where("rk = 1").select("book_id", "ts", "on_loan")
    # Availability just after each book's last change: nothing is open after its final instant
    # except loans still out at the end of the history.
    final = state.book_availability(tables["books"], tables["loans"], "2100-01-01 00:00:00")
    got = rows_of(last.join(final.select("book_id", F.col("on_loan").alias("final")), "book_id")
                  .select("book_id", F.col("on_loan") == F.col("final")))
    assert all(row[1] for row in got.elements())


def test_daily_open_loans_matches_point_queries(tables):
    daily = {r.day.isoformat(): r.open_loans for r in reports.daily_open_loans(tables["loans"]).collect()}
    for day, midnight in (("2015-03-14", "2015-03-15 00:00:00"), ("2015-10-31", "2015-11-01 00:00:00")):
        assert daily[day] == state.open_loans(tables["loans"], midnight).count()


def test_results_do_not_depend_on_partitioning(tables):
    loans = tables["loans"]
    a = rows_of(state.stock_ledger(loans, tables["books"]))
    b = rows_of(state.stock_ledger(loans.repartition(11, "loan_start"), tables["books"].repartition(3)))
    assert a == b
