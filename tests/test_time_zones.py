"""Results do not depend on the session time zone (timestamps carry no zone)."""

from __future__ import annotations

import pytest

from shelfwise.operators import reports_sql, state_sql
from shelfwise.plans import reports, state
from tests.compare import assert_same

CASES = [
    (reports.daily_open_loans, reports_sql.DAILY_OPEN_LOANS_SQL),
    (reports.monthly_top_book, reports_sql.MONTHLY_TOP_BOOK_SQL),
    (reports.overdue_loans, reports_sql.OVERDUE_LOANS_SQL),
    (state.with_loan_due, state_sql.WITH_LOAN_DUE_SQL),
]


@pytest.mark.parametrize("zone", ["America/New_York", "Pacific/Chatham"])
def test_same_answers_in_any_session_zone(spark, root, duck, zone):
    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    spark.conf.set(key, zone)
    try:
        for job, sql in CASES:
            assert_same(job(spark, root), duck, sql)
    finally:
        spark.conf.set(key, before)
