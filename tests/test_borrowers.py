"""Merged accounts and dates for waiting borrowers."""

from __future__ import annotations

import datetime as dt

from shelfwise.operators import accounts, quality_sql, state_sql
from shelfwise.operators.stock import hold_ready_dates
from shelfwise.plans import loading, state
from shelfwise.sources.tables import load_table
from tests.compare import assert_columns, assert_same, rows_of


def test_hold_ready_dates(spark, root, duck):
    found = state.hold_ready_dates(spark, root)
    assert_columns(found, "queue_id bigint, user_id bigint, book_id bigint, place bigint, ready_by timestamp_ntz")
    assert_same(found, duck, state_sql.HOLD_READY_DATES_SQL)


def test_holds_without_copies_and_over_several_rounds(spark):
    now, day = dt.datetime(2015, 11, 25), dt.timedelta(days=1)
    holds = spark.createDataFrame(
        [(i, now - day, None, i, 1 if i < 6 else 2) for i in range(1, 8)],
        "queue_id long, queue_start timestamp_ntz, queue_end timestamp_ntz, user_id long, book_id long")
    loans = spark.createDataFrame(
        [(1, 1, now - 9 * day, now + 5 * day, None)] * 2 + [(2, 1, now - 20 * day, now - 6 * day, None)],
        "loan_id long, book_id long, loan_start timestamp_ntz, loan_due timestamp_ntz, loan_end timestamp_ntz")
    books = spark.createDataFrame([(1, 1), (2, 0)], "book_id long, total_quantity int")
    found = {r.queue_id: r.ready_by for r in hold_ready_dates(holds, loans, books).collect()}
    assert found == {1: now, 2: now + 5 * day, 3: now + 14 * day, 4: now + 19 * day, 5: now + 28 * day, 6: None, 7: None}


def test_merge_borrower_accounts(spark, root, duck, tmp_path):
    out = str(tmp_path / "out")
    found = loading.merge_borrower_accounts(spark, root, out)
    assert_columns(found, "user_id bigint, kept_user_id bigint, n_loans bigint, n_holds bigint")
    assert_same(found, duck, quality_sql.MERGE_BORROWER_ACCOUNTS_SQL)
    assert loading.merge_borrower_accounts(spark, out, str(tmp_path / "again")).count() == 0
    for name in ("loans", "queues"):
        before, after = load_table(spark, root, name), load_table(spark, out, name)
        assert rows_of(after.drop("user_id")) == rows_of(before.drop("user_id"))


def test_emails_that_differ_in_case_and_blanks(spark):
    users = spark.createDataFrame(
        [(4, "A@x.org"), (2, " a@X.org\t"), (9, "a@x.org"), (5, ""), (6, " "), (7, None), (8, None), (1, "b@x.org")], "user_id long, email string")
    merged = accounts.accounts_to_merge(users)
    assert sorted(map(tuple, merged.collect())) == [(4, 2), (9, 2)]
    loans = spark.createDataFrame([(1, 9), (1, 9), (2, None), (3, 77), (4, 2)], "loan_id long, user_id long")
    assert sorted(map(tuple, accounts.move_to_kept(loans, merged).collect()), key=str) == [(1, 2), (1, 2), (2, None), (3, 77), (4, 2)]
