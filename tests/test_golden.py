"""A small, fully valid lending history with answers worked out by hand.

Two branches, three categories, four books and four borrowers; the as-of
instant is 2015-02-10 00:00.  The history exercises a return exactly at the
due instant, a two-hour loan spanning midnight, instant handoffs from holds,
a loan crossing a month, an open loan, a same-day return, and requests that
are refused although a copy is free.
"""

from __future__ import annotations

import pytest

from shelfwise.operators import events, reports, state
from tests.golden import AT, golden_tables


@pytest.fixture(scope="module")
def t(spark):
    return golden_tables(spark)


def one(df):
    return tuple(df.collect()[0])


def test_counts(t):
    assert one(reports.count_loans(t["loans"])) == (6,)
    assert one(reports.count_holds(t["queues"])) == (4,)
    assert one(reports.count_users(t["users"])) == (4,)
    assert one(reports.count_books(t["books"])) == (4,)
    assert one(reports.count_categories(t["categories"])) == (3,)
    assert one(reports.count_lending_days(t["loans"])) == (6,)
    assert one(reports.count_authors(t["books"])) == (3,)


def test_popularity(t):
    assert [tuple(r) for r in reports.top_categories(t["loans"], t["books"], t["categories"]).collect()] == [
        ("Fiction", 4), ("Science", 2)]
    assert [tuple(r) for r in reports.top_authors(t["loans"], t["books"]).collect()] == [("Ito", 4), ("Okafor", 2)]
    assert sorted(tuple(r) for r in reports.largest_categories(t["books"], t["categories"]).collect()) == [
        ("Fiction", 2), ("Science", 1), ("Travel", 1)]


def test_durations(t):
    assert one(reports.loan_duration_stats(t["loans"])) == (5.6, 0, 14)
    longest = sorted(tuple(r) for r in reports.longest_borrowed_books(t["loans"], t["books"]).collect())
    assert longest == [("Amber Road", "Ito", 777600000000), ("Blue Atlas", "Okafor", 25200000000)]
    assert one(reports.hold_wait_stats(t["queues"])) == (1207800000000, 1126800000000, 1288800000000)


def test_monthly_winners(t):
    assert sorted(tuple(r) for r in reports.monthly_top_book(t["loans"], t["books"]).collect()) == [
        ("2015-01", "Amber Road", 3), ("2015-02", "Cold Harbour", 1)]
    got = reports.monthly_top_category(t["loans"], t["books"], t["categories"]).collect()
    assert sorted(tuple(r) for r in got) == [("2015-01", "Fiction", 3), ("2015-02", "Science", 1)]


def test_point_in_time_state(t):
    assert [r.loan_id for r in state.open_loans(t["loans"], AT).collect()] == [5]
    assert sorted(r.queue_id for r in state.open_holds(t["queues"], AT).collect()) == [3, 4]
    standing = {r.user_id: (r.can_borrow, r.can_request) for r in
                state.user_standing(t["users"], t["loans"], t["queues"], AT).collect()}
    assert standing == {1: (True, True), 2: (True, False), 3: (True, True), 4: (True, True)}
    avail = {r.book_id: r.available for r in state.book_availability(t["books"], t["loans"], AT).collect()}
    assert avail == {1: 1, 2: 2, 3: 0, 4: 0}
    nxt = sorted((r.book_id, r.queue_id) for r in state.next_in_line(t["queues"], t["loans"], AT).collect())
    assert nxt == [(3, 3), (4, 4)]


def test_request_outcomes(t):
    got = dict(tuple(r) for r in
               state.classify_requests(t["requests"], t["loans"], t["queues"], t["books"]).collect())
    assert got == {1: "loaned", 2: "queued", 3: "queued", 4: "loaned", 5: "cancelled", 6: "loaned",
                   7: "loaned", 8: "queued", 9: "queued", 10: "cancelled"}


def test_events_and_ledger(t):
    assert events.circulation_events(t["loans"], t["queues"]).count() == 17
    ledger = state.stock_ledger(t["loans"], t["books"]).orderBy("book_id", "ts").collect()
    per_book: dict[int, list[int]] = {}
    for r in ledger:
        per_book.setdefault(r.book_id, []).append(r.on_loan)
    assert per_book == {1: [1, 1, 1, 0], 2: [1, 0, 1, 0], 3: [1]}


def test_valid_history_passes_audits(t):
    assert state.audit_limits(t["loans"], t["queues"], t["books"], t["users"]).count() == 0
    assert state.audit_handoffs(t["loans"], t["queues"]).count() == 0
    assert state.audit_hold_order(t["queues"]).count() == 0
    closeout = sorted(tuple(r) for r in state.reconcile_closeout(t["loans"], t["queues"]).collect())
    assert closeout == [("book_short", 3), ("open_hold", 3), ("open_hold", 4), ("open_loan", 5)]


def test_build_library_database_can_be_repeated(spark, t, tmp_path):
    from shelfwise.plans import loading
    from shelfwise.sources.sinks import read_stored, write_table
    from tests.compare import rows_of

    src = str(tmp_path / "src")
    for name in ("libraries", "categories", "books", "users", "queues", "loans"):
        write_table(t[name], src, name, mode="overwrite")
    target = str(tmp_path / "db")
    result = {r.table_name: r for r in loading.build_library_database(spark, src, out=target, database="repeated").collect()}
    assert all(r.written and r.violation_count == 0 for r in result.values())
    assert result["loans"].row_count == 6 and result["queues"].row_count == 4
    for name in ("libraries", "categories", "books", "users", "queues", "loans"):
        assert rows_of(read_stored(spark, "repeated", name)) == rows_of(t[name])

    # The same load again stores the same tables once more.
    first = set(spark.table("repeated.loans").inputFiles())
    assert all(r.written for r in loading.build_library_database(spark, src, out=target, database="repeated").collect())
    assert first.isdisjoint(spark.table("repeated.loans").inputFiles())
    assert rows_of(read_stored(spark, "repeated", "loans")) == rows_of(t["loans"])

    # A second source with a loan pointing at a missing book must not touch the stored tables.
    bad = str(tmp_path / "bad")
    for name in ("libraries", "categories", "books", "users", "queues"):
        write_table(t[name], bad, name, mode="overwrite")
    orphan = t["loans"].limit(1).selectExpr(
        "99 as loan_id", "77 as book_id", "user_id", "queue_id", "loan_start", "loan_due", "loan_end")
    write_table(t["loans"].unionByName(orphan), bad, "loans", mode="overwrite")
    refused = {r.table_name: r for r in loading.build_library_database(spark, bad, out=target, database="repeated").collect()}
    assert not any(r.written for r in refused.values())
    assert refused["loans"].violation_count == 1
    assert rows_of(read_stored(spark, "repeated", "loans")) == rows_of(t["loans"])


def test_component_ids_beyond_double_precision(spark):
    from shelfwise.operators.graph import co_borrow_components

    big, last = 2**53 + 1, 2**63 - 1
    loans = spark.createDataFrame([(big, 1), (last, 1), (5, last)], "book_id long, user_id long")
    found = {tuple(r) for r in co_borrow_components(loans).collect()}
    assert found == {(big, big, 2), (last, big, 2), (5, 5, 1)}


def test_rebalancing_needs_another_branch(spark):
    from shelfwise.operators.state import branch_rebalance_candidates

    books = spark.createDataFrame(
        [(1, "Here", None, 1, 1, 2), (2, "Both", None, 1, 1, 2), (3, "Both", None, 1, 2, 1)],
        "book_id long, title string, author string, category_id long, library_id long, total_quantity int")
    loans = spark.createDataFrame([], "loan_id long, book_id long, user_id long, queue_id long, "
                                      "loan_start timestamp_ntz, loan_due timestamp_ntz, loan_end timestamp_ntz")
    queues = spark.createDataFrame([(1, 7, 1), (2, 7, 3)], "queue_id long, user_id long, book_id long").selectExpr(
        "queue_id", "timestamp_ntz '2015-02-01 00:00:00' as queue_start", "cast(null as timestamp_ntz) as queue_end",
        "user_id", "book_id")
    assert [r.title for r in branch_rebalance_candidates(books, loans, queues).collect()] == ["Both"]
