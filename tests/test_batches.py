"""Batches added to a stored library, comparisons with the event log, and merged stream tables."""

from __future__ import annotations

import datetime as dt

from shelfwise.operators import events_sql, graph, quality_sql, state, state_sql
from shelfwise.plans import events, loading
from shelfwise.plans import state as state_jobs
from shelfwise.schema import LOANS, SCHEMAS
from shelfwise.sources.sinks import read_stored, write_table
from shelfwise.sources.tables import load_table
from shelfwise.streaming.changelog import merge_batches, read_latest, write_batch
from tests.compare import assert_same
from tests.golden import golden_rows, golden_tables


def test_jobs_match_sql(spark, root, duck, tmp_path):
    assert_same(events.reconcile_loans_with_log(spark, root), duck, events_sql.RECONCILE_LOANS_WITH_LOG_SQL)
    assert_same(state_jobs.request_wait_to_loan(spark, root, out=str(tmp_path / "waits")), duck, state_sql.REQUEST_WAIT_TO_LOAN_SQL)
    assert_same(loading.append_history_batch(spark, root, out=str(tmp_path / "db")), duck, quality_sql.APPEND_HISTORY_BATCH_SQL)


def test_batches_are_added_whole_or_not_at_all(spark, tmp_path):
    stored = golden_tables(spark, golden_rows())
    source, out = str(tmp_path / "source"), str(tmp_path / "db")
    for name, df in stored.items():
        write_table(df, source, name)
    n_loans, n_queues = stored["loans"].count(), stored["queues"].count()
    # Made-up raw history for the test: borrower 1 holds book 1 and borrows it through the hold.
    spark.createDataFrame([(0, 0, 0, 1.0, 5.0)], SCHEMAS["hold_hours"]).write.parquet(f"{source}/hold_hours.parquet")
    spark.createDataFrame([(0, 0, 0, 5.0, 50.0, 0), (1, 0, 1, 6.0, None, None)], SCHEMAS["loan_hours"]).write.parquet(f"{source}/loan_hours.parquet")
    for batch, times in (("first week", 1), ("second week", 2), ("second week", 2)):  # the last one is run again
        result = loading.append_history_batch(spark, source, out=out, database="growing", batch=batch).collect()
        assert [r.accepted for r in result] == [True, True] and [r.reason for r in result] == [None, None]
        loans = read_stored(spark, "growing", "loans")
        assert (loans.count(), read_stored(spark, "growing", "queues").count()) == (n_loans + 2 * times, n_queues + times)
        assert loans.select("loan_id").distinct().count() == stored["loans"].select("loan_id").distinct().count() + 2 * times
    spark.createDataFrame([(2, 999, 0, 5.0, 50.0, 7)], SCHEMAS["loan_hours"]).write.mode("append").parquet(f"{source}/loan_hours.parquet")
    result = loading.append_history_batch(spark, source, out=out, database="growing", batch="third week").collect()
    assert {r.accepted for r in result} == {False} and sorted(str(r.reason) for r in result) == ["None", "None", "missing_user"]
    assert read_stored(spark, "growing", "loans").count() == n_loans + 4


def test_many_returns_and_handoffs_at_one_instant(spark):
    start, noon = dt.datetime(2015, 3, 1), dt.datetime(2015, 3, 2, 12)
    n = 10_000
    returned = spark.range(n).selectExpr("id as loan_id", "1L as book_id", "id as user_id", "null as queue_id")
    handed = spark.range(n, 2 * n).selectExpr("id as loan_id", "1L as book_id", "id as user_id", "id as queue_id")
    times = lambda df, a, b: df.selectExpr("*", f"timestamp_ntz'{a}' loan_start", f"timestamp_ntz'{a}' + interval 14 day loan_due", f"{b} loan_end")
    loans = times(returned, start, f"timestamp_ntz'{noon}'").unionByName(times(handed, noon, "cast(null as timestamp_ntz)"))
    chains = graph.handoff_chains(loans)
    assert chains.where("depth = 1 and root_loan_id = 0").count() == n and chains.where("depth = 0").count() == n
    assert state.audit_handoffs(loans, spark.createDataFrame([], SCHEMAS["queues"])).where("rule = 'no_return'").isEmpty()


def test_merged_stream_table_holds_each_key_once(spark, tmp_path):
    path, t = str(tmp_path / "loans"), dt.datetime(2015, 1, 1)
    row = lambda i, end: (i, 1, 1, None, t, t, end)
    write_batch(spark.createDataFrame([row(1, None), row(2, None)], LOANS), 0, path)
    write_batch(spark.createDataFrame([row(1, t)], LOANS), 1, path)
    merge_batches(spark, path, ["loan_id"], LOANS)
    merge_batches(spark, path, ["loan_id"], LOANS)
    assert spark.read.option("recursiveFileLookup", True).parquet(f"{path}.merged").count() == 2
    write_batch(spark.createDataFrame([row(2, t), row(3, None)], LOANS), 2, path)
    found = read_latest(spark, path, ["loan_id"], LOANS)
    assert sorted((r.loan_id, r.loan_end) for r in found.collect()) == [(1, t), (2, t), (3, None)]
    assert read_latest(spark, path, ["loan_id"], LOANS, before_batch=1).where("loan_end is null").count() == 2
