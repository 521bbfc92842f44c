"""Event conversions and streaming jobs against plain SQL.

The streaming tests replay the log out of order, in several files, across a
stop and restart, and expect the same final tables as a batch statement
over the whole log.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import events as E
from shelfwise.operators import events_sql as S
from shelfwise.operators.history import with_loan_due
from shelfwise.plans import events as P
from shelfwise.sources.tables import load_table
from shelfwise.streaming import log_stream as ls
from tests.compare import assert_columns, assert_same, rows_of

LOAN_COLS = ("loan_id bigint, book_id bigint, user_id bigint, queue_id bigint, loan_start timestamp_ntz, "
             "loan_due timestamp_ntz, loan_end timestamp_ntz")

BATCH = [
    ("circulation_events", "ts timestamp_ntz, kind string, entity_id bigint, user_id bigint, book_id bigint, "
                           "queue_id bigint"),
    ("fold_events", LOAN_COLS),
]

STREAMS = [
    ("clean_lending_log", "ts timestamp_ntz, kind string, entity_id bigint, user_id bigint, book_id bigint, "
                          "queue_id bigint, ingest_ts timestamp_ntz"),
    ("stream_book_availability", "book_id bigint, total_quantity int, on_loan bigint, available bigint"),
    ("stream_user_standing", "user_id bigint, n_loans bigint, n_holds bigint, can_borrow boolean, "
                             "can_request boolean"),
    ("stream_monthly_book_loans", "month string, book_id bigint, loan_count bigint"),
    ("stream_daily_circulation", "day date, kind string, n_events bigint"),
    ("upsert_loans_from_log", LOAN_COLS),
]


@pytest.mark.parametrize("name,columns", BATCH + STREAMS, ids=[c[0] for c in BATCH + STREAMS])
def test_matches_sql(spark, root, duck, name, columns, tmp_path):
    fn = getattr(P, name)
    df = fn(spark, root, out=str(tmp_path)) if name in dict(STREAMS) else fn(spark, root)
    assert_columns(df, columns)
    assert_same(df, duck, getattr(S, name.upper() + "_SQL"))


def test_fold_undoes_circulation_events(spark, root):
    loans = load_table(spark, root, "loans")
    queues = load_table(spark, root, "queues")
    log = E.circulation_events(loans, queues).withColumn("ingest_ts", F.col("ts"))
    folded_loans, folded_holds = E.fold_events(log)
    # Events carry no due date: folding recomputes it as start plus 14 days.
    assert rows_of(folded_loans) == rows_of(with_loan_due(loans.dropDuplicates(["loan_id"])))
    assert rows_of(folded_holds) == rows_of(queues)


RUNS = {
    "clean_lending_log": (ls.run_clean_lending_log, lambda s, p, r: ls.read_clean_events(s, p)),
    "stream_book_availability": (
        ls.run_book_availability, lambda s, p, r: ls.read_book_availability(s, p, load_table(s, r, "books"))
    ),
    "stream_user_standing": (ls.run_user_standing, lambda s, p, r: ls.read_user_standing(s, p)),
    "stream_monthly_book_loans": (ls.run_monthly_book_loans, lambda s, p, r: ls.read_monthly_book_loans(s, p)),
    "stream_daily_circulation": (ls.run_daily_circulation, lambda s, p, r: ls.read_daily_circulation(s, p)),
    "upsert_loans_from_log": (ls.run_upsert_from_log, lambda s, p, r: ls.read_upserted_loans(s, p)),
}


@pytest.mark.parametrize("name", sorted(RUNS))
def test_stream_survives_restart_and_disorder(spark, root, duck, name, tmp_path):
    run, read = RUNS[name]
    log = load_table(spark, root, "lending_log")
    source = tmp_path / "source"
    # Deliver the newest half of the log first, split across files, then the rest.
    cut = log.approxQuantile("entity_id", [0.5], 0.0)[0]
    late = log.where(F.col("entity_id") > cut)
    early = log.where(F.col("entity_id") <= cut)
    late.repartition(3).write.mode("append").parquet(str(source))
    paths = ls.StreamPaths(out=str(tmp_path / "tables"), checkpoints=str(tmp_path / "checkpoints"))
    run(spark, str(source), paths)
    early.repartition(2).write.mode("append").parquet(str(source))
    run(spark, str(source), paths)
    run(spark, str(source), paths)
    assert_same(read(spark, paths, root), duck, getattr(S, name.upper() + "_SQL"))


def test_clean_lending_log_quarantines_malformed_rows(spark, tmp_path):
    # Made-up log rows for the test: one good event delivered twice, one without time, one unknown kind.
    from shelfwise.schema import LENDING_LOG
    import datetime as dt

    t0 = dt.datetime(2015, 3, 1, 10, 0)
    rows = [
        (t0, "loan_started", 1, 7, 9, None, t0 + dt.timedelta(minutes=5)),
        (t0, "loan_started", 1, 7, 9, None, t0 + dt.timedelta(minutes=1)),
        (None, "loan_ended", 1, 7, 9, None, t0),
        (t0, "loan_lost", 2, 7, 9, None, t0),
    ]
    src = tmp_path / "src"
    spark.createDataFrame(rows, LENDING_LOG).write.parquet(str(src))
    paths = ls.StreamPaths(out=str(tmp_path / "t"), checkpoints=str(tmp_path / "c"))
    ls.run_clean_lending_log(spark, str(src), paths)
    clean = ls.read_clean_events(spark, paths).collect()
    assert len(clean) == 1 and clean[0]["ingest_ts"] == t0 + dt.timedelta(minutes=1)
    assert ls.read_quarantine(spark, paths).count() == 2


def test_stream_with_rocksdb_state(spark, root, duck, tmp_path):
    from shelfwise.session import ROCKSDB_STATE_STORE

    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, ROCKSDB_STATE_STORE)
    try:
        df = P.stream_user_standing(spark, root, out=str(tmp_path))
        assert_same(df, duck, S.STREAM_USER_STANDING_SQL)
    finally:
        spark.conf.set(key, before)


def test_changelog_compaction(spark, tmp_path):
    from shelfwise.streaming.changelog import compact, read_latest, write_batch
    from pyspark.sql.types import LongType, StructField, StructType

    schema = StructType([StructField("k", LongType()), StructField("v", LongType())])
    path = str(tmp_path / "log")
    write_batch(spark.createDataFrame([(1, 10), (2, 20)], schema), 0, path)
    write_batch(spark.createDataFrame([(2, 21), (3, 30)], schema), 1, path)
    write_batch(spark.createDataFrame([(2, 21), (3, 30)], schema), 1, path)  # a replayed batch
    want = {(1, 10), (2, 21), (3, 30)}
    assert {tuple(r) for r in read_latest(spark, path, ["k"], schema).collect()} == want
    assert {tuple(r) for r in compact(spark, path, ["k"], schema, str(tmp_path / "snap")).collect()} == want


def test_overdue_alerts_fire_once_for_unreturned_loans(spark, tmp_path):
    # Made-up events for the test: loan 1 is never returned, loan 2 is returned,
    # loan 3 ends before its start arrives, and loan 4 starts late enough to be
    # not yet due when the stream stops.
    import datetime as dt

    from shelfwise.schema import LENDING_LOG

    t0 = dt.datetime(2015, 3, 1)
    day = dt.timedelta(days=1)
    first = [
        (t0, "loan_started", 1, 7, 9, None, t0),
        (t0, "loan_started", 1, 7, 9, None, t0 + day),
        (t0, "loan_started", 2, 8, 9, None, t0),
        (t0 + 3 * day, "loan_ended", 2, 8, 9, None, t0 + 3 * day),
        (t0 + 4 * day, "loan_ended", 3, 6, 5, None, t0 + 4 * day),
    ]
    second = [
        (t0 + 2 * day, "loan_started", 3, 6, 5, None, t0 + 5 * day),
        (t0 + 20 * day, "loan_started", 4, 8, 5, None, t0 + 20 * day),
    ]
    src = tmp_path / "src"
    spark.createDataFrame(first, LENDING_LOG).coalesce(1).write.mode("append").parquet(str(src))
    paths = ls.StreamPaths(out=str(tmp_path / "t"), checkpoints=str(tmp_path / "c"))
    ls.run_overdue_alerts(spark, str(src), paths)
    assert ls.read_overdue_alerts(spark, paths).count() == 0
    spark.createDataFrame(second, LENDING_LOG).coalesce(1).write.mode("append").parquet(str(src))
    ls.run_overdue_alerts(spark, str(src), paths)
    ls.run_overdue_alerts(spark, str(src), paths)
    got = [(r.loan_id, r.user_id, r.loan_due) for r in ls.read_overdue_alerts(spark, paths).collect()]
    assert got == [(1, 7, t0 + 14 * day)]


def test_return_reported_late_prevents_the_alert(spark, tmp_path):
    # Made-up events for the test: returned on day 3, reported on day 8, due on day 14.
    import datetime as dt

    from shelfwise.schema import LENDING_LOG

    t0, day = dt.datetime(2015, 3, 1), dt.timedelta(days=1)
    batches = [
        [(t0, "loan_started", 1, 7, 9, None, t0), (t0 + 7 * day, "loan_started", 2, 8, 9, None, t0 + 7 * day)],
        [(t0 + 3 * day, "loan_ended", 1, 7, 9, None, t0 + 8 * day)],
        [(t0 + 16 * day, "loan_started", 3, 6, 5, None, t0 + 16 * day)],
    ]
    src = tmp_path / "src"
    paths = ls.StreamPaths(out=str(tmp_path / "t"), checkpoints=str(tmp_path / "c"))
    for batch in batches:
        spark.createDataFrame(batch, LENDING_LOG).coalesce(1).write.mode("append").parquet(str(src))
        ls.run_overdue_alerts(spark, str(src), paths)
    assert ls.read_overdue_alerts(spark, paths).count() == 0


def test_overdue_alerts_over_many_batches(spark, tmp_path):
    # Made-up events for the test, delivered up to 40 days late, some twice.
    import datetime as dt
    import random

    from shelfwise.schema import LENDING_LOG

    rng, t0, day = random.Random(5), dt.datetime(2015, 3, 1), dt.timedelta(days=1)
    log = []
    for loan in range(120):
        start = t0 + rng.random() * 60 * day
        events = [(start, "loan_started")] + [(start + rng.random() * 14 * day, "loan_ended")] * rng.choice([0, 1, 1, 2])
        log += [(ts, kind, loan, loan % 9, loan % 7, None, ts + rng.choice([0, 0, 1, 40]) * day) for ts, kind in events]
    log.sort(key=lambda event: event[-1])
    paths = ls.StreamPaths(out=str(tmp_path / "t"), checkpoints=str(tmp_path / "c"))
    src, size, expected = tmp_path / "src", len(log) // 7 + 1, set()
    for first in range(0, len(log), size):
        spark.createDataFrame(log[first : first + size], LENDING_LOG).coalesce(1).write.mode("append").parquet(str(src))
        ls.run_overdue_alerts(spark, str(src), paths)
        seen = log[: first + size]
        clock, ended = max(e[0] for e in seen) - day, {e[2] for e in seen if e[1] == "loan_ended"}
        expected |= {(e[2], e[0] + 14 * day) for e in seen if e[1] == "loan_started" and e[0] + 14 * day < clock and e[2] not in ended}
        stored = spark.read.parquet(paths.table("overdue_alerts")).collect() if expected else []
        assert sorted((r.loan_id, r.loan_due) for r in stored) == sorted(expected)  # each once
    assert len(expected) > 20


def test_overdue_alerts_on_the_log(spark, root, duck, tmp_path):
    alerts = P.stream_overdue_alerts(spark, root, out=str(tmp_path))
    assert_columns(alerts, "loan_id bigint, user_id bigint, book_id bigint, loan_start timestamp_ntz, "
                           "loan_due timestamp_ntz")
    rows = alerts.collect()
    assert len({r.loan_id for r in rows}) == len(rows)
    # An alert is only raised once the stream's clock has passed the due instant.
    last = duck.execute("select max(ts) from lending_log").fetchone()[0]
    assert all(r.loan_due < last for r in rows)
    # A loan whose end was delivered on time is never reported.
    on_time = {r[0] for r in duck.execute(
        "select e.entity_id from lending_log e join lending_log s on s.entity_id = e.entity_id "
        "and s.kind = 'loan_started' where e.kind = 'loan_ended' and e.ts is not null "
        "and e.ingest_ts <= s.ts + interval 14 day").fetchall()}
    assert not on_time & {r.loan_id for r in rows}
