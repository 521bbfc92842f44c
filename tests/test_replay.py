"""Replayed requests against a plain replay in order, on stored and made-up tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import replay
from shelfwise.operators.replay import replay_requests
from shelfwise.plans.state import simulate_lending
from shelfwise.sources.tables import load_table

REQUESTS = "request_id long, user_id long, book_id long, request_ts timestamp_ntz, note string"
BOOKS = "book_id long, total_quantity long, request_ts string"


def _replay(requests: list, copies: dict, keep_hours) -> dict:
    """Event by event: all returns before a request are handled first, each copy going to the first hold in line."""
    result = {r.request_id: (None, None, None) for r in requests}
    known = [r for r in requests if r.book_id in copies and r.user_id is not None and r.request_ts is not None]
    free, line, busy, returns = dict(copies), defaultdict(list), defaultdict(int), []

    def lend(r, now, status):
        free[r.book_id] -= 1
        end = now + dt.timedelta(hours=keep_hours(r.request_id))
        result[r.request_id] = (status, now, end)
        returns.append((end, r.request_id, r))

    def take_back(until):
        while returns and (until is None or min(returns)[0] < until):
            back = min(returns)
            returns.remove(back)
            now, _, r = back
            free[r.book_id] += 1
            busy[r.user_id] -= 1
            if line[r.book_id]:
                lend(line[r.book_id].pop(0), now, "queued")

    for r in sorted(known, key=lambda r: (r.request_ts, r.request_id)):
        take_back(r.request_ts)
        if busy[r.user_id] >= 2:
            result[r.request_id] = ("cancelled", None, None)
            continue
        busy[r.user_id] += 1
        if free[r.book_id] > 0:
            lend(r, r.request_ts, "loaned")
        else:
            result[r.request_id] = ("queued", None, None)
            line[r.book_id].append(r)
    take_back(None)
    return result


def test_stored_requests(spark, root, tmp_path):
    found = simulate_lending(spark, root, str(tmp_path / "out")).collect()
    copies = {b.book_id: b.total_quantity for b in load_table(spark, root, "books").collect()}
    expected = _replay(load_table(spark, root, "requests").collect(), copies, lambda i: min(336, 24 + i % 457))
    assert {r.request_id: (r.status, r.loan_start, r.loan_end) for r in found} == expected
    assert len(found) == len(expected)

    queues, loans = (load_table(spark, str(tmp_path / "out"), name).collect() for name in ("queues", "loans"))
    assert {q.queue_id: q.queue_end for q in queues} == {i: start for i, (status, start, _) in expected.items() if status == "queued"}
    assert {n.loan_id: (n.queue_id, n.loan_start) for n in loans} == {
        i: (i if status == "queued" else None, start) for i, (status, start, _) in expected.items() if start
    }
    closeout = spark.read.parquet(str(tmp_path / "out" / "closeout.parquet")).collect()
    assert {(c.rule, c.entity_id) for c in closeout} == {("open_hold", q.queue_id) for q in queues if q.queue_end is None}


@pytest.mark.parametrize("slice_days", [1, 9, 1000])
def test_ties_hot_books_and_odd_rows(spark, slice_days):
    """Made-up requests at whole hours, so that many meet a return; half of them are for one book."""
    rng = random.Random(slice_days)
    start = dt.datetime(2015, 1, 1)
    rows = [
        (i, rng.randrange(25), rng.choice([1, 1, 1, 2, 3, 4, 99]), start + dt.timedelta(hours=12 * rng.randrange(80)), "x") for i in range(400)
    ] + [(900, None, 1, start, None), (901, 1, None, start, None), (902, 1, 1, None, None)]
    copies = {1: 3, 2: 1, 3: 0, 4: 5}
    requests = spark.createDataFrame(rows, REQUESTS)
    books = spark.createDataFrame([(b, n, "y") for b, n in copies.items()], BOOKS)
    found = replay_requests(requests, books, 24 + 12 * F.pmod("request_id", F.lit(7)), slice_days=slice_days).collect()
    assert {r.request_id: (r.status, r.loan_start, r.loan_end) for r in found} == _replay(requests.collect(), copies, lambda i: 24 + 12 * (i % 7))


def test_only_long_timelines_are_cut(spark, monkeypatch):
    """Made-up requests in a year with a queue for one book: whole timelines settle in few rounds, and cut ones end alike."""
    rng = random.Random(5)
    start = dt.datetime(2015, 1, 1)
    rows = [(i, rng.randrange(60), rng.choice([1, 1, 2, 3]), start + dt.timedelta(hours=rng.randrange(8000)), "x") for i in range(1500)]
    requests = spark.createDataFrame(rows, REQUESTS)
    copies = {1: 6, 2: 9, 3: 20}
    books = spark.createDataFrame([(b, n, "y") for b, n in copies.items()], BOOKS)
    expected = _replay(requests.collect(), copies, lambda i: 200)
    rounds, once = {}, replay._pass
    for most in (500_000, 600):
        passes = []
        monkeypatch.setattr(replay, "REQUESTS_AT_ONCE", most)
        monkeypatch.setattr(replay, "_pass", lambda *args: passes.append(args) or once(*args))
        found = replay_requests(requests, books, F.lit(200)).collect()
        assert {r.request_id: (r.status, r.loan_start, r.loan_end) for r in found} == expected
        rounds[most] = len(passes) // 2
    assert rounds[500_000] < rounds[600]


def test_no_requests(spark):
    assert replay_requests(spark.createDataFrame([], REQUESTS), spark.createDataFrame([], BOOKS), F.lit(24)).collect() == []
