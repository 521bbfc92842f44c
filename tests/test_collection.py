"""Copies, readers' lists, repaired tables and catalogue refreshes, on stored and made-up tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from shelfwise.operators import quality_sql, stock
from shelfwise.operators.quality import validate_library
from shelfwise.plans import loading
from shelfwise.plans import state as state_jobs
from shelfwise.schema import LIBRARY_TABLES, LOANS, PRIMARY_KEYS
from shelfwise.sources.sinks import read_stored
from shelfwise.sources.tables import load_table
from tests.compare import assert_same, rows_of


def _check_copies(loans: list, found: list) -> None:
    copy = {r.loan_id: r.copy_no for r in found}
    assert len(copy) == len(found) == len({r.loan_id for r in loans})
    events = defaultdict(set)
    for r in loans:
        if r.loan_end is not None and r.loan_end <= r.loan_start:
            assert copy[r.loan_id] is None
            continue
        events[r.book_id].add((r.loan_start, 1, r.loan_id))
        if r.loan_end is not None:
            events[r.book_id].add((r.loan_end, 0, r.loan_id))
    for of_book in events.values():
        out, most = set(), 0
        for _, start, loan in sorted(of_book):  # returns before starts
            if start:
                assert copy[loan] not in out
                out.add(copy[loan])
                most = max(most, len(out))
            else:
                out.remove(copy[loan])
        assert {copy[loan] for _, _, loan in of_book} == set(range(1, most + 1))


def test_copies_of_stored_loans(spark, root):
    loans = load_table(spark, root, "loans").distinct()
    _check_copies(loans.collect(), state_jobs.assign_copies(spark, root).collect())


def test_copies_with_ties_and_repeated_rows(spark):
    rng, day = random.Random(5), dt.datetime(2015, 1, 1)
    rows = []
    for i in range(600):
        start = day + dt.timedelta(days=rng.randint(0, 30), hours=12 * rng.randint(0, 1))
        end = None if rng.random() < 0.02 else start + dt.timedelta(hours=12 * rng.randint(-1, 9))
        rows.append((i, rng.randint(1, 3), 1, None, start, start, end))
    loans = spark.createDataFrame(rows + rows[:50], LOANS)
    found = stock.assign_copies(loans)
    _check_copies(loans.distinct().collect(), found.collect())
    assert rows_of(found) == rows_of(stock.assign_copies(loans.repartition(7)))
    assert stock.assign_copies(loans.where("false")).count() == 0


def test_repaired_library_breaks_no_rule(spark, root, duck, tmp_path):
    removed = loading.repair_library(spark, root, out=str(tmp_path), database="repaired")
    assert_same(removed, duck, quality_sql.REPAIR_LIBRARY_SQL)
    kept = {name: read_stored(spark, "repaired", name) for name in LIBRARY_TABLES}
    assert validate_library(kept).count() == 0
    for name in LIBRARY_TABLES:
        quarantined = spark.read.parquet(f"{tmp_path}/quarantine/{name}.parquet")
        assert quarantined.where("reason is null").count() == 0
        assert rows_of(kept[name].unionByName(quarantined.drop("reason"))) == rows_of(load_table(spark, root, name).distinct())
        assert kept[name].select(PRIMARY_KEYS[name]).distinct().count() == kept[name].count()


def test_refreshed_catalog_adds_each_title_once(spark, root, duck, tmp_path):
    new = loading.refresh_catalog(spark, root, out=str(tmp_path), database="refreshed", batch="one").collect()
    rows = duck.execute("""
        with f as (
          select distinct on (title) * from catalog_feed
          where author is not null and author not in ('', 'NA') and category_name is not null order by title, src_ord
        )
        select (select coalesce(max(book_id), 0) from books) + row_number() over (order by src_ord), title, author, category_name
        from f where title not in (select title from books where title is not null)""").fetchall()
    names = {r.category_id: r.category_name for r in read_stored(spark, "refreshed", "categories").collect()}
    assert sorted((r.book_id, r.title, r.author, names[r.category_id]) for r in new) == sorted(rows)
    stored = load_table(spark, root, "categories").count()
    first_seen = list(dict.fromkeys(names[r.category_id] for r in sorted(new, key=lambda r: r.book_id) if r.category_id > stored))
    assert [names[i] for i in sorted(names) if i > stored] == first_seen
    assert all(3 <= r.total_quantity <= 10 for r in new)
    per_branch = Counter(r.library_id for r in new)
    assert set(per_branch) <= {r.library_id for r in load_table(spark, root, "libraries").collect()} and max(per_branch.values()) - min(per_branch.values()) <= 1
    assert read_stored(spark, "refreshed", "books").count() == load_table(spark, root, "books").count() + len(new)
    assert loading.refresh_catalog(spark, root, out=str(tmp_path), database="refreshed", batch="two").count() == 0
    assert read_stored(spark, "refreshed", "books").count() == load_table(spark, root, "books").count() + len(new)
