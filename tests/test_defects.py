"""Every schema check finds defects planted in an otherwise valid history.

The planted rows are made up for the test: a missing author, a negative copy
count, over-long and borderline titles, an unknown category, a repeated
email (and a case-only variant that is not a repeat), a repeated loan row,
an unknown borrower, a return one second after due, a due date equal to
the start, an unknown hold and a missing borrower.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from shelfwise.operators import quality
from tests.golden import golden_rows, golden_tables, ts

SECOND = dt.timedelta(seconds=1)


@pytest.fixture(scope="module")
def t(spark):
    rows = golden_rows()
    rows["books"] += [
        (5, "Quiet Hours", None, 1, 1, 2),
        (6, "Spare Key", "Ito", 2, 2, -1),
        (7, "x" * 257, "Vega", 3, 1, 1),
        (8, "é" * 255 + "😀", "Vega", 3, 1, 1),
        (9, "y" * 256 + "   ", "Vega", 3, 1, 1),
        (10, "Lost Shelf", "Okafor", 99, 1, 1),
    ]
    rows["users"] += [(5, "user1@example.org", "User Five"), (6, "USER1@example.org", "User Six")]
    loans = rows["loans"]
    rows["loans"] = loans + [
        loans[1],
        (7, 2, -1, None, ts("02-07 08:00"), ts("02-21 08:00"), ts("02-08 08:00")),
        (8, 2, 3, None, ts("01-01 08:00"), ts("01-15 08:00"), ts("01-15 08:00") + SECOND),
        (9, 2, 3, None, ts("02-08 08:00"), ts("02-08 08:00"), None),
        (10, 4, 3, 77, ts("02-08 09:00"), ts("02-22 09:00"), None),
        (11, 4, None, None, ts("02-08 10:00"), ts("02-22 10:00"), None),
    ]
    return golden_tables(spark, rows)


def bag(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_not_null(t):
    assert bag(quality.check_not_null(t)) == Counter({("books", "author", 5): 1, ("loans", "user_id", 11): 1})


def test_primary_keys(t):
    assert bag(quality.check_primary_keys(t)) == Counter({("loans", 2): 2})


def test_unique_is_exact(t):
    assert bag(quality.check_unique(t)) == Counter({
        ("users", "email", 1, "user1@example.org"): 1,
        ("users", "email", 5, "user1@example.org"): 1,
    })


def test_foreign_keys(t):
    assert bag(quality.check_foreign_keys(t)) == Counter({
        ("books", "category_id", 10, 99): 1,
        ("loans", "user_id", 7, -1): 1,
        ("loans", "queue_id", 10, 77): 1,
    })


def test_row_rules(t):
    assert bag(quality.check_row_rules(t)) == Counter({
        ("books", "total_quantity_nonnegative", 6): 1,
        ("loans", "return_date_between_two_dates", 8): 1,
        ("loans", "due_date_after_loan_date", 9): 1,
    })


def test_lengths_count_characters_and_ignore_trailing_spaces(t):
    assert bag(quality.check_lengths(t)) == Counter({("books", "title", 7, 257): 1})


def test_validate_counts(t):
    got = {(r.table_name, r.rule): r.violation_count for r in quality.validate_library(t).collect()}
    assert got == {
        ("books", "not_null"): 1, ("loans", "not_null"): 1, ("loans", "primary_key"): 2,
        ("users", "unique"): 2, ("books", "foreign_key"): 1, ("loans", "foreign_key"): 2,
        ("books", "row_rule"): 1, ("loans", "row_rule"): 2, ("books", "length"): 1,
    }


def test_split_valid_loans_names_first_failure(t):
    split = quality.split_valid_loans(t["loans"], t["books"], t["users"], t["queues"])
    got = Counter((r.loan_id, r.valid, r.reason) for r in split.collect())
    assert got == Counter({
        (1, True, None): 1, (2, False, "primary_key"): 2, (3, True, None): 1, (4, True, None): 1,
        (5, True, None): 1, (6, True, None): 1, (7, False, "foreign_key"): 1, (8, False, "row_rule"): 1,
        (9, False, "row_rule"): 1, (10, False, "foreign_key"): 1, (11, False, "not_null"): 1,
    })
