"""A small, fully valid lending history shared by several tests.

Two branches, three categories, four books and four borrowers; the as-of
instant is 2015-02-10 00:00.  All names and addresses are made up for the
tests.
"""

from __future__ import annotations

import datetime as dt

from shelfwise.sources.tables import table_from_rows

AT = "2015-02-10 00:00:00"


def ts(s: str) -> dt.datetime:
    return dt.datetime.strptime("2015-" + s, "%Y-%m-%d %H:%M")


def golden_rows() -> dict[str, list[tuple]]:
    return {
        "libraries": [(1, "North"), (2, "South")],
        "categories": [(1, "Fiction"), (2, "Science"), (3, "Travel")],
        "users": [(i, f"user{i}@example.org", f"User {i}") for i in range(1, 5)],
        "books": [
            (1, "Amber Road", "Ito", 1, 1, 1),
            (2, "Blue Atlas", "Okafor", 2, 1, 2),
            (3, "Cold Harbour", "Ito", 1, 2, 1),
            (4, "Dry Season", "Vega", 3, 2, 0),
        ],
        "loans": [
            (1, 1, 1, None, ts("01-05 10:00"), ts("01-19 10:00"), ts("01-19 10:00")),
            (2, 2, 1, None, ts("01-10 23:00"), ts("01-24 23:00"), ts("01-11 01:00")),
            (3, 1, 2, 1, ts("01-19 10:00"), ts("02-02 10:00"), ts("01-22 10:00")),
            (4, 1, 3, 2, ts("01-22 10:00"), ts("02-05 10:00"), ts("02-01 10:00")),
            (5, 3, 4, None, ts("02-02 08:00"), ts("02-16 08:00"), None),
            (6, 2, 4, None, ts("02-03 08:00"), ts("02-17 08:00"), ts("02-03 20:00")),
        ],
        "queues": [
            (1, ts("01-06 09:00"), ts("01-19 10:00"), 2, 1),
            (2, ts("01-07 12:00"), ts("01-22 10:00"), 3, 1),
            (3, ts("02-04 08:00"), None, 2, 3),
            (4, ts("02-05 08:00"), None, 2, 4),
        ],
        "requests": [
            (1, 1, 1, ts("01-05 10:00")),
            (2, 2, 1, ts("01-06 09:00")),
            (3, 3, 1, ts("01-07 12:00")),
            (4, 1, 2, ts("01-10 23:00")),
            (5, 1, 3, ts("01-10 23:30")),
            (6, 4, 3, ts("02-02 08:00")),
            (7, 4, 2, ts("02-03 08:00")),
            (8, 2, 3, ts("02-04 08:00")),
            (9, 2, 4, ts("02-05 08:00")),
            (10, 2, 2, ts("02-06 08:00")),
        ],
    }


def golden_tables(spark, rows: dict[str, list[tuple]] | None = None):
    rows = rows if rows is not None else golden_rows()
    return {name: table_from_rows(spark, name, r) for name, r in rows.items()}


