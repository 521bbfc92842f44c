"""Declared schemas of the library tables and raw inputs.

Ids are 64-bit so that keys never overflow at scale; times are
``timestamp_ntz`` (wall-clock time without zone, microseconds).
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_L, _S, _I, _D, _T = LongType(), StringType(), IntegerType(), DoubleType(), TimestampNTZType()


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


LIBRARIES = _struct(("library_id", _L), ("library_name", _S))
CATEGORIES = _struct(("category_id", _L), ("category_name", _S))
BOOKS = _struct(
    ("book_id", _L), ("title", _S), ("author", _S), ("category_id", _L),
    ("library_id", _L), ("total_quantity", _I),
)
USERS = _struct(("user_id", _L), ("email", _S), ("user_name", _S))
QUEUES = _struct(
    ("queue_id", _L), ("queue_start", _T), ("queue_end", _T), ("user_id", _L), ("book_id", _L),
)
LOANS = _struct(
    ("loan_id", _L), ("book_id", _L), ("user_id", _L), ("queue_id", _L),
    ("loan_start", _T), ("loan_due", _T), ("loan_end", _T),
)
REQUESTS = _struct(("request_id", _L), ("user_id", _L), ("book_id", _L), ("request_ts", _T))
LENDING_LOG = _struct(
    ("ts", _T), ("kind", _S), ("entity_id", _L), ("user_id", _L), ("book_id", _L),
    ("queue_id", _L), ("ingest_ts", _T),
)
CATALOG_FEED = _struct(
    ("src_ord", _L), ("title", _S), ("author", _S), ("category_name", _S),
    ("stars", _D), ("reviews", _L),
)
HOLD_HOURS = _struct(
    ("seq", _L), ("user_id", _L), ("book_id", _L), ("queue_start", _D), ("queue_end", _D),
)
LOAN_HOURS = _struct(
    ("seq", _L), ("user_id", _L), ("book_id", _L), ("loan_start", _D), ("loan_end", _D),
    ("queue_id", _L),
)

SCHEMAS: dict[str, StructType] = {
    "libraries": LIBRARIES,
    "categories": CATEGORIES,
    "books": BOOKS,
    "users": USERS,
    "queues": QUEUES,
    "loans": LOANS,
    "requests": REQUESTS,
    "lending_log": LENDING_LOG,
    "catalog_feed": CATALOG_FEED,
    "hold_hours": HOLD_HOURS,
    "loan_hours": LOAN_HOURS,
}

# The six stored tables, parents before children: the order of every load.
LIBRARY_TABLES = ("categories", "libraries", "books", "users", "queues", "loans")

# Primary key of each stored table (its first column).
PRIMARY_KEYS = {
    "libraries": "library_id",
    "categories": "category_id",
    "books": "book_id",
    "users": "user_id",
    "queues": "queue_id",
    "loans": "loan_id",
}

# Columns that may hold NULL; every other stored column is required.
NULLABLE = {("queues", "queue_end"), ("loans", "queue_id"), ("loans", "loan_end")}

# Columns whose values must not repeat within their table.
UNIQUE_COLUMNS = (
    ("libraries", "library_name"),
    ("categories", "category_name"),
    ("users", "email"),
)

# References: (child table, column, parent table, parent key).
FOREIGN_KEYS = (
    ("books", "category_id", "categories", "category_id"),
    ("books", "library_id", "libraries", "library_id"),
    ("queues", "user_id", "users", "user_id"),
    ("queues", "book_id", "books", "book_id"),
    ("loans", "book_id", "books", "book_id"),
    ("loans", "user_id", "users", "user_id"),
    ("loans", "queue_id", "queues", "queue_id"),
)

# Text columns limited in length.
LIMITED_TEXT = (
    ("libraries", "library_name"),
    ("categories", "category_name"),
    ("books", "title"),
    ("books", "author"),
    ("users", "email"),
    ("users", "user_name"),
)
