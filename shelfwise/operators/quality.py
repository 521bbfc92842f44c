"""Whole-table checks of the library schema's rules.

A relational database rejects a bad row on insert; here the same rules are
checked over whole tables before anything is written.  Each check returns
one row per violation.  Duplicate detection aggregates by key first (so a
key shared by millions of rows is counted map-side) and only then goes
back to the rows that need an id.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.config import MAX_TEXT_LENGTH
from shelfwise.schema import (
    FOREIGN_KEYS,
    LIMITED_TEXT,
    NULLABLE,
    PRIMARY_KEYS,
    SCHEMAS,
    UNIQUE_COLUMNS,
)

Tables = Mapping[str, DataFrame]

STORED = ("libraries", "categories", "books", "users", "queues", "loans")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_not_null(t: Tables) -> DataFrame:
    """Every NULL in a required column: ``(table_name, column_name, row_key)``."""
    frames = []
    for name in STORED:
        df = t[name]
        pk = PRIMARY_KEYS[name]
        required = [f.name for f in SCHEMAS[name] if (name, f.name) not in NULLABLE]
        flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
        frames.append(
            df.select(F.col(pk).cast("long").alias("row_key"), F.explode(flags).alias("column_name"))
            .where(F.col("column_name").isNotNull())
            .select(F.lit(name).alias("table_name"), "column_name", "row_key")
        )
    return _union(frames)


def check_primary_keys(t: Tables) -> DataFrame:
    """Rows whose key is NULL or repeated: ``(table_name, row_key)``, one per row."""
    frames = []
    for name in STORED:
        key = F.col(PRIMARY_KEYS[name]).cast("long").alias("row_key")
        keys = t[name].select(key)
        repeated = keys.groupBy("row_key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("row_key")
        bad = keys.join(repeated, "row_key", "left_semi").unionByName(keys.where(F.col("row_key").isNull()))
        frames.append(bad.select(F.lit(name).alias("table_name"), "row_key"))
    return _union(frames)


def check_unique(t: Tables) -> DataFrame:
    """Rows whose name or email exactly repeats another row's (NULLs never repeat)."""
    frames = []
    for name, col in UNIQUE_COLUMNS:
        df = t[name]
        pk = PRIMARY_KEYS[name]
        repeated = (
            df.where(F.col(col).isNotNull())
            .groupBy(col)
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .select(col)
        )
        frames.append(
            df.join(repeated, col, "left_semi").select(
                F.lit(name).alias("table_name"),
                F.lit(col).alias("column_name"),
                F.col(pk).cast("long").alias("row_key"),
                F.col(col).alias("value"),
            )
        )
    return _union(frames)


def check_foreign_keys(t: Tables) -> DataFrame:
    """References to parents that do not exist; NULL references pass."""
    frames = []
    for child, col, parent, key in FOREIGN_KEYS:
        pk = PRIMARY_KEYS[child]
        keys = t[parent].select(F.col(key).alias(col)).where(F.col(col).isNotNull())
        frames.append(
            t[child]
            .where(F.col(col).isNotNull())
            .join(keys, col, "left_anti")
            .select(
                F.lit(child).alias("table_name"),
                F.lit(col).alias("column_name"),
                F.col(pk).cast("long").alias("row_key"),
                F.col(col).cast("long").alias("missing_key"),
            )
        )
    return _union(frames)


def loan_row_rules() -> list[tuple[str, F.Column]]:
    """The loan checks as ``(rule, predicate)``; a NULL predicate passes."""
    return [
        ("due_date_after_loan_date", F.col("loan_due") > F.col("loan_start")),
        (
            "return_date_between_two_dates",
            (F.col("loan_end") >= F.col("loan_start")) & (F.col("loan_end") <= F.col("loan_due")),
        ),
    ]


def row_rules(name: str) -> list[tuple[str, F.Column]]:
    """The row checks of a stored table as ``(rule, predicate)``; a NULL predicate passes."""
    return {"books": [("total_quantity_nonnegative", F.col("total_quantity") >= 0)], "loans": loan_row_rules()}.get(name, [])


def check_row_rules(t: Tables) -> DataFrame:
    """Rows whose row check is false (unknown passes, as in SQL CHECK)."""
    books = t["books"].where(~(F.col("total_quantity") >= 0)).select(
        F.lit("books").alias("table_name"),
        F.lit("total_quantity_nonnegative").alias("rule"),
        F.col("book_id").cast("long").alias("row_key"),
    )
    flags = F.array(*[F.when(~pred, F.lit(rule)) for rule, pred in loan_row_rules()])
    loans = (
        t["loans"]
        .select(F.col("loan_id").cast("long").alias("row_key"), F.explode(flags).alias("rule"))
        .where(F.col("rule").isNotNull())
        .select(F.lit("loans").alias("table_name"), "rule", "row_key")
    )
    return books.unionByName(loans)


def text_length(col: str) -> F.Column:
    """Characters (code points) after trailing spaces are removed."""
    return F.length(F.rtrim(F.col(col)))


def check_lengths(t: Tables, limit: int = MAX_TEXT_LENGTH) -> DataFrame:
    """Text values longer than ``limit`` characters."""
    frames = []
    for name, col in LIMITED_TEXT:
        pk = PRIMARY_KEYS[name]
        frames.append(
            t[name]
            .where(text_length(col) > limit)
            .select(
                F.lit(name).alias("table_name"),
                F.lit(col).alias("column_name"),
                F.col(pk).cast("long").alias("row_key"),
                text_length(col).cast("int").alias("length"),
            )
        )
    return _union(frames)


def _row_violations(name: str, df: DataFrame) -> DataFrame:
    """Counts of the rules that each row decides on its own, from one scan."""
    required = [F.col(f.name).isNull() for f in SCHEMAS[name] if (name, f.name) not in NULLABLE]
    long_text = [text_length(col) > MAX_TEXT_LENGTH for table, col in LIMITED_TEXT if table == name]
    broken = [~rule for _, rule in row_rules(name)]
    rules = {"not_null": required, "length": long_text, "row_rule": broken}
    counts = [F.struct(F.lit(rule).alias("rule"), F.sum(sum((c.cast("int") for c in map(_is_true, found)), F.lit(0))).alias("n"))
              for rule, found in rules.items() if found]
    return df.agg(F.array(*counts).alias("counts")).select(F.explode("counts").alias("c")).select("c.rule", "c.n")


def _is_true(condition: F.Column) -> F.Column:
    return F.coalesce(condition, F.lit(False))


def validate_library(t: Tables) -> DataFrame:
    """Violation counts per table and rule across all checks.

    The counts equal the rows of the single checks.  Each table is scanned
    once for all rules on rows; keys, unique values and references are counted
    per value first, so a value in a third of all rows is one row in a join.
    Tables and rules without a violation give no row.
    """
    n = F.count(F.lit(1)).alias("n")
    parts = []

    def add(name: str, rule: str, counts: DataFrame) -> None:
        parts.append(counts.select(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"), "n"))

    for name in STORED:
        parts.append(_row_violations(name, t[name]).select(F.lit(name).alias("table_name"), "rule", "n"))
        key = F.col(PRIMARY_KEYS[name])
        add(name, "primary_key", t[name].groupBy(key.alias("key")).agg(n).where(F.col("key").isNull() | (F.col("n") > 1)))
    for name, col in UNIQUE_COLUMNS:
        add(name, "unique", t[name].where(F.col(col).isNotNull()).groupBy(col).agg(n).where(F.col("n") > 1))
    for child, col, parent, key in FOREIGN_KEYS:
        used = t[child].where(F.col(col).isNotNull()).groupBy(col).agg(n)
        add(child, "foreign_key", used.join(t[parent].select(F.col(key).alias(col)), col, "left_anti"))
    totals = _union(parts).groupBy("table_name", "rule").agg(F.sum("n").cast("long").alias("violation_count"))
    return totals.where(F.col("violation_count") > 0)


def unknown_references(df: DataFrame, col: str, parent: DataFrame, key: str, flag: str) -> DataFrame:
    """Distinct values of ``col`` that no parent row has, each with ``flag`` set.

    Usually few or none, whatever share of the rows a popular parent has.
    """
    used = df.select(col).where(F.col(col).isNotNull()).distinct()
    return used.join(parent.select(F.col(key).alias(col)), col, "left_anti").withColumn(flag, F.lit(True))


def split_valid_loans(loans: DataFrame, books: DataFrame, users: DataFrame, queues: DataFrame) -> DataFrame:
    """Every loan row with ``valid`` and the first failed rule as ``reason``.

    Rules in order: primary_key, not_null, foreign_key, row_rule.  The input
    columns are kept so that valid rows can be stored and failed ones
    quarantined from the same frame.
    """
    shared = (
        loans.groupBy("loan_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        .select("loan_id", F.lit(True).alias("_dup"))
    )
    no_hold = unknown_references(loans, "queue_id", queues, "queue_id", "_no_hold").withColumnRenamed("queue_id", "_hold")
    flagged = (
        loans.join(shared, "loan_id", "left")
        .join(unknown_references(loans, "book_id", books, "book_id", "_no_book"), "book_id", "left")
        .join(unknown_references(loans, "user_id", users, "user_id", "_no_user"), "user_id", "left")
        # Most loans come from no hold: their own id spreads them over the tasks of the join.
        .withColumn("_hold", F.coalesce("queue_id", F.negative("loan_id")))
        .join(no_hold, "_hold", "left")
    )
    pk_bad = F.col("loan_id").isNull() | F.col("_dup").isNotNull()
    null_bad = (
        F.col("book_id").isNull() | F.col("user_id").isNull() | F.col("loan_start").isNull() | F.col("loan_due").isNull()
    )
    no_hold_found = F.col("queue_id").isNotNull() & F.col("_no_hold").isNotNull()
    fk_bad = F.col("_no_book").isNotNull() | F.col("_no_user").isNotNull() | no_hold_found
    rule_bad = F.lit(False)
    for _, pred in loan_row_rules():
        rule_bad = rule_bad | F.coalesce(~pred, F.lit(False))
    reason = (
        F.when(pk_bad, F.lit("primary_key"))
        .when(null_bad, F.lit("not_null"))
        .when(fk_bad, F.lit("foreign_key"))
        .when(rule_bad, F.lit("row_rule"))
    )
    cols = [f.name for f in SCHEMAS["loans"]]
    return flagged.select(*cols, reason.alias("reason")).withColumn("valid", F.col("reason").isNull())


def check_loan_batch(loans: DataFrame, books: DataFrame, users: DataFrame) -> DataFrame:
    """Loans of a new batch (see ``history.number_batch``), each with the first ``reason`` against it or NULL."""
    reason = (
        F.when(F.col("book_id").isNull() | F.col("_no_book").isNotNull(), "missing_book")
        .when(F.col("user_id").isNull() | F.col("_no_user").isNotNull(), "missing_user")
        .when(F.col("lost_hold"), "missing_hold")
    )
    return (
        loans.join(unknown_references(loans, "book_id", books, "book_id", "_no_book"), "book_id", "left")
        .join(unknown_references(loans, "user_id", users, "user_id", "_no_user"), "user_id", "left")
        .select(*SCHEMAS["loans"].fieldNames(), reason.alias("reason"))
    )


def find_faults(name: str, rows: DataFrame, parents: Tables) -> DataFrame:
    """Distinct rows of a library table with the first ``reason`` to remove each, or NULL.

    Reasons in order: not_null, length, row_rule, foreign_key (``parents`` are the
    tables as repaired so far, so faults pass on to rows that depend on them),
    primary_key and unique.  For the last two the faultless row with the lowest id
    stays; of several rows with one id, the first by all columns.
    """
    key = PRIMARY_KEYS[name]
    fields = SCHEMAS[name].fieldNames()
    any_of = lambda found: reduce(or_, map(_is_true, found), F.lit(False))
    reason = (
        F.when(any_of(F.col(c).isNull() for c in fields if (name, c) not in NULLABLE), "not_null")
        .when(any_of(text_length(c) > MAX_TEXT_LENGTH for table, c in LIMITED_TEXT if table == name), "length")
        .when(any_of(~rule for _, rule in row_rules(name)), "row_rule")
    )
    judged = rows.select(*fields).distinct().withColumn("reason", reason)
    for child, col, parent, parent_key in FOREIGN_KEYS:
        if child == name:
            unknown = unknown_references(judged, col, parents[parent], parent_key, "_lost").withColumnRenamed(col, "_ref")
            # Rows without a reference are spread over the tasks of the join by their own id.
            judged = judged.withColumn("_ref", F.coalesce(F.col(col), F.negative(key))).join(unknown, "_ref", "left")
            lost = F.col("_lost").isNotNull() & F.col(col).isNotNull()
            judged = judged.withColumn("reason", F.coalesce("reason", F.when(lost, "foreign_key"))).select(*fields, "reason")
    judged = _keep_first(judged, "primary_key", [key], fields)
    for table, col in UNIQUE_COLUMNS:
        if table == name:
            judged = _keep_first(judged, "unique", [col], fields)
    return judged


def _keep_first(judged: DataFrame, fault: str, shared: list[str], fields: list[str]) -> DataFrame:
    """Mark faultless rows that share a value, but for the first by all columns."""
    order = F.struct(*fields)
    first = (
        judged.where("reason is null").groupBy(*shared).agg(F.min(order).alias("_first"), F.count(F.lit(1)).alias("_n"))
        .where("_n > 1").select(*shared, "_first")
    )
    later = F.col("reason").isNull() & (F.col("_first") != order)
    return judged.join(first, shared, "left").withColumn("reason", F.when(later, fault).otherwise(F.col("reason"))).select(*fields, "reason")
