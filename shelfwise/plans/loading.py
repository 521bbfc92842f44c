"""Jobs that build and store library tables.

Outputs go to a folder given by the caller, or to a fresh run folder under
the session's shared checkpoint folder.  Files are only ever created, never
replaced.  Each job validates before it writes, writes parents before
children, and returns what it stored, read back from storage.

A stored library is a database of Spark's catalogue (see ``sources.sinks``).
Jobs that fill or change one take its name; without a name they work on a new
one, which starts from the tables under ``root``.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from shelfwise.config import AS_OF, DEFAULT_POLICY, ORIGIN, Policy
from shelfwise.operators import accounts, catalog, history, quality
from shelfwise.schema import LIBRARY_TABLES, PRIMARY_KEYS, SCHEMAS
from shelfwise.session import cut_lineage, run_folder
from shelfwise.sources.catalog_csv import read_catalog_csv
from shelfwise.sources.sinks import adopt_tables, is_stored, read_stored, store_batch, store_library, write_table
from shelfwise.sources.tables import load_table, load_tables

_LOAD_RESULT = StructType([
    StructField("table_name", StringType(), True),
    StructField("row_count", LongType(), True),
    StructField("violation_count", LongType(), True),
    StructField("written", BooleanType(), True),
])


def _target(spark: SparkSession, out: str | None, job: str) -> str:
    return out if out is not None else run_folder(spark, job)


def _library(spark: SparkSession, root: str, folder: str, database: str | None) -> str:
    """The named stored library; if it isn't there yet, it starts from the tables under ``root``."""
    database = database or _new_name()
    if not is_stored(spark, database):
        adopt_tables(spark, root, folder, database)
    return database


def _new_name() -> str:
    return f"library_{uuid.uuid4().hex}"


def load_catalog(
    spark: SparkSession, root: str, out: str | None = None, max_books: int | None = 300, seed: int = 7
) -> DataFrame:
    """Raw export to stored ``categories`` then ``books``; returns the books."""
    target = _target(spark, out, "load_catalog")
    raw = load_table(spark, root, "catalog_feed")
    n_libraries = load_table(spark, root, "libraries").count()
    books, categories = catalog.prepare_catalog(raw, n_libraries, max_books=max_books, seed=seed)
    write_table(categories, target, "categories", mode="errorifexists")
    write_table(books, target, "books", mode="errorifexists")
    return load_table(spark, target, "books")


def load_history(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    at: str = AS_OF,
    origin: str = ORIGIN,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Raw simulated holds and loans to stored ``queues`` then ``loans``."""
    target = _target(spark, out, "load_history")
    loans, queues = history.load_history(
        load_table(spark, root, "loan_hours"), load_table(spark, root, "hold_hours"), at, origin, policy
    )
    write_table(queues, target, "queues", mode="errorifexists")
    write_table(loans, target, "loans", mode="errorifexists")
    return load_table(spark, target, "loans")


def split_valid_loans(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store loans that pass every rule; quarantine the rest with their reason.

    The flagged rows are checkpointed once so both writes and the returned
    summary come from the same computation.
    """
    target = _target(spark, out, "split_valid_loans")
    t = load_tables(spark, root, ("loans", "books", "users", "queues"))
    flagged = quality.split_valid_loans(t["loans"], t["books"], t["users"], t["queues"])
    flagged = flagged.checkpoint(eager=True)
    loan_cols = [f.name for f in SCHEMAS["loans"]]
    write_table(flagged.where(F.col("valid")).select(*loan_cols), target, "loans", mode="errorifexists")
    flagged.where(~F.col("valid")).select(*loan_cols, "reason").write.mode("errorifexists").parquet(
        f"{target}/loans_quarantine.parquet"
    )
    return flagged.select("loan_id", "valid", "reason")


def build_library_database(spark: SparkSession, root: str, out: str | None = None, database: str | None = None) -> DataFrame:
    """Validate the six tables together and store them as ``database`` only when all pass.

    Validation runs first and only its counts reach the driver.  With no
    violation the six stored tables are dropped and recreated with these rows.
    With any violation nothing is written and they stay as they were.  A load
    can be repeated, also after one that stopped halfway.
    """
    target = _target(spark, out, "build_library_database")
    t = load_tables(spark, root, LIBRARY_TABLES)
    # Row counts and violation counts per table come back in one small job.
    tally = [t[name].select(F.lit(name).alias("table_name"), F.lit(1).alias("r"), F.lit(0).alias("v"))
             for name in LIBRARY_TABLES]
    tally.append(quality.validate_library(t).select("table_name", F.lit(0).alias("r"), F.col("violation_count").alias("v")))
    combined = tally[0]
    for part in tally[1:]:
        combined = combined.unionByName(part)
    totals = {r["table_name"]: r for r in combined.groupBy("table_name").agg(
        F.sum("r").alias("rows"), F.sum("v").alias("violations")).collect()}
    counts = {name: int(totals[name]["rows"]) if name in totals else 0 for name in LIBRARY_TABLES}
    violations = {name: int(totals[name]["violations"]) if name in totals else 0 for name in LIBRARY_TABLES}
    ok = sum(violations.values()) == 0
    if ok:
        store_library(t, target, database or _new_name())
    rows = [Row(name, counts[name], violations[name], ok) for name in LIBRARY_TABLES]
    return spark.createDataFrame(rows, _LOAD_RESULT)


def load_catalog_csv(
    spark: SparkSession, path: str, n_libraries: int, out: str | None = None, max_books: int | None = None, seed: int = 7
) -> DataFrame:
    """A catalogue export in CSV to stored ``categories`` then ``books``; returns the books.

    Texts may hold line breaks.  Records without a title are left out.
    """
    target = _target(spark, out, "load_catalog_csv")
    raw = read_catalog_csv(spark, path, multi_line=True).where(F.col("title").isNotNull())
    books, categories = catalog.prepare_catalog(raw, n_libraries, max_books=max_books, seed=seed)
    write_table(categories, target, "categories", mode="errorifexists")
    write_table(books, target, "books", mode="errorifexists")
    return load_table(spark, target, "books")


def append_history_batch(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    at: str = AS_OF,
    origin: str = ORIGIN,
    policy: Policy = DEFAULT_POLICY,
    database: str | None = None,
    batch: str = "history",
) -> DataFrame:
    """Add the raw holds and loans under ``root`` to the stored library ``database``, all or nothing.

    The batch is numbered after the stored rows and checked against them before
    anything is written.  Returns its loans, each with the first reason against
    it, and whether the batch was accepted.  The same ``batch`` again replaces its
    own rows, so one that stopped halfway can simply be run again.
    """
    target = _target(spark, out, "append_history_batch")
    database = _library(spark, root, target, database)
    books, users, stored_queues, stored_loans = (read_stored(spark, database, n, batch) for n in ("books", "users", "queues", "loans"))
    loans, queues = history.load_history(
        load_table(spark, root, "loan_hours"), load_table(spark, root, "hold_hours"), at, origin, policy
    )
    loans, queues = history.number_batch(loans, queues, stored_loans, stored_queues)
    checked = cut_lineage(quality.check_loan_batch(loans, books, users))
    accepted = (
        checked.where(F.col("reason").isNotNull()).isEmpty()
        and quality.unknown_references(queues, "book_id", books, "book_id", "missing").isEmpty()
        and quality.unknown_references(queues, "user_id", users, "user_id", "missing").isEmpty()
    )
    if accepted:
        store_batch({"queues": queues, "loans": checked}, target, database, batch)
    return checked.withColumn("accepted", F.lit(accepted))


def refresh_catalog(
    spark: SparkSession, root: str, out: str | None = None, seed: int = 7, database: str | None = None, batch: str = "catalog"
) -> DataFrame:
    """Add the titles and categories of the catalogue export under ``root`` that the stored library lacks.

    Stored rows and ids stay as they are.  Returns the new books.  A batch that
    stopped halfway can be run again; give each later export a name of its own.
    """
    target = _target(spark, out, "refresh_catalog")
    database = _library(spark, root, target, database)
    books, categories, libraries = (read_stored(spark, database, n, batch) for n in ("books", "categories", "libraries"))
    new_books, new_categories = catalog.new_titles(load_table(spark, root, "catalog_feed"), books, categories, libraries, seed)
    store_batch({"categories": new_categories, "books": new_books}, target, database, batch)
    return new_books


def repair_library(spark: SparkSession, root: str, out: str | None = None, database: str | None = None) -> DataFrame:
    """Store the rows that can stay as the library ``database`` and the others, with their reason, in quarantine.

    Tables are repaired parents first, each against the parents that stay.  The
    removed rows of a table lie with all columns in ``<out>/quarantine/<name>.parquet``.
    Returns one row for each of them.
    """
    target = _target(spark, out, "repair_library")
    kept: dict[str, DataFrame] = {}
    removed = []
    for name in LIBRARY_TABLES:
        judged = cut_lineage(quality.find_faults(name, load_table(spark, root, name), kept))
        kept[name] = judged.where("reason is null").select(*SCHEMAS[name].fieldNames())
        write_table(judged.where("reason is not null"), f"{target}/quarantine", name, mode="errorifexists")
        removed.append(judged.where("reason is not null").select(
            F.lit(name).alias("table_name"), F.col(PRIMARY_KEYS[name]).alias("row_key"), "reason"))
    broken = quality.validate_library(kept).collect()  # at most one row for each table and rule
    if broken:
        raise RuntimeError(f"repaired tables still break rules: {broken}")
    store_library(kept, target, database or _new_name())
    return reduce(DataFrame.unionByName, removed)


def merge_borrower_accounts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store users, queues and loans under ``out`` with one account for each borrower.

    Returns one row for each account merged away.
    """
    target = _target(spark, out, "merge_borrower_accounts")
    users, loans, queues = (load_table(spark, root, name) for name in ("users", "loans", "queues"))
    merged = cut_lineage(accounts.accounts_to_merge(users))
    write_table(users.join(merged, "user_id", "left_anti").select(*users.columns), target, "users", mode="errorifexists")
    write_table(accounts.move_to_kept(queues, merged), target, "queues", mode="errorifexists")
    write_table(accounts.move_to_kept(loans, merged), target, "loans", mode="errorifexists")
    return accounts.merged_accounts(merged, loans, queues)
