"""Writing the library tables.

A stored library is a database of Spark's catalogue with the six tables as
external Parquet tables, so any Spark reader uses them by name.  Each load and
each batch is written to a folder of its own first and then made a partition of
its tables, which changes the catalogue only.  Nothing half written is ever
seen, a load or batch can be repeated, and no file is deleted.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.schema import LIBRARY_TABLES, SCHEMAS
from shelfwise.sources.tables import load_table, table_path

# Partition of the rows that a library was loaded with; later batches have partitions of their own.
FIRST_BATCH = "first"


def write_table(df: DataFrame, root: str, name: str, mode: str = "append") -> None:
    """Write one table under ``root``."""
    df.write.mode(mode).parquet(table_path(root, name))


def create_empty_tables(spark: SparkSession, root: str) -> None:
    """Create the six tables, empty, with their declared schemas.

    Fails if a table already exists under ``root``: the library never deletes
    stored data, so a fresh load goes to a fresh folder.
    """
    for name in LIBRARY_TABLES:
        write_table(spark.createDataFrame([], SCHEMAS[name]), root, name, mode="errorifexists")


def _declared(name: str, df: DataFrame) -> DataFrame:
    """The declared columns in their order and types, so a stray column or a widened type never reaches disk."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name]])


def append_tables(tables: Mapping[str, DataFrame], root: str) -> None:
    """Append the given library tables under ``root``, parents first."""
    for name in LIBRARY_TABLES:
        if name in tables:
            write_table(_declared(name, tables[name]), root, name, mode="append")


def _write_batch(tables: Mapping[str, DataFrame], folder: str) -> dict[str, str]:
    paths = {}
    for name in LIBRARY_TABLES:
        if name in tables:
            paths[name] = table_path(f"{folder.rstrip('/')}/{uuid.uuid4().hex}", name)
            _declared(name, tables[name]).write.parquet(paths[name])
    return paths


def _point_to(spark: SparkSession, database: str, name: str, batch: str, path: str) -> None:
    place = f"partition (batch = '{batch}')"
    # A batch that is already there is pointed to its new rows.
    spark.sql(f"alter table {database}.{name} add if not exists {place} location '{path}'")
    spark.sql(f"alter table {database}.{name} {place} set location '{path}'")


def _create(spark: SparkSession, paths: Mapping[str, str], folder: str, database: str) -> None:
    """Drop the six tables of ``database`` and create them anew over the Parquet folders in ``paths``.

    The tables are external: dropping them leaves their files alone.
    """
    spark.sql(f"create database if not exists {database} location '{folder.rstrip('/')}/{database}'")
    for name in LIBRARY_TABLES:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SCHEMAS[name])
        spark.sql(f"drop table if exists {database}.{name}")
        spark.sql(f"create table {database}.{name} ({columns}, batch string) using parquet partitioned by (batch) "
                  f"location '{folder.rstrip('/')}/{database}/{name}-{uuid.uuid4().hex}'")
        _point_to(spark, database, name, FIRST_BATCH, paths[name])


def _is_flat_folder(df: DataFrame, path: str) -> bool:
    """Whether all files lie directly in ``path``, as a partition of a table needs them."""
    return {posixpath.basename(posixpath.dirname(file)) for file in df.inputFiles()} == {posixpath.basename(path.rstrip("/"))}


def adopt_tables(spark: SparkSession, root: str, folder: str, database: str) -> None:
    """Create ``database`` over the tables under ``root``; only single files and tables with subfolders are copied."""
    paths = {name: table_path(root, name) for name in LIBRARY_TABLES}
    tables = {name: load_table(spark, root, name) for name in LIBRARY_TABLES}
    moved = {name: df for name, df in tables.items() if not _is_flat_folder(df, paths[name])}
    _create(spark, paths | _write_batch(moved, folder), folder, database)


def store_library(tables: Mapping[str, DataFrame], folder: str, database: str) -> None:
    """Replace the six stored tables of ``database`` by ``tables``, whatever they held; files go under ``folder``."""
    spark = next(iter(tables.values())).sparkSession
    _create(spark, _write_batch(tables, folder), folder, database)


def store_batch(tables: Mapping[str, DataFrame], folder: str, database: str, batch: str) -> None:
    """Add rows to some stored tables, parents first; the same ``batch`` again replaces its own rows."""
    for name, path in _write_batch(tables, folder).items():
        _point_to(next(iter(tables.values())).sparkSession, database, name, batch, path)


def is_stored(spark: SparkSession, database: str) -> bool:
    """Whether ``database`` has all six tables."""
    return all(spark.catalog.tableExists(f"{database}.{name}") for name in LIBRARY_TABLES)


def read_stored(spark: SparkSession, database: str, name: str, without_batch: str | None = None) -> DataFrame:
    """The rows of a stored table, perhaps without those of one batch."""
    rows = spark.table(f"{database}.{name}")
    if without_batch is not None:
        rows = rows.where(F.col("batch") != without_batch)
    return rows.select(*SCHEMAS[name].fieldNames())


def export_jdbc(
    tables: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str] | None = None,
    generated_due: bool = False,
) -> dict[str, int]:
    """Append the six tables to a relational database, parents first.

    When the target computes ``loan_due`` itself (a generated column), pass
    ``generated_due=True`` and the column is not sent.  Each table is written
    by Spark's JDBC writer from the executors, one connection per partition.
    Returns the number of rows appended per table.
    """
    props = dict(properties or {})
    counts: dict[str, int] = {}
    for name in LIBRARY_TABLES:
        df = tables[name]
        if name == "loans" and generated_due:
            df = df.drop("loan_due")
        counts[name] = df.count()
        df.write.jdbc(url, name, mode="append", properties=props)
    return counts
