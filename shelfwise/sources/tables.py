"""Scanning stored tables.

A table ``name`` under a root folder lives at ``<root>/<name>.parquet`` (a
single file or a folder of part files).  Tables are read with their declared
schema so that a missing or retyped column fails fast instead of being
inferred; column pruning and filter pushdown then reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from shelfwise.schema import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Scan one table; known tables get their declared schema."""
    declared = schema if schema is not None else SCHEMAS.get(name)
    if declared is None:
        return spark.read.parquet(table_path(root, name))
    # Partition folders (such as a start month) add columns; keep the declared ones.
    return spark.read.schema(declared).parquet(table_path(root, name)).select(*declared.fieldNames())


def load_tables(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {name: load_table(spark, root, name) for name in names}


def read_if_stored(spark: SparkSession, path: str, schema: StructType | str, table: str | None = None) -> DataFrame:
    """A Parquet folder that may not have been written yet: then it is empty.

    ``path`` may be a pattern for some partitions of the folder ``table``.
    """
    try:
        reader = spark.read.schema(schema)
        return (reader.option("basePath", table) if table else reader).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def table_from_rows(spark: SparkSession, name: str, rows: Sequence) -> DataFrame:
    """A typed table from literal rows (tuples or dicts) of a known table."""
    return spark.createDataFrame(list(rows), SCHEMAS[name])
