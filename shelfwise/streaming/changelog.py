"""Keyed tables maintained by streaming micro-batches (merge on read).

A streaming aggregation in update mode emits, per micro-batch, the new
value of every key that changed.  Each batch's rows are written to their
own folder ``<table>/batch_id=<n>``; rewriting that folder on a replayed
batch makes the write idempotent, and the query's checkpoint makes the
whole stream exactly-once.  Reading the table keeps, per key, the row from
the latest batch, which is the current value.  Nothing is rewritten per
batch, so the cost of a batch is proportional to the keys it touched, not to
the size of the table.  ``merge_batches`` stores the current rows once in a
while, and readers start from there.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelfwise.sources.tables import read_if_stored

# Merged copies of a table: the last batch in each, and its folder.
_SNAPSHOTS = "upto long, folder string"


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Store one micro-batch's changed rows (idempotent per batch id).

    A batch replayed after a failure rewrites only its own batch folder,
    which this job wrote for the same batch id before.
    """
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def read_latest(
    spark: SparkSession, path: str, keys: Sequence[str], schema: StructType, before_batch: int | None = None, partitions: str = ""
) -> DataFrame:
    """Current rows of a changelog table: per key, the latest batch's row.

    With ``before_batch``, the rows as they were before that batch.  A table
    that no batch has written yet is empty.  ``partitions`` is a pattern for the
    only folders of the table to look at.
    """
    cols = [f.name for f in schema.fields]
    stored = StructType([*schema.fields, StructField("batch_id", LongType(), True)])
    raw = read_if_stored(spark, f"{path}/{partitions}", stored, path) if partitions else read_if_stored(spark, path, stored)
    snapshots = read_if_stored(spark, f"{path}.snapshots", _SNAPSHOTS)
    if before_batch is not None:
        raw, snapshots = raw.where(F.col("batch_id") < before_batch), snapshots.where(F.col("upto") < before_batch)
    merged = snapshots.orderBy(F.desc("upto"), "folder").first()
    if merged is not None:
        snapshot = spark.read.schema(schema).parquet(f"{path}.merged/{merged['folder']}")
        raw = raw.where(F.col("batch_id") > merged["upto"]).unionByName(snapshot.withColumn("batch_id", F.lit(merged["upto"])))
    values = [c for c in cols if c not in keys]
    latest = raw.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*[F.col(k) for k in keys], *[F.col(f"_v.{c}").alias(c) for c in values]).select(*cols)


def merge_batches(spark: SparkSession, path: str, keys: Sequence[str], schema: StructType) -> None:
    """Store the current rows, each key once, so that readers scan them and only later batches.

    The merged rows are listed when they are complete; a merge that stops
    halfway is never read.  Earlier ones stay for readers that still use them.
    """
    batches = read_if_stored(spark, path, StructType([*schema.fields, StructField("batch_id", LongType(), True)]))
    last = batches.agg(F.max("batch_id")).first()[0]
    done = read_if_stored(spark, f"{path}.snapshots", _SNAPSHOTS).agg(F.max("upto")).first()[0]
    if last is None or last == done:
        return
    folder = uuid.uuid4().hex
    read_latest(spark, path, keys, schema, before_batch=last + 1).write.parquet(f"{path}.merged/{folder}")
    spark.createDataFrame([(last, folder)], _SNAPSHOTS).coalesce(1).write.mode("append").parquet(f"{path}.snapshots")


def compact(spark: SparkSession, path: str, keys: Sequence[str], schema: StructType, out: str) -> DataFrame:
    """Write the current rows of a changelog table as a plain table at ``out``.

    Readers of a long-running job can then scan one snapshot instead of
    resolving every batch; the changelog itself is left untouched, so the
    stream keeps appending while the snapshot is taken.  ``out`` must not
    exist yet.
    """
    read_latest(spark, path, keys, schema).write.mode("errorifexists").parquet(out)
    return spark.read.schema(schema).parquet(out)
