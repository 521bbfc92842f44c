"""Reading a raw book catalogue exported as CSV.

Only ``author``, ``title`` and ``category_name`` matter downstream.  The
export is read the way common CSV tools read it: a doubled quote inside a quoted
field is an escaped quote, and the tokens in ``null_tokens`` mean missing.
Each row gets ``src_ord``, its position in the export, because several steps
(first copy of a title, first n books, id numbering) depend on file order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfwise.config import MISSING_AUTHOR_MARKERS
from shelfwise.operators.catalog import assign_ids


def read_catalog_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = ("author", "title", "category_name"),
    order_col: str | None = None,
    null_tokens: Sequence[str] = MISSING_AUTHOR_MARKERS,
    multi_line: bool = False,
) -> DataFrame:
    """Read a headered CSV and return ``src_ord`` plus ``columns``.

    ``order_col`` names a column holding the row's position when the export
    has one; otherwise the position is derived from the file name, the byte
    offset of the split and the row's position inside it, which is stable
    for a given set of files.  ``multi_line`` allows quoted line breaks but
    stops a file from being split across tasks.
    """
    header = spark.read.option("header", True).csv(path).columns
    schema = StructType([StructField(c, StringType(), True) for c in header])
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    wanted = [F.col(f"`{c}`").alias(c) for c in columns]
    nulls = [F.when(F.col(c).isin(*null_tokens), None).otherwise(F.col(c)).alias(c) for c in columns]
    if order_col is not None:
        out = raw.select(F.col(order_col).cast("long").alias("src_ord"), *wanted)
    else:
        positioned = raw.select(
            F.input_file_name().alias("_file"),
            F.input_file_block_start().alias("_block"),
            F.monotonically_increasing_id().alias("_pos"),
            *wanted,
        )
        out = assign_ids(positioned, "src_ord", ["_file", "_block", "_pos"], start=0).drop("_file", "_block", "_pos")
    return out.select("src_ord", *nulls)
