"""Lines that many documents share, kept once: in the last document that has them.

What is known of all lines lies in sorted runs: one row for each distinct line
with its hash, the number of documents and the last document.  Each new batch of
documents adds a run.  When ``FAN_OUT`` runs of a level are there, they are merged
into one run of the next level, so a corpus of n batches has about log n runs
and every row is merged about log n times.  To clean documents, the hashes of
their lines meet the runs in a sorted merge join.

Everything here is a built-in column expression.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.cleaning import let

FAN_OUT = 4
BLANKS = " \t\n\x0b\f\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Shorter lines are never removed.
MIN_CHARS = 20
# A line is removed if so many documents have it.
MIN_DOCS = 3
_HASH = ["line", "check"]


def lines_of(text: Column) -> Column:
    """The lines of a text; a missing or empty one has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _key(line: Column) -> Column:
    """The line without white space at its ends, lower-cased in ASCII."""
    key = F.trim(line, F.lit(BLANKS))
    # Lower-casing all letters is the same, and faster, where all are ASCII.
    return F.when(F.octet_length(key) == F.length(key), F.lower(key)).otherwise(F.translate(key, CAPITALS, CAPITALS.lower()))


def _long_lines(text: Column) -> Column:
    """``array<struct<at, line, check>>``: place and 128-bit hash of each line that is long enough."""
    hashed = lambda key, at: F.struct(
        F.when(F.length(key) >= MIN_CHARS, at).alias("at"), F.xxhash64(key).alias("line"), F.xxhash64(F.lit(1), key).alias("check")
    )
    return F.filter(F.transform(F.transform(lines_of(text), _key), hashed), lambda h: h["at"].isNotNull())


def _merged(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_HASH).agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))


class LineRuns:
    """The runs of a corpus under ``folder``, which all executors share.

    ``levels`` lists the folders of the current runs, lowest level first; pass it
    to a later session to go on from there.  A run is listed when it is complete, so
    what a failed job leaves behind is never read, and its batch can be added again.
    """

    def __init__(self, spark: SparkSession, folder: str, levels: list[list[str]] | None = None):
        self.spark, self.folder, self.levels = spark, folder, levels or []

    def _store(self, rows: DataFrame) -> str:
        path = f"{self.folder}/run-{uuid.uuid4().hex}"
        _merged(rows).sortWithinPartitions(*_HASH).write.parquet(path)
        return path

    def add(self, docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> None:
        """Add a batch of documents; every row counts as one document."""
        hashes = F.transform(_long_lines(F.col(text)), lambda h: F.struct(h["line"], h["check"]))
        first = lambda ordered: F.filter(ordered, lambda h, i: (i == 0) | (F.get(ordered, i - 1) != h))  # of equal ones
        found = let(F.sort_array(hashes), first)
        lines = docs.select(F.col(doc_id).cast("long").alias("last_doc"), F.explode(found).alias("h"))
        run, full = self._store(lines.select("h.*", F.lit(1).cast("long").alias("n_docs"), "last_doc")), 0
        while full < len(self.levels) and len(self.levels[full]) == FAN_OUT - 1:
            run, full = self._store(self.spark.read.parquet(run, *self.levels[full])), full + 1
        higher = self.levels[full:] or [[]]
        self.levels = [[] for _ in range(full)] + [[*higher[0], run], *higher[1:]]

    def repeated(self, min_docs: int = MIN_DOCS) -> DataFrame:
        """``(line, check, last_doc)`` of the lines in at least ``min_docs`` documents."""
        runs = [run for level in self.levels for run in level]
        if not runs:
            return self.spark.createDataFrame([], "line long, check long, last_doc long")
        rows = self.spark.read.parquet(*runs)
        rows = _merged(rows) if len(runs) > 1 else rows
        return rows.where(F.col("n_docs") >= min_docs).select(*_HASH, "last_doc")

    def clean(self, docs: DataFrame, min_docs: int = MIN_DOCS, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
        """``docs`` with ``n_lines``, ``n_dropped`` and ``kept_text``, which lacks lines that a later document keeps.

        A line in at least ``min_docs`` documents stays in the one with the largest
        id (in all rows with that id).  Missing ids count as the smallest, and
        missing texts as empty.
        """
        mark = F.xxhash64(text)  # tells apart rows that share an id
        lines = docs.select(F.col(doc_id).cast("long").alias("doc"), mark.alias("mark"), F.explode(_long_lines(F.col(text))).alias("h"))
        elsewhere = (
            lines.select("doc", "mark", "h.*").join(self.repeated(min_docs), _HASH)
            .where(~F.col("doc").eqNullSafe(F.col("last_doc")))
            .groupBy("doc", "mark").agg(F.collect_set("at").alias("at"))
        )
        same = F.col("d.doc").cast("long").eqNullSafe(F.col("e.doc")) & (F.col("d.mark") == F.col("e.mark"))
        read = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("doc"), mark.alias("mark"), lines_of(F.col(text)).alias("lines"))
        places = F.sequence(F.lit(0), F.size("lines") - 1)
        kept = F.transform(F.array_except(places, "at"), lambda i: F.get("lines", i))
        return read.alias("d").join(elsewhere.alias("e"), same, "left").select(
            "row.*", F.size("lines").cast("long").alias("n_lines"), F.coalesce(F.size("at"), F.lit(0)).cast("long").alias("n_dropped"),
            F.array_join(F.when(F.col("at").isNull(), F.col("lines")).otherwise(kept), "\n").alias("kept_text"),
        )
