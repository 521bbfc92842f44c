"""Cleaning and numbering the raw catalogue export.

The export has a meaningful row order (``src_ord``): the first copy of a
title wins, the first n books are kept, and ids follow export order.  Every
step here is a function of ``src_ord`` rather than of physical row order, so
results do not change with partitioning or file layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.config import MISSING_AUTHOR_MARKERS
from shelfwise.session import cut_lineage


def missing_author(author: Column) -> Column:
    """True when the export left the author out (NULL, empty or "NA")."""
    return author.isNull() | author.isin(*MISSING_AUTHOR_MARKERS)


def drop_missing_authors(raw: DataFrame) -> DataFrame:
    """Keep export rows that name an author; blank-padded names are authors."""
    return raw.where(~missing_author(F.col("author")))


def dedupe_titles(raw: DataFrame, order_col: str = "src_ord") -> DataFrame:
    """Keep the first row (lowest ``order_col``) of each exact title.

    A per-title minimum over a struct led by the order column is a partial
    (map-side) aggregation, so a title repeated millions of times is reduced
    before the shuffle instead of landing whole in one task.
    """
    cols = raw.columns
    rest = [c for c in cols if c != order_col]
    first = raw.groupBy("title").agg(F.min(F.struct(order_col, *rest)).alias("_row"))
    return first.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def _order_list(order_by: str | Sequence[str]) -> list[str]:
    return [order_by] if isinstance(order_by, str) else list(order_by)


def assign_ids(
    df: DataFrame,
    id_col: str,
    order_by: str | Sequence[str],
    start: int = 1,
    n_partitions: int | None = None,
) -> DataFrame:
    """Gap-free ids ``start, start+1, ...`` in the order of ``order_by``.

    A global ``row_number`` would run in one task.  Instead the rows are
    range-partitioned and sorted, each partition counts its own rows, and an
    offset per partition (one small row each, broadcast) makes the numbering
    global.  The numbered rows are checkpointed, so offsets and rows come from
    one computation.  The result depends only on the order columns.
    """
    order = _order_list(order_by)
    ranged = df.repartitionByRange(*([n_partitions] if n_partitions else []), *order).sortWithinPartitions(*order)
    # The upper bits of this number are the partition, the lower 33 bits the row in it.
    placed = cut_lineage(ranged.withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", 33)
    counts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")
    offsets = counts.select("_part", before.alias("_before"))
    row = F.col("_place").bitwiseAND((1 << 33) - 1)
    return (
        placed.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (row + F.col("_before") + F.lit(start)).cast("long"))
        .drop("_part", "_place", "_before")
    )


def first_n(raw: DataFrame, n: int | None = 300, order_col: str = "src_ord") -> DataFrame:
    """The ``n`` rows with the lowest ``order_col``, or every row if ``n`` is None."""
    return raw if n is None else raw.orderBy(order_col).limit(n)


def extract_categories(raw: DataFrame, order_col: str = "src_ord") -> DataFrame:
    """Distinct non-NULL category names numbered 1.. by first appearance."""
    firsts = (
        raw.where(F.col("category_name").isNotNull())
        .groupBy("category_name")
        .agg(F.min(order_col).alias("_first"))
    )
    return assign_ids(firsts, "category_id", "_first").select("category_id", "category_name")


def assign_library(df: DataFrame, n_libraries: int, seed: int = 7, key: str = "src_ord") -> DataFrame:
    """Spread rows over branches ``1..n_libraries`` evenly and repeatably.

    The branch is a pure function of the key and the seed: consecutive keys
    cycle through the branches from a seeded starting point, so a run of
    export positions is split exactly evenly and no other row matters.
    """
    if n_libraries <= 0:
        raise ValueError("n_libraries must be positive")
    return df.withColumn(
        "library_id", (F.pmod(F.col(key) + F.lit(seed), F.lit(n_libraries)) + 1).cast("long")
    )


def stand_in_quantity(key: Column, seed: int = 20150101, low: int = 3, high: int = 10) -> Column:
    """A repeatable copy count in ``low..high`` derived from a key.

    Used when the export carries no stock figures: a multiplicative mix of
    the key and the seed, reduced into the range.
    """
    return (F.pmod(key * F.lit(7919) + F.lit(seed), F.lit(high - low + 1)) + low).cast("int")


def encode_categories(raw: DataFrame, categories: DataFrame) -> DataFrame:
    """Swap the category name for its id by exact match (NULL if none)."""
    ids = categories.select("category_name", "category_id")
    return raw.join(ids, "category_name", "left").drop("category_name")


def attach_stock(books: DataFrame, stock: DataFrame) -> DataFrame:
    """Add each book's copy count from a ``(book_id, total_quantity)`` table."""
    return books.join(stock.select("book_id", "total_quantity"), "book_id", "left")


def rebase_ids(df: DataFrame, offset: int = 1) -> DataFrame:
    """Shift every ``*_id`` column by ``offset`` (0-based to 1-based); NULL stays."""
    return df.withColumns({c: F.col(c) + F.lit(offset) for c in df.columns if c.endswith("_id")})


def next_ids(existing: DataFrame, batch: DataFrame, id_col: str, order_by: str | Sequence[str]) -> DataFrame:
    """Number ``batch`` after the largest id in ``existing``, as a serial key does.

    Only the maximum (one value) comes back to the driver.  Batches must be
    numbered one writer at a time, as with any sequence.
    """
    top = existing.agg(F.max(id_col)).first()[0]
    return assign_ids(batch, id_col, order_by, start=(top or 0) + 1)


def prepare_catalog(
    raw: DataFrame,
    n_libraries: int,
    max_books: int | None = 300,
    seed: int = 7,
    stock: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Raw export to ``(books, categories)``.

    Steps, in order: drop rows without author or category, keep the first
    row of each title, keep the first ``max_books``, number books by export
    order, spread them over branches, attach copies (from ``stock`` or a
    repeatable stand-in), and number categories by first appearance among
    the kept books.
    """
    kept = drop_missing_authors(raw).where(F.col("category_name").isNotNull())
    kept = first_n(dedupe_titles(kept), max_books)
    books = assign_ids(kept, "book_id", "src_ord")
    books = assign_library(books, n_libraries, seed, key="book_id")
    if stock is not None:
        books = attach_stock(books, stock)
    else:
        books = books.withColumn("total_quantity", stand_in_quantity(F.col("book_id")))
    categories = extract_categories(books)
    books = encode_categories(books, categories).select(
        "book_id", "title", "author", "category_id", "library_id", "total_quantity"
    )
    return books, categories


def new_titles(
    feed: DataFrame, books: DataFrame, categories: DataFrame, libraries: DataFrame, seed: int = 7
) -> tuple[DataFrame, DataFrame]:
    """``(books, categories)`` that an export adds to a stored catalogue, numbered after the stored rows.

    Rows without author or category are dropped, and the first row of each title
    not stored yet is a new book.  Titles and names compare exactly.  New category
    names are numbered by first appearance among the new books.  New books are
    dealt evenly over the branches in ``libraries`` and get a stand-in quantity.
    """
    known = books.select("title").where("title is not null").distinct()
    fresh = dedupe_titles(drop_missing_authors(feed).where("category_name is not null and title is not null")).join(known, "title", "left_anti")
    numbered = cut_lineage(next_ids(books, fresh, "book_id", "src_ord"))
    # A stored name that stands twice keeps its first id.
    names = categories.groupBy("category_name").agg(F.min("category_id").alias("category_id"))
    firsts = numbered.groupBy("category_name").agg(F.min("src_ord").alias("first")).join(names, "category_name", "left_anti")
    added = next_ids(categories, firsts, "category_id", "first").select("category_id", "category_name")
    places = assign_ids(libraries.select("library_id").distinct(), "place", "library_id", start=0)
    n_libraries = places.count()
    dealt = numbered.withColumns({
        "place": F.pmod(F.col("book_id") + F.lit(seed), F.lit(n_libraries)), "total_quantity": stand_in_quantity(F.col("book_id")),
    }).join(places, "place")
    return encode_categories(dealt, names.unionByName(added.select(names.columns))).select(
        "book_id", "title", "author", "category_id", "library_id", "total_quantity"
    ), added
