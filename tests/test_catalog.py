"""Catalogue preparation against plain SQL, plus ordering properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import catalog
from shelfwise.operators import catalog_sql as S
from shelfwise.plans import catalog as P
from shelfwise.plans import loading as L
from shelfwise.sources.tables import load_table
from tests.compare import assert_columns, assert_same, rows_of

FEED = "src_ord bigint, title string, author string, category_name string, stars double, reviews bigint"

CASES = [
    ("drop_missing_authors", FEED),
    ("dedupe_titles", FEED),
    ("first_n_books", FEED),
    ("extract_categories", "category_id bigint, category_name string"),
    ("assign_library", "src_ord bigint, library_id bigint"),
    ("encode_categories", "src_ord bigint, title string, author string, category_id bigint"),
    ("assign_ids", "src_ord bigint, book_id bigint"),
    ("rebase_ids", "seq bigint, user_id bigint, book_id bigint, loan_start double, loan_end double, queue_id bigint"),
    ("hours_to_timestamp", "seq bigint, loan_start timestamp_ntz, loan_end timestamp_ntz"),
    ("capped_loan_end", "seq bigint, loan_start timestamp_ntz, loan_end timestamp_ntz"),
    ("next_ids", "seq bigint, loan_id bigint"),
]


@pytest.mark.parametrize("name,columns", CASES, ids=[c[0] for c in CASES])
def test_catalog_matches_sql(spark, root, duck, name, columns):
    df = getattr(P, name)(spark, root)
    assert_columns(df, columns)
    assert_same(df, duck, getattr(S, name.upper() + "_SQL"))


def test_load_catalog(spark, root, duck, tmp_path):
    df = L.load_catalog(spark, root, out=str(tmp_path))
    assert_columns(df, "book_id bigint, title string, author string, category_id bigint, "
                       "library_id bigint, total_quantity int")
    assert_same(df, duck, S.LOAD_CATALOG_SQL)
    cats = load_table(spark, str(tmp_path), "categories")
    assert cats.count() == df.select("category_id").distinct().count()


def test_load_history(spark, root, duck, tmp_path):
    df = L.load_history(spark, root, out=str(tmp_path))
    assert_columns(df, "loan_id bigint, book_id bigint, user_id bigint, queue_id bigint, "
                       "loan_start timestamp_ntz, loan_due timestamp_ntz, loan_end timestamp_ntz")
    assert_same(df, duck, S.LOAD_HISTORY_SQL)
    holds = load_table(spark, str(tmp_path), "queues")
    assert holds.where(F.col("queue_start") > F.lit("2015-11-25 00:00:00").cast("timestamp_ntz")).count() == 0


def test_ids_do_not_depend_on_partitioning(spark, root):
    feed = load_table(spark, root, "catalog_feed").select("src_ord")
    a = rows_of(catalog.assign_ids(feed, "book_id", "src_ord", n_partitions=1))
    b = rows_of(catalog.assign_ids(feed.repartition(13), "book_id", "src_ord", n_partitions=2000))
    assert a == b
    ids = sorted(r[1] for r in a.elements())
    assert ids == list(range(1, len(ids) + 1))


def test_first_n_large_cut_matches_top_k(spark, root):
    feed = load_table(spark, root, "catalog_feed")
    small = rows_of(catalog.first_n(feed, 120))
    numbered = rows_of(catalog.assign_ids(feed, "_rank", "src_ord").where("_rank <= 120").drop("_rank"))
    assert small == numbered


def test_assign_library_is_even_and_repeatable(spark, root):
    feed = load_table(spark, root, "catalog_feed").select("src_ord")
    a = catalog.assign_library(feed, 12, seed=3)
    counts = [r[1] for r in a.groupBy("library_id").count().collect()]
    n = feed.count()
    assert len(counts) == 12 and all(0.8 * n / 12 <= c <= 1.2 * n / 12 for c in counts)
    again = catalog.assign_library(feed.where("src_ord % 2 = 0"), 12, seed=3)
    assert rows_of(again) <= rows_of(a)
