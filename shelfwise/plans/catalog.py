"""Catalogue and raw-history preparation jobs (no writes)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import time as tf
from shelfwise.operators import catalog, titles
from shelfwise.sources.tables import load_table


def drop_missing_authors(spark: SparkSession, root: str) -> DataFrame:
    return catalog.drop_missing_authors(load_table(spark, root, "catalog_feed"))


def dedupe_titles(spark: SparkSession, root: str) -> DataFrame:
    return catalog.dedupe_titles(load_table(spark, root, "catalog_feed"))


def first_n_books(spark: SparkSession, root: str, n: int | None = 300) -> DataFrame:
    return catalog.first_n(load_table(spark, root, "catalog_feed"), n)


def extract_categories(spark: SparkSession, root: str) -> DataFrame:
    return catalog.extract_categories(load_table(spark, root, "catalog_feed"))


def assign_library(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    n = load_table(spark, root, "libraries").count()
    feed = load_table(spark, root, "catalog_feed").select("src_ord")
    return catalog.assign_library(feed, n, seed)


def encode_categories(spark: SparkSession, root: str) -> DataFrame:
    feed = load_table(spark, root, "catalog_feed").select("src_ord", "title", "author", "category_name")
    return catalog.encode_categories(feed, load_table(spark, root, "categories")).select(
        "src_ord", "title", "author", "category_id"
    )


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    feed = load_table(spark, root, "catalog_feed").select("src_ord")
    return catalog.assign_ids(feed, "book_id", "src_ord")


def rebase_ids(spark: SparkSession, root: str) -> DataFrame:
    return catalog.rebase_ids(load_table(spark, root, "loan_hours"))


def hours_to_timestamp(spark: SparkSession, root: str) -> DataFrame:
    raw = load_table(spark, root, "loan_hours")
    return raw.select(
        "seq", tf.hours_to_timestamp("loan_start").alias("loan_start"), tf.hours_to_timestamp("loan_end").alias("loan_end")
    )


def capped_loan_end(spark: SparkSession, root: str) -> DataFrame:
    raw = load_table(spark, root, "loan_hours")
    start = tf.hours_to_timestamp("loan_start")
    return raw.select("seq", start.alias("loan_start"), tf.capped_end(start, "loan_start", "loan_end").alias("loan_end"))


def next_ids(spark: SparkSession, root: str) -> DataFrame:
    stored = load_table(spark, root, "loans")
    batch = load_table(spark, root, "loan_hours").select("seq")
    return catalog.next_ids(stored, batch, "loan_id", "seq").select("seq", F.col("loan_id"))


def title_variants(spark: SparkSession, root: str) -> DataFrame:
    return titles.title_variants(load_table(spark, root, "catalog_feed"))
