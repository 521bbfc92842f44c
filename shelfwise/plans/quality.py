"""Validation jobs over the six stored tables under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import quality
from shelfwise.sources.tables import load_tables

SIX = ("libraries", "categories", "books", "users", "queues", "loans")


def _six(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return load_tables(spark, root, SIX)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(_six(spark, root))


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_primary_keys(_six(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(_six(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_foreign_keys(_six(spark, root))


def check_row_rules(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_row_rules(_six(spark, root))


def check_lengths(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_lengths(_six(spark, root))


def validate_library(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_library(_six(spark, root))
