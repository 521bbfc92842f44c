"""Report jobs over the tables stored under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.config import AS_OF, FIRST_DAY, LAST_DAY
from shelfwise.operators import approx, readers, reports
from shelfwise.sources.tables import load_table


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, root, n) for n in names]


def count_loans(spark: SparkSession, root: str) -> DataFrame:
    return reports.count_loans(*_t(spark, root, "loans"))


def count_holds(spark: SparkSession, root: str) -> DataFrame:
    return reports.count_holds(*_t(spark, root, "queues"))


def count_users(spark: SparkSession, root: str) -> DataFrame:
    return reports.count_users(*_t(spark, root, "users"))


def count_books(spark: SparkSession, root: str) -> DataFrame:
    return reports.count_books(*_t(spark, root, "books"))


def count_categories(spark: SparkSession, root: str) -> DataFrame:
    return reports.count_categories(*_t(spark, root, "categories"))


def count_lending_days(spark: SparkSession, root: str) -> DataFrame:
    return reports.count_lending_days(*_t(spark, root, "loans"))


def count_authors(spark: SparkSession, root: str) -> DataFrame:
    return reports.count_authors(*_t(spark, root, "books"))


def top_categories(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return reports.top_categories(*_t(spark, root, "loans", "books", "categories"), k=k)


def top_authors(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return reports.top_authors(*_t(spark, root, "loans", "books"), k=k)


def loan_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.loan_duration_stats(*_t(spark, root, "loans"))


def loan_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    return reports.loan_length_histogram(*_t(spark, root, "loans"))


def monthly_top_book(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_top_book(*_t(spark, root, "loans", "books"))


def monthly_top_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_top_category(*_t(spark, root, "loans", "books", "categories"))


def largest_categories(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return reports.largest_categories(*_t(spark, root, "books", "categories"), k=k)


def longest_borrowed_books(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return reports.longest_borrowed_books(*_t(spark, root, "loans", "books"), k=k)


def hold_wait_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.hold_wait_stats(*_t(spark, root, "queues"))


def hold_wait_by_book(spark: SparkSession, root: str) -> DataFrame:
    return reports.hold_wait_by_book(*_t(spark, root, "queues"))


def overdue_loans(spark: SparkSession, root: str, at: str = AS_OF) -> DataFrame:
    return reports.overdue_loans(*_t(spark, root, "loans", "users", "books"), at=at)


def never_borrowed_books(spark: SparkSession, root: str) -> DataFrame:
    return reports.never_borrowed_books(*_t(spark, root, "books", "loans"))


def duplicate_titles(spark: SparkSession, root: str) -> DataFrame:
    return reports.duplicate_titles(*_t(spark, root, "books"))


def book_popularity(spark: SparkSession, root: str) -> DataFrame:
    return reports.book_popularity(*_t(spark, root, "books", "loans", "queues"))


def borrower_activity(spark: SparkSession, root: str) -> DataFrame:
    return reports.borrower_activity(*_t(spark, root, "users", "loans", "queues", "requests"))


def borrower_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return reports.borrower_cohorts(*_t(spark, root, "loans"))


def branch_stock_summary(spark: SparkSession, root: str, at: str = AS_OF) -> DataFrame:
    return reports.branch_stock_summary(*_t(spark, root, "libraries", "books", "loans"), at=at)


def monthly_branch_activity(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_branch_activity(*_t(spark, root, "loans", "queues", "books", "libraries"))


def daily_open_loans(spark: SparkSession, root: str, first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    return reports.daily_open_loans(*_t(spark, root, "loans"), first_day=first_day, last_day=last_day)


def approx_distinct_borrowers(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_borrowers(*_t(spark, root, "loans"))


def approx_loan_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_loan_length_quantiles(*_t(spark, root, "loans"))


def approx_top_books(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_books(*_t(spark, root, "loans"))


def overdue_by_borrower(spark: SparkSession, root: str, at: str = AS_OF) -> DataFrame:
    return reports.overdue_by_borrower(*_t(spark, root, "loans", "users"), at=at)


def hold_service_by_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.hold_service_by_category(*_t(spark, root, "queues", "loans", "books", "categories"))


def branch_utilization_daily(
    spark: SparkSession, root: str, first_day: str = FIRST_DAY, last_day: str = LAST_DAY
) -> DataFrame:
    return reports.branch_utilization_daily(
        *_t(spark, root, "loans", "books", "libraries"), first_day=first_day, last_day=last_day
    )


def also_borrowed_books(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return readers.also_borrowed(*_t(spark, root, "loans", "users"), k=k)
