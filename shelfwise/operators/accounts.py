"""Borrowers with several accounts: which account stays, and what moves to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accounts_to_merge(users: DataFrame) -> DataFrame:
    """``(user_id, kept_user_id)`` for each account whose email belongs to an earlier account too.

    Emails are compared in lower case without white space around them; missing and
    blank ones match no other.  The lowest ``user_id`` stays.
    """
    email = F.lower(F.regexp_replace("email", r"(?U)^\s+|\s+$", ""))
    accounts = users.select("user_id", email.alias("address")).where("user_id is not null and address != ''")
    kept = accounts.groupBy("address").agg(F.min("user_id").alias("kept_user_id"), F.max("user_id").alias("last")).where("last > kept_user_id")
    return accounts.join(kept, "address").where("user_id > kept_user_id").select("user_id", "kept_user_id").distinct()


def move_to_kept(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """Loans or holds with the merged accounts' ids replaced; every other row and column stays as it is."""
    moved = rows.join(merged, "user_id", "left").withColumn("user_id", F.coalesce("kept_user_id", "user_id"))
    return moved.select(*rows.columns)


def merged_accounts(merged: DataFrame, loans: DataFrame, queues: DataFrame) -> DataFrame:
    """``merged`` with the number of loans and holds that each account had."""
    n_loans = loans.join(merged, "user_id", "left_semi").groupBy("user_id").agg(F.count_distinct("loan_id").alias("n_loans"))
    n_holds = queues.join(merged, "user_id", "left_semi").groupBy("user_id").agg(F.count(F.lit(1)).alias("n_holds"))
    return merged.join(n_loans, "user_id", "left").join(n_holds, "user_id", "left").select(
        "user_id", "kept_user_id", F.coalesce("n_loans", F.lit(0)).alias("n_loans"), F.coalesce("n_holds", F.lit(0)).alias("n_holds"))
