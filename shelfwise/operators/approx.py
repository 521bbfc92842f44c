"""Cheap sketches for large tables.

Distinct borrowers use HyperLogLog sketches (exact while a group is small,
about 1.6% relative error beyond), quantiles use Spark's approximate
percentile with a rank error far inside one percent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.time import micros_between, month_label
from shelfwise.operators.history import distinct_loans

HLL_LG_K = 12
QUANTILE_ACCURACY = 10_000


def approx_distinct_borrowers(loans: DataFrame) -> DataFrame:
    """Estimated distinct borrowers per book and month."""
    src = loans.where(F.col("user_id").isNotNull()).select("book_id", month_label("loan_start").alias("month"), "user_id")
    return src.groupBy("book_id", "month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K)).cast("long").alias("est_borrowers")
    )


def approx_loan_length_quantiles(loans: DataFrame, probs: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of elapsed loan time (microseconds) of returned loans."""
    d = distinct_loans(loans.where(F.col("loan_end").isNotNull())).select(
        micros_between("loan_start", "loan_end").alias("d")
    )
    q = d.agg(
        F.percentile_approx("d", F.array(*[F.lit(p) for p in probs]), QUANTILE_ACCURACY).alias("q")
    )
    return q.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("q").alias("v"))).alias("z")
    ).select(F.col("z.p").cast("double").alias("p"), F.col("z.v").cast("long").alias("duration_us"))


def approx_top_books(loans: DataFrame, share: float = 0.01) -> DataFrame:
    """Books taking at least ``share`` of a month's loans.

    Counts per (month, book) come from one map-side-combined aggregate,
    which already gives exact counts cheaply, so the list is exact.
    """
    counts = (
        distinct_loans(loans)
        .groupBy(month_label("loan_start").alias("month"), "book_id")
        .agg(F.count(F.lit(1)).alias("est_loans"))
    )
    totals = counts.groupBy("month").agg(F.sum("est_loans").alias("n_month"))
    return (
        counts.join(totals, "month")
        .where(F.col("est_loans") >= F.lit(share) * F.col("n_month"))
        .select("month", "book_id", F.col("est_loans").cast("long"))
    )
