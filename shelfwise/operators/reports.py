"""Reports over the lending tables.

Counts are pushed below joins: loans are first reduced to one row per book
(or per book and month), and only those small aggregates meet the
dimension tables.  Top-k lists use a deterministic tie-break on the group
key so that results are reproducible.  Durations are exact microseconds;
means of microseconds are summed as decimals, never as 64-bit integers.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.config import AS_OF, CANCELLED, FIRST_DAY, LAST_DAY, LOANED, QUEUED
from shelfwise.functions.numeric import decimal_sum, rounded_mean
from shelfwise.functions.time import (
    add_micros,
    calendar_days,
    day_of,
    micros_between,
    month_label,
    ts_literal,
)
from shelfwise.operators.history import distinct_loans, open_at


def _count(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.count_distinct(col).cast("long").alias("n"))


def count_loans(loans: DataFrame) -> DataFrame:
    """Number of loans (distinct ids), open ones included."""
    return _count(loans, "loan_id")


def count_holds(queues: DataFrame) -> DataFrame:
    """Number of holds (distinct ids), waiting ones included."""
    return _count(queues, "queue_id")


def count_users(users: DataFrame) -> DataFrame:
    """Number of registered borrowers."""
    return _count(users, "user_id")


def count_books(books: DataFrame) -> DataFrame:
    """Number of book rows (titles per branch), not copies."""
    return _count(books, "book_id")


def count_categories(categories: DataFrame) -> DataFrame:
    """Number of categories defined."""
    return _count(categories, "category_id")


def count_lending_days(loans: DataFrame) -> DataFrame:
    """Number of calendar dates on which a loan started."""
    return loans.agg(F.count_distinct(day_of("loan_start")).cast("long").alias("n"))


def count_authors(books: DataFrame) -> DataFrame:
    """Number of distinct non-NULL author strings, compared exactly."""
    return _count(books, "author")


def loans_per_book(loans: DataFrame) -> DataFrame:
    """``(book_id, n)``: distinct loans per book, aggregated map-side first."""
    return distinct_loans(loans).groupBy("book_id").agg(F.count(F.lit(1)).alias("n"))


def _top(df: DataFrame, metric: str, key: str, k: int) -> DataFrame:
    return df.orderBy(F.desc(metric), F.asc_nulls_last(key)).limit(k)


def top_categories(loans: DataFrame, books: DataFrame, categories: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` category names with the most loans (NULL for orphans)."""
    per_book = loans_per_book(loans)
    named = (
        per_book.join(books.select("book_id", "category_id"), "book_id", "left")
        .join(categories.select("category_id", "category_name"), "category_id", "left")
        .groupBy("category_name")
        .agg(F.sum("n").cast("long").alias("loan_count"))
    )
    return _top(named, "loan_count", "category_name", k)


def top_authors(loans: DataFrame, books: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` authors whose books were borrowed most (NULL for orphans)."""
    per_book = loans_per_book(loans)
    by_author = (
        per_book.join(books.select("book_id", "author"), "book_id", "left")
        .groupBy("author")
        .agg(F.sum("n").cast("long").alias("loan_count"))
    )
    return _top(by_author, "loan_count", "author", k)


def returned_loans(loans: DataFrame) -> DataFrame:
    """Distinct loans that have been returned."""
    return distinct_loans(loans.where(F.col("loan_end").isNotNull()))


def loan_duration_stats(loans: DataFrame) -> DataFrame:
    """Mean, min and max loan length in calendar days over returned loans."""
    days = returned_loans(loans).select(calendar_days("loan_start", "loan_end").alias("d"))
    return days.agg(
        F.avg("d").cast("double").alias("avg_days"),
        F.min("d").cast("int").alias("min_days"),
        F.max("d").cast("int").alias("max_days"),
    )


def loan_length_histogram(loans: DataFrame) -> DataFrame:
    """Returned loans per whole calendar days borrowed, with their share."""
    days = returned_loans(loans).select(calendar_days("loan_start", "loan_end").cast("int").alias("days"))
    hist = days.groupBy("days").agg(F.count(F.lit(1)).alias("n_loans"))
    # One row per distinct day count: a tiny frame, so a global window is cheap.
    total = F.sum("n_loans").over(Window.partitionBy())
    return hist.select("days", "n_loans", (F.col("n_loans") / total).cast("double").alias("share"))


def monthly_book_counts(loans: DataFrame) -> DataFrame:
    """``(month, book_id, n)``: distinct loans started per month and book."""
    return (
        distinct_loans(loans)
        .groupBy(month_label("loan_start").alias("month"), "book_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def monthly_top_book(loans: DataFrame, books: DataFrame) -> DataFrame:
    """Per month, the book with most loans started; the higher id wins ties.

    The winner is a per-month maximum of ``(count, book_id)``, an ordinary
    aggregate rather than a ranked window.
    """
    counts = monthly_book_counts(loans)
    best = counts.groupBy("month").agg(F.max(F.struct("n", "book_id")).alias("w"))
    winners = best.select("month", F.col("w.book_id").alias("book_id"), F.col("w.n").alias("loan_count"))
    return winners.join(books.select("book_id", "title"), "book_id", "left").select(
        "month", "title", F.col("loan_count").cast("long")
    )


def monthly_top_category(loans: DataFrame, books: DataFrame, categories: DataFrame) -> DataFrame:
    """Per month, the category with most loans started.

    Ties go to loans whose book is unknown (NULL category) first, then to
    the highest category id.
    """
    counts = monthly_book_counts(loans)
    by_cat = (
        counts.join(books.select("book_id", "category_id"), "book_id", "left")
        .groupBy("month", "category_id")
        .agg(F.sum("n").alias("n"))
    )
    ranked = by_cat.select(
        "month",
        F.struct(
            F.col("n"),
            F.when(F.col("category_id").isNull(), 1).otherwise(0).alias("is_null"),
            F.col("category_id"),
        ).alias("k"),
    )
    best = ranked.groupBy("month").agg(F.max("k").alias("w"))
    winners = best.select("month", F.col("w.category_id").alias("category_id"), F.col("w.n").alias("loan_count"))
    return winners.join(categories.select("category_id", "category_name"), "category_id", "left").select(
        "month", "category_name", F.col("loan_count").cast("long")
    )


def largest_categories(books: DataFrame, categories: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` category names holding the most book rows."""
    counts = (
        books.select("category_id")
        .join(categories.select("category_id", "category_name"), "category_id", "left")
        .groupBy("category_name")
        .agg(F.count(F.lit(1)).alias("book_count"))
    )
    return _top(counts, "book_count", "category_name", k)


def longest_borrowed_books(loans: DataFrame, books: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` books with the longest mean elapsed time over returned loans."""
    d = returned_loans(loans).select("book_id", micros_between("loan_start", "loan_end").alias("d"))
    means = d.groupBy("book_id").agg(
        rounded_mean(decimal_sum(F.col("d")), F.count(F.lit(1))).alias("avg_duration_us")
    )
    top = means.orderBy(F.desc("avg_duration_us"), F.asc_nulls_last("book_id")).limit(k)
    return top.join(books.select("book_id", "title", "author"), "book_id", "left").select(
        "title", "author", "avg_duration_us"
    )


def hold_wait_stats(queues: DataFrame) -> DataFrame:
    """Mean, min and max wait of finished holds in microseconds."""
    w = queues.where(F.col("queue_end").isNotNull()).select(micros_between("queue_start", "queue_end").alias("w"))
    return w.agg(
        rounded_mean(decimal_sum(F.col("w")), F.count(F.lit(1))).alias("avg_wait_us"),
        F.min("w").alias("min_wait_us"),
        F.max("w").alias("max_wait_us"),
    )


def hold_wait_by_book(queues: DataFrame) -> DataFrame:
    """Per book: finished and open holds, mean and longest finished wait."""
    w = queues.select("book_id", "queue_end", micros_between("queue_start", "queue_end").alias("w"))
    finished = F.col("queue_end").isNotNull()
    agg = w.groupBy("book_id").agg(
        F.count(F.when(finished, 1)).alias("n_finished"),
        F.count(F.when(~finished, 1)).alias("n_open"),
        rounded_mean(decimal_sum(F.col("w")), F.count(F.when(finished, 1))).alias("avg_wait_us"),
        F.max("w").alias("max_wait_us"),
    )
    return agg.where(F.col("n_finished") > 0).select(
        "book_id", "n_finished", "n_open", "avg_wait_us", "max_wait_us"
    )


def overdue_loans(loans: DataFrame, users: DataFrame, books: DataFrame, at: str | _dt.datetime = AS_OF) -> DataFrame:
    """Loans out at ``at`` whose due instant has passed, with contact details."""
    t = ts_literal(at)
    out = distinct_loans(
        loans.where(open_at(F.col("loan_start"), F.col("loan_end"), t) & (F.col("loan_due") < t))
    )
    return (
        out.select("loan_id", "user_id", "book_id", "loan_due")
        .join(users.select("user_id", "email"), "user_id", "left")
        .join(books.select("book_id", "title"), "book_id", "left")
        .select(
            "loan_id", "user_id", "email", "book_id", "title", "loan_due",
            micros_between(F.col("loan_due"), t).alias("overdue_us"),
        )
    )


def never_borrowed_books(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Catalogue rows that no loan references (holds do not count)."""
    used = loans.select("book_id").where(F.col("book_id").isNotNull()).distinct()
    return books.join(used, "book_id", "left_anti").select("book_id", "title", "library_id", "total_quantity")


def duplicate_titles(books: DataFrame) -> DataFrame:
    """Titles stored as two or more book rows, with their spread and copies."""
    g = books.groupBy("title").agg(
        F.count(F.lit(1)).alias("n_books"),
        F.count_distinct("library_id").alias("n_libraries"),
        F.sum(F.col("total_quantity").cast("long")).alias("total_copies"),
        F.count_distinct("author").alias("authors"),
    )
    return g.where(F.col("n_books") >= 2).select(
        "title",
        F.col("n_books").cast("long"),
        F.col("n_libraries").cast("long"),
        F.col("total_copies").cast("long"),
        F.col("authors").cast("long"),
    )


def book_popularity(books: DataFrame, loans: DataFrame, queues: DataFrame) -> DataFrame:
    """Every book with loan and hold counts and its competition rank by loans.

    The rank of a loan count is one plus the number of books with a higher
    count.  It is computed on the histogram of counts (one row per distinct
    count, a small table) and joined back, instead of a global window that
    would sort every book in one task.
    """
    n_loans = loans_per_book(loans).withColumnRenamed("n", "n_loans")
    n_holds = queues.groupBy("book_id").agg(F.count_distinct("queue_id").alias("n_holds"))
    per_book = (
        books.select("book_id", "title")
        .join(n_loans, "book_id", "left")
        .join(n_holds, "book_id", "left")
        .select(
            "book_id",
            "title",
            F.coalesce("n_loans", F.lit(0)).cast("long").alias("n_loans"),
            F.coalesce("n_holds", F.lit(0)).cast("long").alias("n_holds"),
        )
    )
    hist = per_book.groupBy("n_loans").agg(F.count(F.lit(1)).alias("_books"))
    higher = Window.orderBy(F.desc("n_loans")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        "n_loans", (F.coalesce(F.sum("_books").over(higher), F.lit(0)) + 1).cast("long").alias("loan_rank")
    )
    return per_book.join(ranks, "n_loans").select("book_id", "title", "n_loans", "n_holds", "loan_rank")


def borrower_activity(users: DataFrame, loans: DataFrame, queues: DataFrame, requests: DataFrame) -> DataFrame:
    """Per registered borrower: loans, holds, requests, time borrowed, first and last loan."""
    d = distinct_loans(loans).where(F.col("user_id").isNotNull())
    loan_stats = d.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_loans"),
        F.sum(micros_between("loan_start", "loan_end")).alias("borrowed_us"),
        F.min("loan_start").alias("first_loan"),
        F.max("loan_start").alias("last_loan"),
    )
    holds = queues.groupBy("user_id").agg(F.count_distinct("queue_id").alias("n_holds"))
    reqs = requests.groupBy("user_id").agg(F.count_distinct("request_id").alias("n_requests"))
    return (
        users.select("user_id")
        .join(loan_stats, "user_id", "left")
        .join(holds, "user_id", "left")
        .join(reqs, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("n_loans", F.lit(0)).cast("long").alias("n_loans"),
            F.coalesce("n_holds", F.lit(0)).cast("long").alias("n_holds"),
            F.coalesce("n_requests", F.lit(0)).cast("long").alias("n_requests"),
            F.coalesce("borrowed_us", F.lit(0)).cast("long").alias("borrowed_us"),
            "first_loan",
            "last_loan",
        )
    )


def _month_index(month: str) -> F.Column:
    c = F.col(month)
    return F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int")


def borrower_cohorts(loans: DataFrame) -> DataFrame:
    """Borrowers by month of first loan and how many borrow in each later month."""
    active = (
        loans.where(F.col("user_id").isNotNull())
        .select("user_id", month_label("loan_start").alias("month"))
        .distinct()
    )
    cohort = active.groupBy("user_id").agg(F.min("month").alias("cohort"))
    sizes = cohort.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = (
        active.join(cohort, "user_id")
        .groupBy("cohort", "month")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return grid.join(sizes, "cohort").select(
        "cohort",
        "month",
        F.col("cohort_size").cast("long"),
        F.col("active_users").cast("long"),
        (_month_index("month") - _month_index("cohort")).cast("int").alias("months_since"),
    )


def open_loans_per_book(loans: DataFrame, at: str = AS_OF) -> DataFrame:
    """``(book_id, on_loan)``: distinct loans open at ``at`` per book."""
    t = ts_literal(at)
    return (
        distinct_loans(loans.where(open_at(F.col("loan_start"), F.col("loan_end"), t)))
        .groupBy("book_id")
        .agg(F.count(F.lit(1)).alias("on_loan"))
    )


def branch_stock_summary(libraries: DataFrame, books: DataFrame, loans: DataFrame, at: str = AS_OF) -> DataFrame:
    """Per branch at ``at``: titles, copies owned, copies out and available."""
    out = open_loans_per_book(loans, at)
    per_branch = (
        books.select("book_id", "library_id", "total_quantity")
        .join(out, "book_id", "left")
        .groupBy("library_id")
        .agg(
            F.count(F.lit(1)).alias("n_books"),
            F.sum(F.col("total_quantity").cast("long")).alias("copies"),
            F.sum(F.coalesce("on_loan", F.lit(0))).alias("on_loan"),
        )
    )
    names = libraries.select("library_id", "library_name")
    both = names.join(per_branch, "library_id", "full")
    copies = F.coalesce("copies", F.lit(0)).cast("long")
    on_loan = F.coalesce("on_loan", F.lit(0)).cast("long")
    return both.select(
        "library_id",
        "library_name",
        F.coalesce("n_books", F.lit(0)).cast("long").alias("n_books"),
        copies.alias("copies"),
        on_loan.alias("on_loan"),
        (copies - on_loan).alias("available"),
    )


def monthly_branch_activity(loans: DataFrame, queues: DataFrame, books: DataFrame, libraries: DataFrame) -> DataFrame:
    """Per branch and month: loans started, distinct borrowers and holds placed.

    Loans are reduced to (book, month, borrower) before meeting ``books``,
    and the loan and hold sides are combined with a union and one
    aggregate, so a branch-month present on one side only needs no outer
    join on a possibly NULL branch.
    """
    branch = books.select("book_id", "library_id")
    per_user = (
        distinct_loans(loans)
        .groupBy("book_id", month_label("loan_start").alias("month"), "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    loan_side = (
        per_user.join(branch, "book_id", "left")
        .groupBy("library_id", "month")
        .agg(F.sum("n").alias("loans"), F.count_distinct("user_id").alias("borrowers"))
        .withColumn("holds", F.lit(0).cast("long"))
    )
    hold_side = (
        queues.groupBy("book_id", month_label("queue_start").alias("month"))
        .agg(F.count_distinct("queue_id").alias("holds"))
        .join(branch, "book_id", "left")
        .groupBy("library_id", "month")
        .agg(F.sum("holds").alias("holds"))
        .select("library_id", "month", F.lit(0).cast("long").alias("loans"), F.lit(0).cast("long").alias("borrowers"), "holds")
    )
    combined = (
        loan_side.select("library_id", "month", "loans", "borrowers", "holds")
        .unionByName(hold_side)
        .groupBy("library_id", "month")
        .agg(F.sum("loans").alias("loans"), F.sum("borrowers").alias("borrowers"), F.sum("holds").alias("holds"))
    )
    return combined.join(libraries.select("library_id", "library_name"), "library_id", "left").select(
        "library_id",
        "month",
        "library_name",
        F.col("loans").cast("long"),
        F.col("borrowers").cast("long"),
        F.col("holds").cast("long"),
    )


def daily_open_loans(loans: DataFrame, first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    """Per calendar day: loans out at the end of the day, new loans, returns.

    A loan is out at midnight X ending day D when ``start <= X`` and it is
    not returned by X.  Each loan contributes +1 on the last day whose
    closing midnight is at or after its start, and -1 on the last day whose
    closing midnight is at or after ``max(start, end)``; a running sum over
    the calendar (one row per day) then gives the level.  Changes before the
    first day fold into its opening balance.
    """
    first = F.to_date(F.lit(first_day))
    last = F.to_date(F.lit(last_day))
    d = distinct_loans(loans).select("loan_start", "loan_end")
    one_before = F.lit(-1)
    start_day = day_of(add_micros("loan_start", one_before))
    close = F.greatest("loan_start", "loan_end")
    close_day = day_of(add_micros(close, one_before))
    events = d.select(
        F.explode(
            F.array(
                F.struct(start_day.alias("day"), F.lit(1).alias("delta"), F.lit(0).alias("new"), F.lit(0).alias("ret")),
                F.struct(
                    F.when(F.col("loan_end").isNotNull(), close_day).alias("day"),
                    F.lit(-1).alias("delta"), F.lit(0).alias("new"), F.lit(0).alias("ret"),
                ),
                F.struct(day_of("loan_start").alias("day"), F.lit(0).alias("delta"), F.lit(1).alias("new"), F.lit(0).alias("ret")),
                F.struct(day_of("loan_end").alias("day"), F.lit(0).alias("delta"), F.lit(0).alias("new"), F.lit(1).alias("ret")),
            )
        ).alias("e")
    ).select("e.*").where(F.col("day").isNotNull() & (F.col("day") <= last))
    per_day = (
        events.withColumn("day", F.greatest("day", F.date_sub(first, 1)))
        .groupBy("day")
        .agg(F.sum("delta").alias("delta"), F.sum("new").alias("new"), F.sum("ret").alias("ret"))
    )
    spark = loans.sparkSession
    calendar = spark.range(1).select(F.explode(F.sequence(F.date_sub(first, 1), last)).alias("day"))
    # One row per calendar day (a few hundred): the running window is tiny.
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    series = calendar.join(per_day, "day", "left").select(
        "day",
        F.sum(F.coalesce("delta", F.lit(0))).over(upto).alias("open_loans"),
        F.coalesce("new", F.lit(0)).alias("new_loans"),
        F.coalesce("ret", F.lit(0)).alias("returns"),
    )
    return series.where(F.col("day") >= first).select(
        "day",
        F.col("open_loans").cast("long"),
        F.col("new_loans").cast("long"),
        F.col("returns").cast("long"),
    )


def request_outcomes_monthly(statuses: DataFrame) -> DataFrame:
    """Per month of request: how many were lent, queued or cancelled.

    ``statuses`` holds ``request_id``, ``status`` and ``request_ts`` (see
    ``state.classify_requests(..., keep_time=True)``).
    """
    g = statuses.groupBy(month_label("request_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(F.col("status") == LOANED, 1)).alias("n_loaned"),
        F.count(F.when(F.col("status") == QUEUED, 1)).alias("n_queued"),
        F.count(F.when(F.col("status") == CANCELLED, 1)).alias("n_cancelled"),
    )
    return g.select(
        "month",
        F.col("n_requests").cast("long"),
        F.col("n_loaned").cast("long"),
        F.col("n_queued").cast("long"),
        F.col("n_cancelled").cast("long"),
        (F.col("n_cancelled") / F.col("n_requests")).cast("double").alias("cancel_rate"),
    )


def overdue_by_borrower(
    loans: DataFrame, users: DataFrame, at: str | _dt.datetime = AS_OF
) -> DataFrame:
    """Per borrower with loans past due at ``at``: how many, how late in total, oldest due.

    A reminder run needs one row per borrower rather than per loan; the
    per-borrower aggregate combines map-side, so a borrower with very many
    late loans does not weigh on one task.
    """
    t = ts_literal(at)
    late = distinct_loans(
        loans.where(
            open_at(F.col("loan_start"), F.col("loan_end"), t)
            & (F.col("loan_due") < t)
            & F.col("user_id").isNotNull()
        )
    )
    per_user = late.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_overdue"),
        decimal_sum(micros_between(F.col("loan_due"), t)).cast("long").alias("overdue_us"),
        F.min("loan_due").alias("oldest_due"),
    )
    return per_user.join(users.select("user_id", "email"), "user_id", "left").select(
        "user_id", "email", F.col("n_overdue").cast("long"), "overdue_us", "oldest_due"
    )


def hold_service_by_category(
    queues: DataFrame, loans: DataFrame, books: DataFrame, categories: DataFrame
) -> DataFrame:
    """Per category and month of placement: holds placed, served, share served, mean wait.

    A hold is served when some loan names it.  Holds are reduced to one row
    each with a served flag (a semi-aggregate of loans by hold id) before
    meeting the small book and category dimensions.
    """
    served = loans.where(F.col("queue_id").isNotNull()).select("queue_id").distinct().withColumn("served", F.lit(1))
    holds = queues.select(
        "queue_id", "book_id", month_label("queue_start").alias("month"),
        micros_between("queue_start", "queue_end").alias("w"),
    ).join(served, "queue_id", "left")
    per_book = holds.groupBy("book_id", "month").agg(
        F.count_distinct("queue_id").alias("placed"),
        F.count_distinct(F.when(F.col("served").isNotNull(), F.col("queue_id"))).alias("served"),
        decimal_sum(F.col("w")).alias("wait_sum"),
        F.count("w").alias("wait_n"),
    )
    per_cat = (
        per_book.join(books.select("book_id", "category_id"), "book_id", "left")
        .groupBy("category_id", "month")
        .agg(
            F.sum("placed").alias("placed"), F.sum("served").alias("served"),
            F.sum("wait_sum").alias("wait_sum"), F.sum("wait_n").alias("wait_n"),
        )
    )
    return per_cat.join(categories.select("category_id", "category_name"), "category_id", "left").select(
        "category_id",
        "category_name",
        "month",
        F.col("placed").cast("long").alias("holds_placed"),
        F.col("served").cast("long").alias("holds_served"),
        (F.col("served") / F.col("placed")).cast("double").alias("served_share"),
        rounded_mean(F.col("wait_sum"), F.col("wait_n")).alias("avg_wait_us"),
    )


def branch_utilization_daily(
    loans: DataFrame, books: DataFrame, libraries: DataFrame, first_day: str = FIRST_DAY, last_day: str = LAST_DAY
) -> DataFrame:
    """Per branch and calendar day: copies owned, copies out at the day's end, share out.

    Loans become +1/-1 changes on the day whose closing midnight first
    counts them (as in ``daily_open_loans``), are summed per book and day
    before meeting ``books``, and a running sum over each branch's own
    calendar (generated per branch, so no cross join) gives the level.
    Loans of books not in ``books`` are left out.
    """
    first = F.to_date(F.lit(first_day))
    last = F.to_date(F.lit(last_day))
    one_before = F.lit(-1)
    d = distinct_loans(loans).select("book_id", "loan_start", "loan_end")
    changes = d.select(
        "book_id",
        F.explode(
            F.array(
                F.struct(day_of(add_micros("loan_start", one_before)).alias("day"), F.lit(1).alias("delta")),
                F.struct(
                    F.when(F.col("loan_end").isNotNull(),
                           day_of(add_micros(F.greatest("loan_start", "loan_end"), one_before))).alias("day"),
                    F.lit(-1).alias("delta"),
                ),
            )
        ).alias("c"),
    ).select("book_id", F.col("c.day").alias("day"), F.col("c.delta").alias("delta"))
    # greatest() skips NULLs, so open loans (no end day) are dropped before clamping.
    per_book = (
        changes.where(F.col("day").isNotNull() & (F.col("day") <= last))
        .withColumn("day", F.greatest("day", F.date_sub(first, 1)))
        .groupBy("book_id", "day")
        .agg(F.sum("delta").alias("delta"))
    )
    per_branch = (
        per_book.join(books.select("book_id", "library_id"), "book_id")
        .groupBy("library_id", "day")
        .agg(F.sum("delta").alias("delta"))
    )
    owned = books.groupBy("library_id").agg(F.sum(F.col("total_quantity").cast("long")).alias("copies"))
    calendar = libraries.select("library_id").distinct().select(
        "library_id", F.explode(F.sequence(F.date_sub(first, 1), last)).alias("day")
    )
    upto = Window.partitionBy("library_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    series = calendar.join(per_branch, ["library_id", "day"], "left").select(
        "library_id", "day", F.sum(F.coalesce("delta", F.lit(0))).over(upto).alias("copies_out")
    )
    return (
        series.where(F.col("day") >= first)
        .join(owned, "library_id", "left")
        .select(
            "library_id",
            "day",
            F.coalesce("copies", F.lit(0)).cast("long").alias("copies"),
            F.col("copies_out").cast("long"),
            F.when(F.col("copies") > 0, F.col("copies_out") / F.col("copies")).cast("double").alias("share_out"),
        )
    )
