"""Lending state rebuilt from recorded history.

The lending rules (two loans, two holds, a request is refused when the
borrower is at the limit, queued when no copy is free, lent otherwise; a
returned copy goes to the oldest eligible hold) are applied to whole
tables instead of being replayed event by event.  Point-in-time state is a
filter plus a grouped count; state over time is a running sum of +1/-1
changes per book or borrower, computed with the skew-safe helpers in
``operators.running``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.config import AS_OF, CANCELLED, DEFAULT_POLICY, LOANED, QUEUED, Policy
from shelfwise.functions.time import micros_between, month_label, ts_literal
from shelfwise.operators.history import distinct_loans, open_at
from shelfwise.operators.running import running_min_after, running_sum


def _t(at: str | _dt.datetime | Column) -> Column:
    return at if isinstance(at, Column) else ts_literal(at)


def open_loans(loans: DataFrame, at: str | _dt.datetime = AS_OF) -> DataFrame:
    """Distinct loans out at ``at`` (a return at exactly ``at`` is back)."""
    return distinct_loans(loans.where(open_at(F.col("loan_start"), F.col("loan_end"), _t(at))))


def open_holds(queues: DataFrame, at: str | _dt.datetime = AS_OF) -> DataFrame:
    """Holds waiting at ``at``."""
    return queues.where(open_at(F.col("queue_start"), F.col("queue_end"), _t(at)))


def can_borrow(n_loans: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    return n_loans < policy.max_loans


def can_request(n_loans: Column, n_holds: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Request rule: under both limits and loans plus holds under the loan limit."""
    return (n_holds < policy.max_holds) & (n_loans < policy.max_loans) & ((n_holds + n_loans) < policy.max_loans)


def _per_user(df: DataFrame, id_col: str, name: str) -> DataFrame:
    return df.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count_distinct(id_col).alias(name))


def user_standing(
    users: DataFrame, loans: DataFrame, queues: DataFrame, at: str = AS_OF, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Every registered borrower at ``at``: open loans and holds, and rights."""
    n_loans = _per_user(open_loans(loans, at), "loan_id", "n_loans")
    n_holds = _per_user(open_holds(queues, at), "queue_id", "n_holds")
    base = (
        users.select("user_id")
        .join(n_loans, "user_id", "left")
        .join(n_holds, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("n_loans", F.lit(0)).cast("long").alias("n_loans"),
            F.coalesce("n_holds", F.lit(0)).cast("long").alias("n_holds"),
        )
    )
    return base.withColumns({
        "can_borrow": can_borrow(F.col("n_loans"), policy),
        "can_request": can_request(F.col("n_loans"), F.col("n_holds"), policy),
    })


def book_availability(books: DataFrame, loans: DataFrame, at: str = AS_OF) -> DataFrame:
    """Every book at ``at``: copies, copies out, copies free (may be negative)."""
    out = open_loans(loans, at).groupBy("book_id").agg(F.count(F.lit(1)).alias("on_loan"))
    joined = books.select("book_id", "total_quantity").join(out, "book_id", "left")
    on_loan = F.coalesce("on_loan", F.lit(0)).cast("long")
    return joined.select(
        "book_id", "total_quantity", on_loan.alias("on_loan"), (F.col("total_quantity") - on_loan).alias("available")
    )


def next_in_line(
    queues: DataFrame, loans: DataFrame, at: str = AS_OF, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Per book, the hold that would receive the next returned copy at ``at``.

    Eligible holds are open and belong to a borrower below the loan limit;
    the oldest (then lowest id) wins.  The choice is a per-book minimum, a
    map-side-combinable aggregate, so a book with a huge queue is fine.
    """
    busy = (
        _per_user(open_loans(loans, at), "loan_id", "n_loans")
        .where(F.col("n_loans") >= policy.max_loans)
        .select("user_id")
    )
    eligible = open_holds(queues, at).join(busy, "user_id", "left_anti")
    best = eligible.groupBy("book_id").agg(F.min(F.struct("queue_start", "queue_id", "user_id")).alias("h"))
    return best.select("book_id", F.col("h.queue_id").alias("queue_id"), F.col("h.user_id").alias("user_id"))


def _changes(df: DataFrame, key: str, start: str, end: str, drop_backward: bool = False) -> DataFrame:
    """``(key, ts, delta)``: +1 at each start and -1 at each non-NULL end.

    With ``drop_backward`` an interval ending before it starts is left out:
    under an "open just before" rule such an interval is never open.
    """
    src = df.where(F.col(key).isNotNull())
    if drop_backward:
        src = src.where(F.col(end).isNull() | (F.col(end) >= F.col(start)))
    return src.select(
        key,
        F.explode(
            F.array(
                F.struct(F.col(start).alias("ts"), F.lit(1).alias("delta")),
                F.struct(F.col(end).alias("ts"), F.lit(-1).alias("delta")),
            )
        ).alias("c"),
    ).select(key, "c.ts", "c.delta").where(F.col("ts").isNotNull())


def _levels(changes: DataFrame, key: str, out: str = "level") -> DataFrame:
    """Level after every instant: changes at one instant are netted first."""
    net = changes.groupBy(key, "ts").agg(F.sum("delta").alias("delta"))
    return running_sum(net, [key], "ts", "delta", out)


def copies_out(loans: DataFrame) -> DataFrame:
    """``(book_id, ts, delta, on_loan)``: copies out after every instant a loan started or ended, and the change."""
    return _levels(_changes(distinct_loans(loans), "book_id", "loan_start", "loan_end"), "book_id", "on_loan")


def stock_ledger(loans: DataFrame, books: DataFrame) -> DataFrame:
    """Each book's copies out and free after every instant a loan started or ended."""
    levels = copies_out(loans)
    return levels.join(books.select("book_id", "total_quantity"), "book_id", "left").select(
        "book_id", "ts", "on_loan", (F.col("total_quantity") - F.col("on_loan")).alias("available")
    )


def _micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp (monotone)."""
    return F.timestamp_diff("MICROSECOND", ts_literal("1970-01-01 00:00:00"), ts)


def peak_concurrent_loans(loans: DataFrame, books: DataFrame) -> DataFrame:
    """Per borrowed book: most copies out at once and the first instant of that peak.

    The peak and its first instant come from one per-book maximum of
    ``(level, -instant)``, a map-side-combinable aggregate.
    """
    levels = _levels(_changes(distinct_loans(loans), "book_id", "loan_start", "loan_end"), "book_id", "on_loan")
    best = levels.groupBy("book_id").agg(
        F.max(F.struct(F.col("on_loan"), F.negative(_micros(F.col("ts"))).alias("neg"), F.col("ts"))).alias("p")
    )
    return best.join(books.select("book_id", "total_quantity"), "book_id", "left").select(
        "book_id",
        F.col("p.on_loan").cast("long").alias("peak_on_loan"),
        F.col("p.ts").alias("first_peak_ts"),
        "total_quantity",
        (F.col("p.on_loan") > F.col("total_quantity")).alias("oversold"),
    )


def _exceeding(levels: DataFrame, key: str, level: str, limit: Column, rule: str) -> DataFrame:
    """One row per entity whose level ever passed its limit (one aggregate)."""
    agg = levels.groupBy(key).agg(
        F.min(F.when(F.col(level) > limit, F.col("ts"))).alias("first_ts"),
        F.max(level).alias("peak"),
    )
    return agg.where(F.col("first_ts").isNotNull()).select(
        F.lit(rule).alias("rule"), F.col(key).alias("entity_id"), "first_ts", F.col("peak").cast("long")
    )


def audit_limits(
    loans: DataFrame, queues: DataFrame, books: DataFrame, users: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Books ever lent beyond their copies and borrowers ever over a limit.

    Levels are evaluated at every start and end instant with all changes at
    an instant applied together.  A borrower's loan and hold levels come
    from one running sum over both kinds of change.  Unknown or NULL books
    and users are left out.
    """
    d = distinct_loans(loans)
    book_levels = _levels(_changes(d, "book_id", "loan_start", "loan_end"), "book_id").join(
        books.select("book_id", "total_quantity"), "book_id"
    )
    oversold = _exceeding(book_levels, "book_id", "level", F.col("total_quantity"), "oversold")

    known = users.select("user_id")
    user_changes = (
        _changes(d, "user_id", "loan_start", "loan_end").select("user_id", "ts", F.col("delta").alias("dl"), F.lit(0).alias("dh"))
        .unionByName(
            _changes(queues, "user_id", "queue_start", "queue_end").select(
                "user_id", "ts", F.lit(0).alias("dl"), F.col("delta").alias("dh")
            )
        )
        .join(known, "user_id", "left_semi")
        .groupBy("user_id", "ts")
        .agg(F.sum("dl").alias("dl"), F.sum("dh").alias("dh"))
    )
    user_levels = running_sum(user_changes, ["user_id"], "ts", ["dl", "dh"], ["n_loans", "n_holds"]).withColumn(
        "n_both", F.col("n_loans") + F.col("n_holds")
    )
    limits = [
        ("loan_limit", "n_loans", policy.max_loans),
        ("hold_limit", "n_holds", policy.max_holds),
        ("combined_limit", "n_both", policy.max_loans),
    ]
    agg = user_levels.groupBy("user_id").agg(
        *[F.min(F.when(F.col(c) > lim, F.col("ts"))).alias(f"first_{r}") for r, c, lim in limits],
        *[F.max(c).alias(f"peak_{r}") for r, c, _ in limits],
    )
    per_rule = agg.select(
        "user_id",
        F.explode(
            F.array(*[
                F.struct(F.lit(r).alias("rule"), F.col(f"first_{r}").alias("first_ts"), F.col(f"peak_{r}").alias("peak"))
                for r, _, _ in limits
            ])
        ).alias("x"),
    ).where(F.col("x.first_ts").isNotNull())
    users_over = per_rule.select(
        F.col("x.rule").alias("rule"),
        F.col("user_id").alias("entity_id"),
        F.col("x.first_ts").alias("first_ts"),
        F.col("x.peak").cast("long").alias("peak"),
    )
    return oversold.unionByName(users_over)


def classify_requests(
    requests: DataFrame,
    loans: DataFrame,
    queues: DataFrame,
    books: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    keep_time: bool = False,
) -> DataFrame:
    """Status of each borrow request from the recorded state just before it.

    Requests are merged into the per-user and per-book change streams as
    zero-valued markers ordered before any change at the same instant, so
    the running sum on a marker counts exactly the changes strictly before
    the request.  Requests never affect each other.  With ``keep_time`` the
    request time is kept as a third column for reports by period.
    """
    d = distinct_loans(loans)
    markers_user = requests.select(
        F.col("user_id"), F.col("request_ts").alias("ts"), F.lit(0).alias("dl"), F.lit(0).alias("dh"),
        F.lit(0).alias("order"), F.col("request_id"),
    ).where(F.col("user_id").isNotNull())
    loan_changes = _changes(d, "user_id", "loan_start", "loan_end", drop_backward=True)
    hold_changes = _changes(queues, "user_id", "queue_start", "queue_end", drop_backward=True)
    user_changes = (
        loan_changes.select("user_id", "ts", F.col("delta").alias("dl"), F.lit(0).alias("dh"))
        .unionByName(hold_changes.select("user_id", "ts", F.lit(0).alias("dl"), F.col("delta").alias("dh")))
        .groupBy("user_id", "ts")
        .agg(F.sum("dl").alias("dl"), F.sum("dh").alias("dh"))
        .select("user_id", "ts", "dl", "dh", F.lit(1).alias("order"), F.lit(None).cast("long").alias("request_id"))
    )
    per_user = markers_user.unionByName(user_changes)
    per_user = running_sum(per_user, ["user_id"], "ts", ["dl", "dh"], ["n_loans", "n_holds"], tie=["order"])
    user_state = per_user.where(F.col("order") == 0).select("request_id", "n_loans", "n_holds")

    markers_book = requests.select(
        "book_id", F.col("request_ts").alias("ts"), F.lit(0).alias("delta"), F.lit(0).alias("order"), "request_id"
    )
    book_changes = (
        _changes(d, "book_id", "loan_start", "loan_end", drop_backward=True)
        .groupBy("book_id", "ts")
        .agg(F.sum("delta").alias("delta"))
        .select("book_id", "ts", "delta", F.lit(1).alias("order"), F.lit(None).cast("long").alias("request_id"))
    )
    per_book = running_sum(markers_book.unionByName(book_changes), ["book_id"], "ts", "delta", "out", tie=["order"])
    book_state = (
        per_book.where(F.col("order") == 0)
        .join(books.select("book_id", "total_quantity"), "book_id", "left")
        .select("request_id", (F.col("total_quantity") - F.col("out")).alias("available"))
    )

    both = (
        requests.select("request_id", "request_ts")
        .join(user_state, "request_id", "left")
        .join(book_state, "request_id", "left")
    )
    n_loans = F.coalesce("n_loans", F.lit(0))
    n_holds = F.coalesce("n_holds", F.lit(0))
    status = (
        F.when(~can_request(n_loans, n_holds, policy), F.lit(CANCELLED))
        .when(F.col("available").isNull(), F.lit(None))
        .when(F.col("available") <= 0, F.lit(QUEUED))
        .otherwise(F.lit(LOANED))
    )
    extra = ["request_ts"] if keep_time else []
    return both.select("request_id", status.cast("string").alias("status"), *extra)


def audit_handoffs(loans: DataFrame, queues: DataFrame) -> DataFrame:
    """Loans made from a hold that do not match it or coincide with no return.

    ``hold_mismatch``: the hold is missing, or its user, book or end differ
    from the loan's user, book and start.  ``no_return``: no other loan of
    the book ended at the loan's start.  Returns are first reduced to one row
    for each book and instant, so that many returns at one instant do not
    meet many handoffs.
    """
    d = distinct_loans(loans)
    from_hold = d.where(F.col("queue_id").isNotNull()).select("loan_id", "queue_id", "user_id", "book_id", "loan_start")
    h = queues.select(
        "queue_id",
        F.col("user_id").alias("h_user"),
        F.col("book_id").alias("h_book"),
        F.col("queue_end").alias("h_end"),
        F.lit(True).alias("h_found"),
    )
    matched = from_hold.join(h, "queue_id", "left")
    ok = (
        F.col("h_found").isNotNull()
        & F.coalesce(F.col("h_user") == F.col("user_id"), F.lit(False))
        & F.coalesce(F.col("h_book") == F.col("book_id"), F.lit(False))
        & F.coalesce(F.col("h_end") == F.col("loan_start"), F.lit(False))
    )
    mismatch = matched.where(~ok).select("loan_id", F.lit("hold_mismatch").alias("rule"))

    returns = d.where(F.col("loan_end").isNotNull()).groupBy("book_id", F.col("loan_end").alias("loan_start")).agg(
        F.min("loan_id").alias("first_id"), F.max("loan_id").alias("last_id")
    )
    by_another = (F.col("first_id") != F.col("loan_id")) | (F.col("last_id") != F.col("loan_id"))
    no_return = (
        from_hold.select("loan_id", "book_id", "loan_start")
        .join(returns, ["book_id", "loan_start"], "left")
        .where(~F.coalesce(by_another, F.lit(False)))
        .select("loan_id", F.lit("no_return").alias("rule"))
    )
    return mismatch.unionByName(no_return)


def audit_hold_order(queues: DataFrame) -> DataFrame:
    """Holds overtaken by a later hold on the same book that ended sooner.

    For each hold, the earliest end among strictly later holds of the book
    (ordered by start, then id) is a suffix minimum; an open hold counts as
    ending after any time.
    """
    h = queues.where(F.col("book_id").isNotNull())
    later = running_min_after(h, ["book_id"], ["queue_start", "queue_id"], "queue_start", "queue_end", "later_end")
    overtaken = F.col("later_end").isNotNull() & (
        F.col("queue_end").isNull() | (F.col("later_end") < F.col("queue_end"))
    )
    return later.where(overtaken).select("book_id", "queue_id")


def reconcile_closeout(loans: DataFrame, queues: DataFrame) -> DataFrame:
    """End-of-period check: books with copies out, waiting holds, open loans."""
    still_out = distinct_loans(loans.where(F.col("loan_end").isNull()))
    short = still_out.select(F.lit("book_short").alias("rule"), F.col("book_id").alias("entity_id")).distinct()
    holds = queues.where(F.col("queue_end").isNull()).select(
        F.lit("open_hold").alias("rule"), F.col("queue_id").alias("entity_id")
    )
    open_ = still_out.select(F.lit("open_loan").alias("rule"), F.col("loan_id").alias("entity_id"))
    return short.unionByName(holds).unionByName(open_)


def hold_outcomes(queues: DataFrame, loans: DataFrame) -> DataFrame:
    """For each hold: served (with its lowest loan), still waiting, or ended unserved."""
    served = (
        loans.where(F.col("queue_id").isNotNull())
        .groupBy("queue_id")
        .agg(F.min("loan_id").alias("loan_id"))
    )
    joined = queues.select("queue_id", "book_id", "queue_end").join(served, "queue_id", "left")
    outcome = (
        F.when(F.col("loan_id").isNotNull(), F.lit("served"))
        .when(F.col("queue_end").isNull(), F.lit("waiting"))
        .otherwise(F.lit("ended_unserved"))
    )
    return joined.select("queue_id", "book_id", outcome.alias("outcome"), "loan_id")


def branch_rebalance_candidates(
    books: DataFrame, loans: DataFrame, queues: DataFrame, at: str = AS_OF
) -> DataFrame:
    """Titles with idle copies in some branches while holds wait in others.

    Per title (exact text) at ``at``: book rows, branches with a free copy
    and how many copies are free there, branches with waiting holds and how
    many holds wait.  Only titles with an idle branch other than a waiting one
    appear.  Everything is reduced
    per book first and then per title, so no branch pairs are listed.
    """
    avail = book_availability(books, loans, at)
    waiting = open_holds(queues, at).groupBy("book_id").agg(F.count_distinct("queue_id").alias("waiting"))
    per_book = (
        books.select("book_id", "title", "library_id")
        .join(avail.select("book_id", "available"), "book_id")
        .join(waiting, "book_id", "left")
        .withColumn("waiting", F.coalesce("waiting", F.lit(0)))
    )
    idle = F.col("available") > 0
    busy = F.col("waiting") > 0
    per_title = per_book.groupBy("title").agg(
        F.count(F.lit(1)).alias("n_books"),
        F.count_distinct(F.when(idle, F.col("library_id"))).alias("idle_branches"),
        F.sum(F.when(idle, F.col("available")).otherwise(0)).alias("idle_copies"),
        F.count_distinct(F.when(busy, F.col("library_id"))).alias("waiting_branches"),
        F.sum("waiting").alias("waiting_holds"),
        F.min(F.when(idle, F.col("library_id"))).alias("an_idle_branch"),
        F.min(F.when(busy, F.col("library_id"))).alias("a_waiting_branch"),
    )
    # A copy can move unless the only idle branch is also the only waiting one.
    can_move = (
        (F.col("idle_branches") > 1) | (F.col("waiting_branches") > 1) | (F.col("an_idle_branch") != F.col("a_waiting_branch"))
    )
    return per_title.where((F.col("idle_branches") > 0) & (F.col("waiting_branches") > 0) & can_move).select(
        "title",
        F.col("n_books").cast("long"),
        F.col("idle_branches").cast("long"),
        F.col("idle_copies").cast("long"),
        F.col("waiting_branches").cast("long"),
        F.col("waiting_holds").cast("long"),
    )


def request_waits(requests: DataFrame, queues: DataFrame, loans: DataFrame) -> DataFrame:
    """For each request that left a hold: the hold, its loan and the time until then.

    The hold has the request's borrower and book and began within the minute
    before it, as requests may be stamped late; the latest one counts.  Holds
    meet only the requests of their own minute and the next.
    """
    minute = lambda ts: F.floor(_micros(F.col(ts)) / 60_000_000)
    placed = queues.select("queue_id", "user_id", "book_id", "queue_start", minute("queue_start").alias("minute"))
    asked = requests.withColumn("minute", F.explode(F.array(minute("request_ts"), minute("request_ts") - 1)))
    fits = F.col("queue_start").between(F.col("request_ts") - F.expr("INTERVAL 1 MINUTE"), F.col("request_ts"))
    latest = F.struct("queue_start", F.negative("queue_id").alias("lowest"), "queue_id", "user_id", "book_id", "request_ts")
    held = asked.join(placed, ["user_id", "book_id", "minute"]).where(fits).groupBy("request_id").agg(F.max(latest).alias("h"))
    served = loans.where(F.col("queue_id").isNotNull()).groupBy("queue_id", "user_id", "book_id").agg(
        F.min(F.struct("loan_start", "loan_id")).alias("loan")
    )
    return held.select("request_id", "h.*").join(served, ["queue_id", "user_id", "book_id"], "left").select(
        "request_id", month_label("request_ts").alias("month"), "queue_id", F.col("loan.loan_id").alias("loan_id"),
        micros_between(F.col("request_ts"), F.col("loan.loan_start")).alias("wait_us"),
    )
