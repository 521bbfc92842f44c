"""Which copy each loan used, when a book had none left, and when waiting borrowers get one.

Everything follows from running counts of starts and returns per book, which
are cut by day (see ``running``), so a bestseller is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.config import AS_OF, DEFAULT_POLICY, Policy
from shelfwise.functions.time import ts_literal
from shelfwise.operators.graph import follow_chains
from shelfwise.operators.history import distinct_loans
from shelfwise.operators.running import running_max_before, running_min_after, running_sum
from shelfwise.operators.state import copies_out, open_holds, open_loans
from shelfwise.session import cut_lineage


def assign_copies(loans: DataFrame) -> DataFrame:
    """``(loan_id, book_id, copy_no)``: a copy for each loan, so that no copy is out twice at a time.

    A loan takes a new copy only if all copies used so far are out; else it takes
    the one that came back first.  So the r-th loan without a new copy of its own
    follows the r-th return, and its copy is found at the start of that chain.
    A copy can go out at the instant of its return.  Loans that do not end after
    they start, and loans without book or start, use no copy (NULL).
    """
    d = distinct_loans(loans).select("loan_id", "book_id", "loan_start", "loan_end")
    used = d.where("book_id is not null and loan_start is not null and (loan_end is null or loan_end > loan_start)")
    event = lambda ts, start: F.struct(F.col(ts).alias("ts"), F.lit(start).alias("start"), F.lit(1 - start).alias("end"))
    events = used.select("loan_id", "book_id", F.explode(F.array(event("loan_end", 0), event("loan_start", 1))).alias("e")).select("loan_id", "book_id", "e.*").where("ts is not null")
    order = ["start", "loan_id"]  # returns come first
    counted = running_sum(events, ["book_id"], "ts", ["start", "end"], ["started", "ended"], order).withColumn("out", F.col("started") - F.col("ended"))
    counted = cut_lineage(running_max_before(counted, ["book_id"], "ts", "out", "most_before", order))
    copies = F.greatest("out", F.coalesce("most_before", F.lit(0)))
    starts = counted.where("start = 1").select("loan_id", "book_id", copies.alias("copies"), (F.col("started") - copies).alias("turn"),
                                              (F.col("out") > F.coalesce("most_before", F.lit(0))).alias("new"))
    returns = counted.where("end = 1").select("book_id", F.col("ended").alias("turn"), F.col("loan_id").alias("anc"))
    chained = cut_lineage(starts.where("not new").join(returns, ["book_id", "turn"]).select("loan_id", "anc", F.lit(1).cast("long").alias("depth")))
    firsts = starts.where("new").select(F.col("loan_id").alias("anc"), F.col("copies").cast("long").alias("copy_no"))
    roots = follow_chains(chained).select("loan_id", "anc").unionByName(firsts.select(F.col("anc").alias("loan_id"), "anc"))
    return d.select("loan_id", "book_id").join(roots.join(firsts, "anc").select("loan_id", "copy_no"), "loan_id", "left")


def stock_out_periods(loans: DataFrame, books: DataFrame, requests: DataFrame) -> DataFrame:
    """``(book_id, out_from, out_until, n_requests)``: the periods in which all copies of a book were out.

    ``out_until`` is NULL if they still are.  ``n_requests`` counts requests after
    the start of a period, up to and with its end.  Changes at one instant are
    applied together, so handing a copy on does not end a period.  Books without
    copies, or not in ``books``, have no periods.
    """
    stocked = books.where("total_quantity >= 1").select("book_id", "total_quantity")
    levels = copies_out(loans).join(stocked, "book_id")
    full, was_full = F.col("on_loan") >= F.col("total_quantity"), F.col("on_loan") - F.col("delta") >= F.col("total_quantity")
    turns = cut_lineage(levels.where(full != was_full).select("book_id", "ts", full.alias("full")))
    asked = requests.select("book_id", F.col("request_ts").alias("ts")).where("ts is not null").join(turns.select("book_id").distinct(), "book_id", "left_semi")
    asked = cut_lineage(asked.groupBy("book_id", "ts").agg(F.count(F.lit(1)).alias("n")))
    moments = turns.select("book_id", "ts", "full", F.lit(0).cast("long").alias("n")).unionByName(asked.select("book_id", "ts", F.lit(None).cast("boolean").alias("full"), "n"))
    moments = moments.groupBy("book_id", "ts").agg(F.max("full").alias("full"), F.sum("n").alias("n"))
    seen = running_sum(moments, ["book_id"], "ts", "n", "seen").where("full is not null")
    ends = seen.withColumn("end", F.when(~F.col("full"), F.struct("ts", "seen")))
    periods = running_min_after(ends, ["book_id"], ["ts"], "ts", "end", "until").where("full")
    totals = asked.groupBy("book_id").agg(F.sum("n").alias("total"))
    return periods.join(totals, "book_id", "left").select(
        "book_id", F.col("ts").alias("out_from"), F.col("until.ts").alias("out_until"),
        (F.coalesce("until.seen", "total", F.lit(0)) - F.col("seen")).cast("long").alias("n_requests"),
    )


def hold_ready_dates(queues: DataFrame, loans: DataFrame, books: DataFrame, at: str = AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``(queue_id, user_id, book_id, place, ready_by)``: each open hold's place in line and when a copy reaches it at the latest.

    Copies that are free or overdue at ``at`` count as ready then, the others when
    they are due.  They go to the holds in that order; once all have gone out,
    the next round starts a loan period later.  ``ready_by`` is NULL for a book
    that has no copies.
    """
    now = ts_literal(at)
    one = F.lit(1).alias("one")
    holds = running_sum(open_holds(queues, at).select("queue_id", "user_id", "book_id", "queue_start", one), ["book_id"], "queue_start", "one", "place", ["queue_id"])
    out = open_loans(loans, at).select("loan_id", "book_id", F.greatest("loan_due", now).alias("back"), one)
    later = F.col("back") > now
    lent = out.groupBy("book_id").agg(F.count(F.lit(1)).alias("out"), F.count_if(later).alias("later"))
    due = running_sum(out.where(later), ["book_id"], "back", "one", "turn", ["loan_id"]).select("book_id", "turn", "back")
    n_out, n_later = F.coalesce("out", F.lit(0)), F.coalesce("later", F.lit(0))
    copies = F.greatest(F.coalesce("total_quantity", F.lit(0)), n_out)
    waiting = (
        holds.join(lent, "book_id", "left").join(books.select("book_id", "total_quantity"), "book_id", "left")
        .withColumns({"copies": F.when(copies > 0, copies), "before": F.col("place") - 1})
        .withColumn("turn", F.expr("before % copies") + 1 - (F.col("copies") - n_later))  # ready copies come first
    )
    first_round = F.when(F.col("turn") <= 0, now).otherwise(F.col("back"))
    rounds = F.make_dt_interval(F.expr("int(before div copies)") * policy.loan_days)
    return waiting.join(due, ["book_id", "turn"], "left").select("queue_id", "user_id", "book_id", "place", (first_round + rounds).alias("ready_by"))
