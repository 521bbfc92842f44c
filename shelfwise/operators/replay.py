"""Replaying borrow requests under the lending rules, to see which loans would follow.

A request depends on its borrower's other books and on the book's other
borrowers, so no grouping separates the requests.  The replay therefore starts
from a guess (every request gets its book at once) and repeats two passes over
all requests until neither changes anything:

1. per borrower: which requests are admitted, given when earlier loans end;
2. per book: when each admitted request gets a copy, given who is admitted.

A decision depends on earlier moments only, so what is right up to some moment
stays right, and each round carries it on by the shortest loan or to the end of
a slice (see below) at least; the end result is that of one replay in order.  In
practice most of the guess is right, and a few rounds settle all of it.

A borrower's or book's timeline is one group, but one with very many requests is
cut into slices, so a bestseller is spread over many tasks.  A slice begins with
the admitted requests that reach into it.  Tasks read their rows in order and
remember one time for each copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappush, heappushpop, heapreplace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.config import CANCELLED, DEFAULT_POLICY, LOANED, ORIGIN, QUEUED, Policy
from shelfwise.functions.time import MICROS_PER_HOUR, add_micros, micros_between, ts_literal
from shelfwise.session import run_folder

# Timelines of more requests are cut into slices of so many days.  Each border that a
# change has to cross can take one more round, so shorter timelines stay whole.
REQUESTS_AT_ONCE = 500_000
SLICE_DAYS = 56
# End of a hold that no copy ever reaches.
NEVER = 1 << 62
# Times are microseconds since ORIGIN.
_STATE = (
    "request_id long, user_id long, book_id long, copies long, cut_user boolean, cut_book boolean, "
    "asked long, keep long, admitted boolean, end long, queued boolean, changed boolean"
)
_COLUMNS = [column.split()[0] for column in _STATE.split(", ")]


def _serve(key: str, places: str, lend: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pass over rows sorted by ``key`` and slice; ``places`` is how many may be taken at a time.

    Without ``lend``, a borrower's request is admitted if one of their places was
    free before it.  With it, an admitted request gets the copy that is back first;
    a copy that comes back at that very moment makes it a hold.
    """
    read = [key, "slice", places, "carried", "asked", "keep", "admitted", "end", "queued", "changed"]

    def serve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, taken = None, []  # the latest ends, one for each place in use
        for batch in batches:
            decided = []
            columns = [batch.column(name).to_numpy(zero_copy_only=False).tolist() for name in read]
            for owner, part, most, carried, asked, keep, admitted, end, queued, changed in zip(*columns):
                if (owner, part) != at:
                    at, taken = (owner, part), []
                full = len(taken) >= most
                if carried:
                    if not full:
                        heappush(taken, end)
                    elif taken:
                        heappushpop(taken, end)
                    continue
                # The moment from which the next place is free, if none is free already.
                free = (taken[0] if taken else NEVER) if full else None
                if not lend:
                    changed = admitted != (free is None or free < asked)
                    admitted = admitted != changed
                elif admitted:
                    queued = free is not None and free >= asked
                    until = NEVER if free == NEVER else (free if queued else asked) + keep
                    changed = changed or until != end
                    end = until
                if admitted:
                    if not full:
                        heappush(taken, end)
                    elif taken:
                        heapreplace(taken, end)
                decided.append((admitted, end, queued, changed))
            own = batch.filter(pc.invert(batch.column("carried")))
            new = dict(zip(("admitted", "end", "queued", "changed"), zip(*decided)))
            yield pa.record_batch({name: pa.array(new[name]) if name in new else own.column(name) for name in _COLUMNS})

    return serve


def _pass(state: DataFrame, key: str, cut: str, places: Column, lend: bool, length: int, last: int) -> DataFrame:
    """One pass over all requests, each borrower or book (and slice of time, if it is cut) on its own."""
    slice_of = lambda micros: F.when(F.col(cut), F.floor(micros / F.lit(length))).otherwise(0).cast("int")
    own = slice_of(F.col("asked"))
    reaches = F.when(F.col("admitted"), F.greatest(own, F.least(slice_of(F.col("end")), F.lit(last)))).otherwise(own)
    rows = state.withColumns({"places": places, "slice": F.explode(F.sequence(own, reaches))})
    rows = rows.withColumn("carried", F.col("slice") > own)
    ordered = rows.repartition(key, "slice").sortWithinPartitions(key, "slice", "asked", "request_id")
    return ordered.mapInArrow(_serve(key, "places", lend), _STATE)


def replay_requests(
    requests: DataFrame, books: DataFrame, keep_hours: Column, policy: Policy = DEFAULT_POLICY, slice_days: int | None = None
) -> DataFrame:
    """``(request_id, user_id, book_id, request_ts, status, loan_start, loan_end)`` for each request, replayed from full shelves.

    Requests are taken in order of time, then id.  One is cancelled if its
    borrower has ``policy.max_loans`` open loans and waiting holds together;
    otherwise it is loaned if a copy is free, or else queued.  A returned copy
    goes to the first hold in line.  At equal times requests come before
    returns.  ``keep_hours`` is how long a borrower keeps the book, in whole hours
    above 0.  The times of the loan are NULL for a request that never gets a copy.
    Requests for unknown books, or without borrower or time, have a NULL status
    and change nothing.  ``slice_days`` cuts every timeline into slices of so many
    days, not only very long ones; it changes how work is spread, not the result.
    """
    spark = requests.sparkSession
    folder = run_folder(spark, "replay")
    asked = requests.select("request_id", "user_id", "book_id", "request_ts")
    known = asked.where("user_id is not null and request_ts is not null").join(books.select("book_id", "total_quantity"), "book_id")
    start, keep = micros_between(ts_literal(ORIGIN), "request_ts"), (keep_hours * MICROS_PER_HOUR).cast("long")
    for key, cut in (("user_id", "cut_user"), ("book_id", "cut_book")):
        # Few by construction: each has many requests.
        long = known.groupBy(key).count().where(F.col("count") > REQUESTS_AT_ONCE).select(key, F.lit(True).alias(cut))
        known = known.join(F.broadcast(long), key, "left")
    is_cut = lambda cut: F.lit(True) if slice_days else F.coalesce(cut, F.lit(False))
    known.select(
        "request_id", "user_id", "book_id", F.coalesce("total_quantity", F.lit(0)).cast("long").alias("copies"),
        is_cut("cut_user").alias("cut_user"), is_cut("cut_book").alias("cut_book"), start.alias("asked"), keep.alias("keep"),
        F.lit(True).alias("admitted"), (start + keep).alias("end"), F.lit(False).alias("queued"), F.lit(True).alias("changed"),
    ).write.parquet(f"{folder}/round-0")
    state = spark.read.parquet(f"{folder}/round-0")
    length = (slice_days or SLICE_DAYS) * 24 * MICROS_PER_HOUR
    last = (state.agg(F.max("asked")).first()[0] or 0) // length
    done = 0
    while not state.where("changed").isEmpty():
        done += 1
        admitted = _pass(state, "user_id", "cut_user", F.lit(policy.max_loans), False, length, last)
        _pass(admitted, "book_id", "cut_book", F.col("copies"), True, length, last).write.parquet(f"{folder}/round-{done}")
        state = spark.read.parquet(f"{folder}/round-{done}")
    status = F.when(~F.col("admitted"), CANCELLED).when(F.col("queued"), QUEUED).otherwise(LOANED)
    time = lambda micros: F.when(F.col("admitted") & (F.col("end") < NEVER), add_micros(ts_literal(ORIGIN), micros))
    decided = state.select(
        "request_id", status.alias("status"), time(F.col("end") - F.col("keep")).alias("loan_start"), time(F.col("end")).alias("loan_end")
    )
    return asked.join(decided, "request_id", "left")


def replayed_holds(replayed: DataFrame) -> DataFrame:
    """The queues table that follows from replayed requests; a hold has the id of its request."""
    return replayed.where(F.col("status") == QUEUED).select(
        F.col("request_id").alias("queue_id"), F.col("request_ts").alias("queue_start"), F.col("loan_start").alias("queue_end"), "user_id", "book_id"
    )


def replayed_loans(replayed: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The loans table that follows from replayed requests, each loan with its hold; a loan has the id of its request."""
    return replayed.where("loan_start is not null").select(
        F.col("request_id").alias("loan_id"), "book_id", "user_id", F.when(F.col("status") == QUEUED, F.col("request_id")).alias("queue_id"),
        "loan_start", add_micros("loan_start", policy.loan_micros).alias("loan_due"), "loan_end",
    )
