"""Graph-shaped questions answered with iterative joins.

Both operators iterate a join until a fixed point.  Each round's result is
checkpointed (reliably, under the session's checkpoint folder) so lineage
stays short and a lost executor costs one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.history import distinct_loans
from shelfwise.session import cut_lineage

MAX_ROUNDS = 200


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("src").alias("a"), F.col("dst").alias("b")).unionByName(
        edges.select(F.col("dst").alias("a"), F.col("src").alias("b"))
    ).distinct()
    m = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.where(F.col("b") > F.col("a")).join(m, "a").select(
        F.col("b").alias("src"), F.col("m").alias("dst")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(
        F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")
    ).where(F.col("a") != F.col("b")).distinct()
    m = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(m, "a").select(F.col("b").alias("src"), F.col("m").alias("dst")).where(F.col("src") != F.col("dst"))
    return moved.unionByName(m.select(F.col("a").alias("src"), F.col("m").alias("dst"))).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge joins a leaf to its centre and leaves have one edge."""
    roles = edges.select(F.col("src").alias("n"), F.lit(1).alias("leaf"), F.lit(0).alias("centre")).unionByName(
        edges.select(F.col("dst").alias("n"), F.lit(0).alias("leaf"), F.lit(1).alias("centre"))
    )
    bad = roles.groupBy("n").agg(F.sum("leaf").alias("l"), F.sum("centre").alias("c")).where(
        (F.col("l") > 1) | ((F.col("l") > 0) & (F.col("c") > 0))
    )
    return bad.limit(1).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of an undirected edge list ``(src, dst)``.

    Alternating large-star and small-star rounds (Kiveris et al., 2014)
    turn every component into a star around its smallest node in
    O(log^2 n) rounds without ever listing all pairs of a component.  The
    label is that smallest node.  Nodes may be of any type with an order.
    """
    e = cut_lineage(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct())
    for _ in range(MAX_ROUNDS):
        e = cut_lineage(_small_star(_large_star(e)))
        if _is_star_forest(e):
            break
    else:
        raise RuntimeError("connected components did not converge")
    leaves = e.select(F.col("src").alias("node"), F.col("dst").alias("label"))
    centres = e.select(F.col("dst").alias("node"), F.col("dst").alias("label")).distinct()
    return leaves.unionByName(centres)


def co_borrow_components(loans: DataFrame) -> DataFrame:
    """Books linked through shared borrowers, grouped into connected sets.

    Borrowers and books form a bipartite graph, so a borrower with many books
    adds one edge per book rather than one per pair of books.  A node is its
    kind and its id; books come first, so each set is named by its smallest
    book id.
    """
    pairs = loans.where(F.col("user_id").isNotNull() & F.col("book_id").isNotNull()).select("user_id", "book_id").distinct()
    node = lambda kind, column: F.struct(F.lit(kind).alias("kind"), F.col(column).alias("id"))
    labels = connected_components(pairs.select(node(1, "user_id").alias("src"), node(0, "book_id").alias("dst")))
    books = labels.where(F.col("node.kind") == 0).select(F.col("node.id").alias("book_id"), F.col("label.id").alias("component_id"))
    sizes = books.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return books.join(sizes, "component_id").select("book_id", "component_id", "component_size")


def follow_chains(chained: DataFrame) -> DataFrame:
    """``(loan_id, anc, depth)`` with ``anc`` moved to the start of its chain and ``depth`` counting the steps.

    Every round each loan jumps to its ancestor's ancestor, so a chain of length n
    needs about log2(n) rounds.
    """
    for _ in range(MAX_ROUNDS):
        up = chained.select(F.col("loan_id").alias("anc"), F.col("anc").alias("next"), F.col("depth").alias("more"))
        if chained.join(up, "anc", "left_semi").limit(1).count() == 0:
            break
        chained = cut_lineage(chained.join(up, "anc", "left").select(
            "loan_id", F.coalesce("next", "anc").alias("anc"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")
        ))
    else:
        raise RuntimeError("handoff chains did not converge")
    return chained


def handoff_chains(loans: DataFrame) -> DataFrame:
    """Each loan's chain root and depth along copy handoffs.

    A loan from a hold follows the lowest-id loan of the same book that
    ended exactly when it started (and started earlier).  Returns are reduced
    to that one loan for each book and instant.  Roots are found by pointer
    doubling among the loans that follow another: every round each of them
    jumps to its ancestor's ancestor, so a chain of length n needs about
    log2(n) rounds, and loans without a predecessor take no part.
    """
    d = distinct_loans(loans).select("loan_id", "book_id", "queue_id", "loan_start", "loan_end")
    returns = d.where(F.col("loan_start") < F.col("loan_end")).groupBy("book_id", F.col("loan_end").alias("loan_start")).agg(
        F.min("loan_id").alias("anc")
    )
    followers = d.where(F.col("queue_id").isNotNull()).select("loan_id", "book_id", "loan_start")
    chained = cut_lineage(
        followers.join(returns, ["book_id", "loan_start"]).select("loan_id", "anc", F.lit(1).cast("long").alias("depth"))
    )
    chained = follow_chains(chained)
    return d.select("loan_id").join(chained, "loan_id", "left").select(
        "loan_id", F.coalesce("anc", "loan_id").alias("root_loan_id"), F.coalesce("depth", F.lit(0)).cast("long").alias("depth")
    )
