"""Titles that differ only in case, accents, blanks or a few letters.

Two titles at most two edits apart share at least one of three parts of the
shorter one, moved by two characters at most.  So titles meet by such parts
instead of in pairs.  Many titles can share a part ("The Complete Works of
..."): where a group is large, the shared part is cut away and the rests meet by
their own parts, until the groups are small or the rests so short that all
their forms with up to two letters left out can be listed.  No pair is lost.
"""

from __future__ import annotations

import re
import unicodedata
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.graph import connected_components
from shelfwise.session import cut_lineage

MAX_EDITS = 2
# One edit for so many characters of the longer title.
CHARACTERS_PER_EDIT = 10
# Pairs of titles that are compared directly in a group.
PAIRS_AT_ONCE = 10_000
# Rests of at most this length meet by what stays when letters are left out.
SHORT_REST = 12
# Characters with the Unicode property White_Space.
BLANKS = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
PARTS = MAX_EDITS + 1
# How much longer the longer title is, the part, and how far it may have moved there.
MOVES = [
    (longer, part, shift)
    for longer in range(MAX_EDITS + 1) for part in range(PARTS) for shift in range(-MAX_EDITS, MAX_EDITS + 1)
    if abs(shift) + abs(longer - shift) <= MAX_EDITS
]


def comparable_title(title: Column) -> Column:
    """The title in lower case, without accents, and with single blanks between words only."""

    @F.arrow_udf("string")
    def simplify(titles: pa.Array) -> pa.Array:
        forms = []
        for text in titles.to_pylist():
            if text is not None:
                letters = (c for c in unicodedata.normalize("NFD", text.lower()) if unicodedata.category(c) != "Mn")
                text = re.sub(BLANKS, " ", "".join(letters)).strip(" ")
            forms.append(text)
        return pa.array(forms, pa.string())

    return simplify(title)


def _numbers(form: Column | str) -> Column:
    return F.regexp_extract_all(form, F.lit("[0-9]+"), F.lit(0))


def _by_parts(rows: DataFrame) -> DataFrame:
    """Rows for each part by which a title can meet others of its group, with that part cut away."""
    moves = F.array(*[F.struct(F.lit(g).alias("longer"), F.lit(p).alias("part"), F.lit(s).alias("shift")) for g, p, s in MOVES])
    fits = lambda m: (m["longer"] == F.length("rest") - F.col("size")) & (~F.col("shorter") | (m["shift"] == 0))
    border = lambda part: F.floor(part * F.col("size") / PARTS).cast("int")
    placed = rows.select("*", F.explode(F.filter(moves, fits)).alias("m")).withColumns({
        "start": border(F.col("m.part")) + F.col("m.shift"), "taken": border(F.col("m.part") + 1) - border(F.col("m.part")),
    }).where("start >= 0 and start + taken <= length(rest)")
    return placed.select(
        "id", "form", "shorter",
        F.expr("concat(substring(rest, 1, start), substring(rest, start + taken + 1))").alias("rest"),
        (F.col("size") - F.col("taken")).alias("size"),
        F.xxhash64("group", "size", "m.part", F.expr("substring(rest, start + 1, taken)")).alias("group"),
    )


def _one_left_out(text: Column) -> Column:
    places = F.filter(F.sequence(F.lit(0), F.length(text)), lambda i: i < F.length(text))
    return F.transform(places, lambda i: F.concat(F.substr(text, F.lit(1), i), F.substr(text, i + 2)))


def _by_letters_left_out(rows: DataFrame) -> DataFrame:
    """Rows for each form of a title's rest with up to ``MAX_EDITS`` letters left out."""
    left = rows.withColumn("left", F.array("rest"))
    for _ in range(MAX_EDITS):
        left = left.withColumn("left", F.array_distinct(F.concat("left", F.flatten(F.transform("left", _one_left_out)))))
    return left.withColumn("left", F.explode("left")).select("id", "form", "shorter", F.xxhash64("group", "left").alias("group"))


def _by_group(rows: DataFrame, others: DataFrame, how: str = "inner") -> DataFrame:
    """Join rows of the same group.

    A title has dozens of rows, but Spark takes them for as small as the export they come
    from.  Without the hint it would send one side whole through the driver.
    """
    return rows.join(others.hint("merge"), "group", how)


def _alike_in_groups(rows: DataFrame) -> DataFrame:
    """``(src, dst)`` for the alike titles among those that share a group."""
    side = lambda name: [F.col("id").alias(f"{name}_id"), F.col("form").alias(name)]
    pairs = _by_group(rows.where("shorter").select("group", *side("a")), rows.where("not shorter").select("group", *side("b")))
    longest = F.greatest(F.length("a"), F.length("b"))
    edits = F.levenshtein("a", "b", MAX_EDITS)  # -1 beyond that
    return pairs.where((F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))).where(
        (edits >= 0) & (edits * CHARACTERS_PER_EDIT <= longest) & (_numbers("a") == _numbers("b"))
    ).select(F.col("a_id").alias("src"), F.col("b_id").alias("dst")).distinct()


def alike_titles(forms: DataFrame, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """``(src, dst)`` ids of all pairs of different titles that are alike, from distinct ``(id, form)``.

    Alike titles contain the same numbers and are at most two edits apart, and at
    most one for every ten characters of the longer one.
    """
    # The longer title of a pair has ten characters or more, the other one less at most.
    long_enough = forms.where(F.length("form") >= CHARACTERS_PER_EDIT - 1).select(
        "id", "form", F.col("form").alias("rest"), F.length("form").alias("length"), F.xxhash64(_numbers("form")).alias("group"))
    # Each title is the shorter one of some pairs and the longer one of others; `size` is the length of the shorter one.
    roles = [F.struct(F.lit(longer is None).alias("shorter"), (F.col("length") - (longer or 0)).alias("size")) for longer in (None, *range(MAX_EDITS + 1))]
    rows = _by_parts(long_enough.select("*", F.explode(F.array(*roles)).alias("role")).select("id", "form", "rest", "group", "role.*"))
    found = []
    while True:
        rows = cut_lineage(rows)
        counts = rows.groupBy("group").agg(F.count_if("shorter").alias("a"), F.count_if(~F.col("shorter")).alias("b"))
        # A title meets itself in each of its groups.
        met = cut_lineage(counts.where("a > 0 and b > 1").select("group", (F.col("a") * F.col("b") > pairs_at_once).alias("large")))
        found.append(_alike_in_groups(_by_group(rows, met.where("not large"), "left_semi")))
        # Stored first, or Spark would leave letters out of all rows before it picks those of large groups.
        large = cut_lineage(_by_group(rows, met.where("large"), "left_semi"))
        found.append(_alike_in_groups(_by_letters_left_out(large.where(F.col("size") <= SHORT_REST))))
        rows = large.where(F.col("size") > SHORT_REST)
        if rows.isEmpty():
            return reduce(DataFrame.unionByName, found).distinct()
        rows = _by_parts(rows)


def title_variants(feed: DataFrame, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """``(src_ord, first_src_ord)``: the first export row of each row's group of alike titles.

    Groups are connected sets: a title belongs to all that a path of alike titles
    leads to.  A row without title is a group of its own.
    """
    rows = cut_lineage(feed.select("src_ord", comparable_title(F.col("title")).alias("form")))
    forms = cut_lineage(rows.where("form is not null").groupBy("form").agg(F.min("src_ord").alias("id")))
    groups = connected_components(alike_titles(forms, pairs_at_once))
    firsts = forms.join(groups, forms["id"] == groups["node"], "left").select("form", F.coalesce("label", "id").alias("first_src_ord"))
    return rows.join(firsts, "form", "left").select("src_ord", F.coalesce("first_src_ord", "src_ord").alias("first_src_ord"))
