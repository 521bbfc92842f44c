"""Quality rules: clean a text line by line, then judge what is left.

Everything here is a built-in column expression.  A line is removed if it has
no end of a sentence, looks like navigation, or carries boilerplate.  Lines that
were wrapped in the middle of a sentence are judged together.  A
document is rejected if that removes too much of its text, or if its words as a
whole are too few or too repetitive.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of anything but ASCII white space.
BLANKS = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"
# A sentence ends with one of these, perhaps inside closing quotes or brackets.  Lines without any are menus or titles.
END_MARKS = ".!?…:;؟۔।॥።"
CLOSING = "\"'”’»)\\]"
# These end a sentence without a blank behind them.
WIDE_END_MARKS = "。！？．｡"
SENTENCE_END = rf"[{END_MARKS}][{CLOSING}]*(?:[ \t-\r]|$)|[{WIDE_END_MARKS}]"
# A line this long that ends in the middle of a sentence goes on in the next line.
WRAPPED_CHARS = 50
# The line is looked at only from its break backwards, so long lines cost no more than short ones.
WRAPPED = rf"\n(?<=[^\n]{{{WRAPPED_CHARS - 1}}}[^\n{END_MARKS}{WIDE_END_MARKS}{CLOSING}]\n)(?=[^\n])"
# Stands for the line break inside a wrapped sentence; texts hardly have this character.
_JOINT = "\ue000"
# Phrases that web pages repeat around their text.
BOILERPLATE = (
    "all rights reserved", "accept cookies", "cookie policy", "privacy policy", "terms of use", "terms of service",
    "enable javascript", "lorem ipsum", "subscribe to our newsletter", "click here", "back to top",
)
MAX_SYMBOL_SHARE = 0.03
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST_SHARE = 0.3


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def count_symbols(text: Column) -> Column:
    return F.length(text) - F.length(F.translate(text, SYMBOLS, ""))


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, BLANKS), lambda w: w != "")


def count_repeated_words(words: Column) -> Column:
    """Words that lie in a run of three words found twice or more, the first time included.

    Runs are compared by a 64-bit hash and sorted with their places, so the
    work grows as n log n with the text.
    """

    def covered(runs: Column) -> Column:
        def count(ordered: Column) -> Column:
            repeated = F.filter(ordered, lambda r, i: F.coalesce(
                (F.get(ordered, i + 1)["run"] == r["run"]) | F.coalesce(F.get(ordered, i - 1)["run"] == r["run"], F.lit(False)),
                F.get(ordered, i - 1)["run"] == r["run"],
                F.lit(False),
            ))
            starts = F.sort_array(F.transform(repeated, lambda r: r["at"]))
            new_words = lambda s: F.transform(s, lambda at, i: F.least(F.coalesce(F.get(s, i + 1) - at, F.lit(3)), F.lit(3)))
            return F.aggregate(let(starts, new_words), F.lit(0), lambda total, n: total + n)

        places = F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at")))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(let(F.sort_array(places), count))

    def runs_of(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(w[i], w[i + 1], w[i + 2]))

    return let(words, lambda w: F.when(F.size(w) < 4, 0).otherwise(let(runs_of(w), covered)))


def _good_line(line: Column) -> Column:
    shouted = line.rlike(r"\p{Lu}") & ~line.rlike(r"\p{Ll}")
    boilerplate = let(F.lower(line), lambda low: reduce(or_, (F.contains(low, F.lit(phrase)) for phrase in BOILERPLATE)))
    return line.rlike(SENTENCE_END) & (count_symbols(line) <= MAX_SYMBOL_SHARE * F.length(line)) & ~shouted & ~boilerplate


def _paragraphs(text: Column) -> Column:
    """The lines of a text, those of a wrapped sentence joined."""
    return F.split(F.regexp_replace(text, WRAPPED, _JOINT), "\n")


def judge_quality(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: its word figures, its cleaned text and whether it is kept.

    ``base_failed`` marks texts under ``MIN_WORDS`` words or with more than
    ``MAX_REPEATED_PERCENT`` percent of words in repeated runs.  ``kept`` is
    false for these and for texts that lose over ``MAX_LOST_SHARE`` of their
    characters with the removed lines; ``clean_text`` has the other lines.
    Missing and blank texts have no words and fail.  Repeated rows are judged
    one by one.
    """
    read = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    parts = read.select("doc_id", F.col("text"), words_of(F.col("text")).alias("words"), lines.alias("lines"))
    figures = parts.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count_symbols(F.col("text")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        count_repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.length(F.array_join("lines", "\n")).alias("n_chars"),
        F.translate(F.array_join(F.filter(_paragraphs(F.array_join("lines", "\n")), _good_line), "\n"), _JOINT, "\n").alias("clean_text"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    enough = F.length("clean_text") >= (1 - MAX_LOST_SHARE) * F.col("n_chars")
    return figures.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & enough).alias("kept"), "clean_text",
    )
