"""Personal data in texts: patterns, and words that give a person away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern.  Around each find, the corpus shows which words keep company with it:
if a word stands near one and the same value so often that reading the word
leaves at most ``MAX_SURPRISE`` bits of doubt about the value, the word
discloses it and is personal data as well, wherever in the corpus it stands: far
from the value, the word alone gives the person away.  Everything is built-in
column expressions, joins and aggregates.

Places are code points from the start of the text, ends exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.cleaning import let
from shelfwise.session import run_folder

KINDS = ("email", "ip", "card", "phone", "term")
# A quantifier with a second + never gives back what it took; none of these patterns needs that, and long runs stay linear.
_LOCAL = "A-Za-z0-9._%+-"
EMAIL = rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
VALID_IP = rf"^(?:{_BYTE}\.){{3}}{_BYTE}$"
TERM = r"\p{L}[\p{L}\p{N}'-]++"

# Characters on either side of a value that count as its company.
CONTEXT = 100
# Different contexts in which a word must stand near a value.
MIN_CONTEXTS = 3
MAX_SURPRISE = 1.0

_SPAN = "array<struct<kind: int, start: int, end: int, value: string>>"


def locate(text: Column, pattern: str, kind: int, wanted: Callable[[Column], Column] | None = None) -> Column:
    """All matches of a pattern, or those that are ``wanted``, leftmost first, with their places.

    The text between the matches and the matches themselves add up to the places.
    """

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["hit"].alias("value"))
        found = F.concat(state["found"], F.array(span))
        if wanted:
            found = F.when(wanted(pair["hit"]), found).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = lambda h: F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(h)).alias("gap"), h.alias("hit"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("found"))
    return F.aggregate(let(hits, pairs), start, add, lambda state: state["found"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def total(reverse: Column) -> Column:
        digit = lambda i: F.substring(reverse, i, F.lit(1)).cast("int")
        doubled = lambda d: 2 * d - F.when(d > 4, 9).otherwise(0)
        weigh = lambda i: F.when(i % 2 == 0, doubled(digit(i))).otherwise(digit(i))
        return F.aggregate(F.sequence(F.lit(1), F.length(reverse)), F.lit(0), lambda s, i: s + weigh(i))

    return let(F.reverse(_digits(value)), total) % 10 == 0


def pattern_spans(text: Column) -> Column:
    """Values found by pattern: ``array<struct<kind, start, end, value>>`` by kind and place; never NULL for a text."""
    nothing = F.array().cast(_SPAN)
    n_digits = lambda s: F.length(_digits(s["value"]))
    emails = F.when(F.contains(text, F.lit("@")), locate(text, EMAIL, 0)).otherwise(nothing)
    ips = F.when(text.rlike(IP), F.filter(locate(text, IP, 1), lambda s: s["value"].rlike(VALID_IP))).otherwise(nothing)
    is_card = lambda s: n_digits(s).between(16, 19) & _passes_luhn(s["value"])
    cards = F.when(text.rlike("[0-9](?:[ -]?[0-9]){15}"), F.filter(locate(text, CARD, 2), is_card)).otherwise(nothing)
    is_phone = lambda s: n_digits(s).between(8, 15)
    phones = F.when(text.rlike(r"\+[0-9]"), F.filter(locate(text, PHONE, 3), is_phone)).otherwise(nothing)
    return F.concat(emails, ips, cards, phones)


def _neighbours(found: DataFrame) -> DataFrame:
    """``(value, context, term, row, at)``: the words around each value, with their places."""
    def context(s: Column) -> Column:
        begin = F.greatest(s["start"] - CONTEXT, F.lit(0))
        return F.struct(s["value"], s["start"], s["end"], begin.alias("begin"),
                        F.substring(F.col("text"), begin + 1, s["end"] + CONTEXT - begin).alias("context"))

    row = F.monotonically_increasing_id().alias("row")
    around = found.where(F.size("spans") > 0).select("text", "spans", row).select("row", F.explode(F.transform("spans", context)).alias("s"))
    words = around.select("row", "s.*").withColumn("word", F.explode(locate(F.col("context"), TERM, 4)))
    start, end = F.col("begin") + F.col("word.start"), F.col("begin") + F.col("word.end")
    cut_off = ((F.col("word.start") == 0) & (F.col("begin") > 0)) | (F.col("word.end") == F.col("end") + CONTEXT - F.col("begin"))
    outside = (end <= F.col("start")) | (start >= F.col("end"))
    return words.where(outside & ~cut_off).select(
        "value", F.xxhash64("context").alias("context"), F.lower("word.value").alias("term"), "row", start.alias("at")
    )


def _disclosing_terms(found: DataFrame) -> DataFrame:
    """``(term)``: the distinct words that disclose a value near them."""
    together = (
        # A word between two mentions of a value stands near it once.
        _neighbours(found).groupBy("value", "term", "row", "at").agg(F.min("context").alias("context"))
        .groupBy("value", "term", "context").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("value", "term").agg(F.sum("n").alias("n_near"), F.count(F.lit(1)).alias("n_contexts"))
        .where(F.col("n_contexts") >= MIN_CONTEXTS)
    )
    words = found.select(F.explode(F.regexp_extract_all("text", F.lit(TERM), F.lit(0))).alias("word"))
    totals = words.groupBy(F.lower("word").alias("term")).agg(F.count(F.lit(1)).alias("n_total"))
    surprise = -F.log2(F.col("n_near") / F.col("n_total"))
    return together.join(totals, "term").where(surprise <= MAX_SURPRISE).select("term").distinct()


def _texts_with_terms(found: DataFrame) -> DataFrame:
    """``(doc_id, text_key, terms)``: the disclosing words of each text that has any."""
    # Stored, both tables have a known size: while they are small they are sent to the texts, and no text is shuffled.
    spark, folder = found.sparkSession, run_folder(found.sparkSession, "personal-data")
    _disclosing_terms(found).write.parquet(f"{folder}/terms")
    words = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(TERM), F.lit(0)), F.lower))
    told = found.select("doc_id", "text_key", F.explode(words).alias("term")).join(spark.read.parquet(f"{folder}/terms"), "term")
    told.groupBy("doc_id", "text_key").agg(F.collect_set("term").alias("terms")).write.parquet(f"{folder}/texts")
    return spark.read.parquet(f"{folder}/texts")


def _term_spans(text: Column, terms: Column, spans: Column) -> Column:
    """All places of ``terms`` in a text, but for those inside one of ``spans``."""
    is_term = lambda word: F.array_contains(terms, F.lower(word))
    inside = lambda t: F.exists(spans, lambda s: (s["start"] <= t["start"]) & (t["end"] <= s["end"]))
    places = F.filter(locate(text, TERM, 4, is_term), lambda t: ~inside(t))
    return F.transform(places, lambda t: F.struct(t["kind"], t["start"], t["end"], F.lower(t["value"]).alias("value")))


def find_personal_data(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``(doc_id, spans)`` for each row: all personal data by kind and place.

    A span is ``struct<kind, start, end, value>`` with ``kind`` an index into
    ``KINDS``.  Missing and empty texts have no spans; repeated rows are
    reported each.
    """
    return _with_spans(docs, text, doc_id).select("doc_id", "spans")


def _with_spans(docs: DataFrame, text: str, doc_id: str, *more: Column) -> DataFrame:
    content = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(F.col(doc_id).alias("doc_id"), content.alias("text"), F.xxhash64(content).alias("text_key"), pattern_spans(content).alias("spans"), *more)
    extra = _texts_with_terms(found.select("doc_id", "text", "text_key", "spans"))
    extra = extra.select(F.col("doc_id").alias("extra_id"), F.col("text_key").alias("extra_key"), "terms")
    joined = found.join(extra, F.col("doc_id").eqNullSafe(F.col("extra_id")) & (F.col("text_key") == F.col("extra_key")), "left")
    more_spans = F.when(F.col("terms").isNotNull(), _term_spans(F.col("text"), F.col("terms"), F.col("spans"))).otherwise(F.array().cast(_SPAN))
    return joined.withColumn("spans", F.concat("spans", more_spans)).drop("terms", "extra_id", "extra_key", "text_key")


def mask(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; spans that overlap become one."""

    def add(state: Column, s: Column) -> Column:
        kind = F.element_at(F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS)), s["kind"] + 1)
        piece = F.when(s["start"] >= state["at"], F.concat(F.substring(text, state["at"] + 1, s["start"] - state["at"]), kind)).otherwise("")
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["pieces"], F.array(piece)).alias("pieces"))

    by_place = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], (-s["end"]).alias("before"), s["end"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces"))
    rest = lambda state: F.concat(F.array_join(state["pieces"], ""), F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(by_place, start, add, rest))


def remove_personal_data(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The same rows and columns with personal data masked in the text; missing texts stay missing."""
    rest = [c for c in docs.columns if c != text]
    found = _with_spans(docs, text, doc_id, F.struct(*(F.col(f"`{c}`") for c in rest)).alias("rest"), F.col(text).isNull().alias("missing"))
    masked = F.when(~F.col("missing"), mask(F.col("text"), F.col("spans"))).alias(text)
    return found.select(*(masked if c == text else F.col(f"rest.`{c}`") for c in docs.columns))
