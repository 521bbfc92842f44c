"""Fill-in-the-middle training texts: prefix, middle and suffix of a text in an order that asks for the middle last.

Texts are cut between tokens (a run of the letters A to Z, or any other single
character).  Where the n-th token ends is found without making tokens: a
wavelet matrix over the classes of all bytes tells how many tokens begin, and
how many characters there are, before any byte, and bisection on these counts
finds both cuts of all texts of a batch at once.  Everything else is built from
column expressions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.llm.batches import parts_by_size, utf8_bytes
from shelfwise.llm.wavelet import WaveletMatrix

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
# Classes of bytes: a letter after a letter, a further byte of a character, the first letter of a run, any other character.
_INSIDE, _FURTHER, _WORD, _SIGN = range(4)
# Percent of texts left as they are, and of the others those with the suffix first.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20


def _classes(letters: np.ndarray, starts: np.ndarray) -> np.ndarray:
    lower = letters | 0x20
    letter = (lower >= ord("a")) & (lower <= ord("z"))
    joined = np.zeros(len(letters), dtype=bool)
    joined[1:] = letter[1:] & letter[:-1]
    joined[starts[starts < len(letters)]] = False
    found = np.where(letter, np.where(joined, _INSIDE, _WORD), np.where(letters & 0xC0 == 0x80, _FURTHER, _SIGN))
    return found.astype(np.uint8)


def cut_places(texts: pa.Array, draws: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Number of tokens of each text, and for each draw the characters before its cut.

    The cut lies after ``draw % (n + 1)`` of the n tokens of a text.
    """
    letters, bounds = utf8_bytes(texts)
    starts, ends = bounds[:-1], bounds[1:]
    matrix = WaveletMatrix(_classes(letters, starts), bits=2)
    begun = lambda at: matrix.rank(_WORD, at) + matrix.rank(_SIGN, at)
    characters = lambda at: at - matrix.rank(_FURTHER, at)
    before, first_character = begun(starts), characters(starts)
    n = begun(ends) - before
    cuts = []
    for draw in draws:
        most = before + draw % (n + 1)
        low, high = starts, ends  # the cut is the last byte with at most so many tokens begun before it
        while (low < high).any():
            middle = (low + high + 1) >> 1
            fits = begun(middle) <= most
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        cuts.append(characters(low) - first_character)
    return n, cuts


def _cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    done, n, cuts = 0, [], []
    for part in parts_by_size(texts):
        draws = [d[done : done + len(part)].to_numpy(zero_copy_only=False) for d in (first, second)]
        done += len(part)
        found, places = cut_places(part, draws)
        n.append(found)
        cuts.append(np.sort(places, axis=0))
    first, second = np.concatenate(cuts, axis=1)
    return pa.StructArray.from_arrays([pa.array(np.concatenate(n)), pa.array(first), pa.array(second)], ["n", "first", "second"])


def rearrange(text: Column, key: Column, seed: int = 1) -> Column:
    """``struct<n, form, prefix_chars, middle_chars, output>`` of each text.

    Cuts and form are drawn from a hash of ``seed`` and ``key``, so they are the
    same in every run.  ``n`` is the number of tokens.  ``form`` is ``plain`` (the
    text itself; then there are no lengths), ``psm`` or ``spm``, by which part comes
    first.  Texts that are empty, missing or hold a marker stay plain.  A
    missing key counts as an empty one.
    """
    text = F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (
        F.when((text == "") | marked | (draw(2) % 100 >= 100 - PLAIN_PERCENT), PLAIN)
        .when(draw(3) % 100 < SUFFIX_FIRST_PERCENT, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )

    find_cuts = F.arrow_udf(_cuts, "struct<n: bigint, first: bigint, second: bigint>")

    def build(x: Column) -> Column:
        cuts, form = x["cuts"], x["form"]
        part = lambda start, length: F.substr(text, (start + 1).cast("int"), length.cast("int"))
        prefix = F.concat(F.lit(PREFIX), part(F.lit(0), cuts["first"]))
        middle = F.concat(F.lit(MIDDLE), part(cuts["first"], cuts["second"] - cuts["first"]))
        suffix = F.concat(F.lit(SUFFIX), F.substr(text, (cuts["second"] + 1).cast("int")))
        output = F.when(form == PLAIN, text).when(form == PREFIX_FIRST, F.concat(prefix, suffix, middle)).otherwise(F.concat(suffix, prefix, middle))
        return F.struct(
            cuts["n"].alias("n"), form.alias("form"), F.when(form != PLAIN, cuts["first"]).alias("prefix_chars"),
            F.when(form != PLAIN, cuts["second"] - cuts["first"]).alias("middle_chars"), output.alias("output"),
        )

    return F.transform(F.array(F.struct(find_cuts(text, draw(0), draw(1)).alias("cuts"), form.alias("form"))), build)[0]


def restore(output: Column, form: Column) -> Column:
    """The text that was rearranged."""
    parts = F.split(output, "<[PSM]>")
    joined = lambda *order: F.concat(*(F.get(parts, F.lit(i)) for i in order))
    return F.when(form == PLAIN, output).when(form == PREFIX_FIRST, joined(1, 3, 2)).otherwise(joined(2, 3, 1))
