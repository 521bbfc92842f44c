"""Spelling variants: words of a corpus that differ in one letter, tied to the form used most.

Two words one edit apart agree everywhere but in one window of the shorter
word.  So every word is filed once for each window, under the letters outside
it, and only words filed together are compared; a file that grows too large is
dealt to smaller windows.

Files are compared many at a time with a bit-sliced index.  For each place in
the window and each letter there is a set of bits, one for each word that has
the letter there.  All words are read against the index at once, one letter at
a time, and sets of bits follow which words agree so far, and which agree but
for one letter replaced, added (their places shift right) or left out (left).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import cut_lineage

LETTERS = "a-zÀ-ÿ"
MIN_CHARS = 5
MIN_COUNT = 3
# A word's variant is its form if it is found this many times as often.
FORM_RATIO = 2
# Words that are compared at once; also the size up to which a file keeps its window.
BLOCK = 4096
# Words that a task counts before it hands them on.
COUNTED_AT_ONCE = 500_000
_ALL = np.uint64(2**64 - 1)


def count_words(docs: DataFrame, text: str = "text", min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)``: runs of Latin letters, lower-cased in ASCII, that are long and common enough.

    Missing texts have no words.
    """
    pattern = re.compile(f"[{LETTERS}]{{{min_chars},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        hand_on = lambda: pa.record_batch({"word": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})
        for batch in batches:
            for value in batch.column(0).cast(pa.binary()):
                found.update(pattern.findall((value.as_py() or b"").lower().decode("utf-8", "replace")))
                if len(found) > COUNTED_AT_ONCE:
                    yield hand_on()
                    found.clear()
        yield hand_on()

    counted = docs.select(F.col(text).cast("string")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _pack(bits: np.ndarray) -> np.ndarray:
    """Rows of booleans (a multiple of 64) as rows of 64-bit integers."""
    return np.packbits(bits, axis=-1, bitorder="little").view("<u8")


def compare(inner: list[str], files: np.ndarray, width: np.ndarray, last: np.ndarray) -> np.ndarray:
    """For each word, the set of bits of the words in its file that are one edit away.

    ``inner`` holds the letters in the window: ``width`` of them, or one more in
    words that are longer.  A letter added behind the window belongs to the next
    window, unless the window is the ``last``.  Two of the longer words are not compared.
    """
    n, places = len(inner), int(width.max()) + 3
    points = np.zeros((n, places), dtype=np.uint32)
    for i, letters in enumerate(inner):
        points[i, : len(letters)] = np.frombuffer(letters.encode("utf-32-le"), dtype="<u4")
    letters, codes = np.unique(points, return_inverse=True)  # zero stands for the end
    codes = codes.reshape(points.shape)
    padded = -(-n // 64) * 64
    index = np.zeros((places, len(letters), padded // 64), dtype=np.uint64)
    for at in range(places):
        has = np.zeros((len(letters), padded), dtype=bool)
        has[codes[:, at], np.arange(n)] = True
        index[at] = _pack(has)
    member = np.zeros((int(files.max()) + 1, padded), dtype=bool)
    member[files, np.arange(n)] = True
    same = _pack(member)[files]
    longer = np.fromiter(map(len, inner), dtype=np.int64, count=n) > width
    replaced, added, left_out = (np.zeros_like(same) for _ in range(3))
    for at in range(places - 1):
        letter = codes[:, at]
        here, next_one = index[at, letter], index[at + 1, letter]
        differs = same & ~here & np.where((at == width) & ~last, np.uint64(0), _ALL)[:, None]
        replaced = replaced & here | differs
        added = (added | differs) & next_one
        left_out = (left_out & index[at - 1, letter] if at else left_out) | differs
        same &= here
    is_longer = np.zeros(padded, dtype=bool)
    is_longer[:n] = longer
    is_longer = _pack(is_longer)
    of_short = replaced & ~is_longer | added & is_longer
    return np.where(longer[:, None], left_out & ~is_longer, of_short)


def _best_of_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and most frequent one of the words near each word, file by file; rows come sorted by file."""
    rows: list[tuple] = []

    def work(rows: list[tuple]) -> pa.RecordBatch:
        number = {}
        rows = sorted(rows, key=lambda r: (-r[6], r[5]))  # so that the first bit of a set is the most frequent word
        files = np.array([number.setdefault(r[:5], len(number)) for r in rows])
        start, end, length = (np.array([r[i] for r in rows]) for i in (1, 2, 0))
        inner = [r[5][r[1] : len(r[5]) - (r[0] - r[2])] for r in rows]
        near = compare(inner, files, end - start, end == length)
        counts = np.bitwise_count(near).sum(axis=1, dtype=np.int64)
        found = np.flatnonzero(counts)
        word = (near[found] != 0).argmax(axis=1)
        bits = near[found, word]
        best = 64 * word + np.bitwise_count((bits & (~bits + np.uint64(1))) - np.uint64(1))
        return pa.record_batch({
            "word": pa.array([rows[i][5] for i in found], pa.string()),
            "n_near": pa.array(counts[found], pa.int64()),
            "form": pa.array([rows[i][5] for i in best], pa.string()),
            "form_n": pa.array([rows[i][6] for i in best], pa.int64()),
        })

    for batch in batches:
        for row in zip(*(batch.column(i).to_pylist() for i in range(7))):
            if len(rows) >= BLOCK and row[:5] != rows[-1][:5]:
                yield work(rows)
                rows = []
            rows.append(row)
    if rows:
        yield work(rows)


def _file(windows: DataFrame) -> DataFrame:
    """File words under the letters outside their windows ``[start, end)``."""
    return windows.select(
        "length", "start", "end", F.substr("word", F.lit(1), F.col("start")).alias("head"),
        F.when(F.col("end") == F.col("length"), "").otherwise(F.expr("right(word, length - end)")).alias("tail"), "word", "n",
    )


_FILE = ["length", "start", "end", "head", "tail"]


def _filed(words: DataFrame) -> DataFrame:
    """Every word under each third of its length, and of the length below it; smaller windows for large files."""
    shorter = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("length")).where("length > 0")
    bound = lambda i: F.floor(F.col("length") * i / 3).cast("int")
    thirds = F.explode(F.array(*(F.struct(bound(i).alias("start"), bound(i + 1).alias("end")) for i in range(3))))
    filed = _file(shorter.select("*", thirds.alias("w")).select("word", "n", "length", "w.*").where("start < end"))
    done = []
    while True:
        filed = cut_lineage(filed)
        large = filed.where("end - start > 1").groupBy(*_FILE).agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > BLOCK).drop("size")
        large = cut_lineage(large)
        if large.isEmpty():
            return _union([*done, filed])
        done.append(filed.join(large, _FILE, "left_anti"))
        middle = F.expr("cast((start + end) div 2 as int)")
        halves = F.explode(F.array(F.struct("start", middle.alias("end")), F.struct(middle.alias("start"), "end")))
        filed = _file(filed.join(large, _FILE, "left_semi").select("word", "n", "length", halves.alias("w")).select("word", "n", "length", "w.*"))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def group_spellings(words: DataFrame) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of distinct words with their numbers ``n``.

    Words are near if they differ in exactly one letter added, left out or
    replaced.  A word's ``form`` is the most frequent near word (of equal ones the
    first by its letters), if it is at least ``FORM_RATIO`` times as frequent; else
    NULL.  ``root`` is the end of the path from form to form.
    """
    words = cut_lineage(words.select("word", "n"))
    near = (
        _filed(words).repartition(*_FILE).sortWithinPartitions(*_FILE)
        .mapInArrow(_best_of_files, "word string, n_near long, form string, form_n long")
        .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best"))
    )
    common = -F.col("best.n") >= FORM_RATIO * F.col("n")
    tied = cut_lineage(words.join(near, "word", "left").select(
        "word", F.when(common, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.n")).alias("form_n"),
    ))
    return tied.join(_roots(tied.where("form is not null").select("word", F.col("form").alias("root"))), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(steps: DataFrame) -> DataFrame:
    """Follow ``(word, root)`` to the last root; the way is halved each time.

    Frequencies at least double from form to form, so a few rounds are enough.
    """
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = cut_lineage(steps.join(further, "root", "left"))
        if moved.where("further is not null").isEmpty():
            return moved.select("word", "root")
        steps = moved.select("word", F.coalesce("further", "root").alias("root"))


def find_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """The spelling variants among all words of ``docs``; see ``count_words`` and ``group_spellings``."""
    return group_spellings(count_words(docs, text))
