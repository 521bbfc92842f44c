"""Finding training texts that contain items of a benchmark.

The benchmark is the small side: its items form an inverted index with BM25
weights, each item's weights scaled so that any copy that may still count
reaches one threshold.  Every passage of every training text is a query.  A
passage's score for an item is the weight that its words cover.  Block-max WAND skips items that cannot
reach the threshold, so each passage finds all items above it without scoring
the rest.  What is found is verified word by word: the item's question and its
answer must each stand in the text, but for a fifth of their words.  An answer
of two to four words may differ in one word if it stands next to its question;
an answer of one word must be there.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.setsketch import mix
from shelfwise.llm.words import WordTable

K1, B = 1.2, 0.75
FAR = 1 << 20
ITEMS_PER_BLOCK = 4
RUN_WORDS = 5
MIN_SCORE = 0.75
MIN_OVERLAP = 0.8
# Characters of benchmark text in one index; a larger benchmark is indexed and searched in parts.
INDEX_CHARACTERS = 500_000


def _term(word: str) -> str:
    """A word as it is compared: lower case, without signs at its ends."""
    word = word.lower()
    if word.isalnum():
        return word
    start, end = 0, len(word)
    while start < end and not word[start].isalnum():
        start += 1
    while end > start and not word[end - 1].isalnum():
        end -= 1
    return word[start:end]


def _runs(terms: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` terms."""
    if len(terms) < n:
        return np.empty(0, dtype=np.uint64)
    mixed = np.full(len(terms) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        mixed = mix(mixed + terms[i : len(terms) - n + 1 + i].astype(np.uint64))
    return mixed


def _spare(n: int) -> int:
    """Words of a part of ``n`` words that may differ wherever it stands."""
    return int(n * (1 - MIN_OVERLAP) + 1e-9)


def _edits(part: np.ndarray, terms: np.ndarray, begin: np.ndarray | int = 0) -> np.ndarray:
    """Fewest words changed, added or left out between ``part`` and a passage, for each place where the passage may end.

    ``begin`` is what it costs to begin at each place.
    """
    place = np.arange(len(terms) + 1)
    fewest = np.zeros(len(terms) + 1, dtype=np.int64) + begin
    for word in part:
        row = fewest + 1
        row[1:] = np.minimum(row[1:], fewest[:-1] + (terms != word))
        fewest = np.minimum.accumulate(row - place) + place
    return fewest


def _follows(first: np.ndarray, second: np.ndarray, terms: np.ndarray) -> bool:
    """Whether ``second``, but for one word, comes right after ``first``."""
    edits = _edits(first, terms)
    around = np.pad(edits, 1, constant_values=FAR)
    ends = (edits <= _spare(len(first))) & (edits <= around[:-2]) & (edits <= around[2:])
    return bool(_edits(second, terms, np.where(ends, 0, FAR)).min() <= 1)


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's text up to its last sentence, and that sentence; the answer is empty if there is one sentence."""
    body = text.rstrip(" \t\r\n.?!")
    cut = max(body.rfind(mark) for mark in (". ", "? ", "! ", "\n"))
    return (text[: cut + 1], text[cut + 1 :]) if cut >= 0 else (text, "")


class BenchmarkIndex:
    """Inverted index of benchmark items; built from ``(item_id, text)`` pairs."""

    def __init__(self, items: list[tuple[int, str]]):
        self.terms: dict[str, int] = {}
        self.item_ids: list[int] = []
        self.parts: list[list[np.ndarray]] = []  # words of the question and of the answer
        counted: list[dict[int, int]] = []
        for item_id, text in items:
            parts = [self._learn(part) for part in question_and_answer(text)]
            words = np.concatenate(parts)
            if len(words):
                self.item_ids.append(item_id)
                self.parts.append([p for p in parts if len(p)])
                counted.append(dict(zip(*(x.tolist() for x in np.unique(words, return_counts=True)))))
        sizes = [sum(c.values()) for c in counted]
        spare = [sum(max(_spare(len(p)), int(len(p) > 1)) for p in parts) for parts in self.parts]
        self.longest = max(map(sum, zip(sizes, spare)), default=1)
        mean = sum(sizes) / max(1, len(sizes))
        frequency = np.zeros(len(self.terms))
        for c in counted:
            frequency[list(c)] += 1
        idf = np.log1p((len(counted) - frequency + 0.5) / (frequency + 0.5))
        postings: dict[int, list[tuple[int, float]]] = defaultdict(list)
        for item, (c, size) in enumerate(zip(counted, sizes)):
            weights = {t: idf[t] * n * (K1 + 1) / (n + K1 * (1 - B + B * size / mean)) for t, n in c.items()}
            total = sum(weights.values())
            # What is left of the weight when the heaviest words are those that differ must still reach MIN_SCORE.
            heaviest = sorted(weights.values(), reverse=True)
            left = max(total - sum(heaviest[: spare[item]]), heaviest[-1])
            scale = max(1 / total, MIN_SCORE / left)
            for t, w in weights.items():
                postings[t].append((item, w * scale))
        self.items = [[i for i, _ in postings[t]] for t in range(len(self.terms))]
        self.weights = [[w for _, w in postings[t]] for t in range(len(self.terms))]
        # The highest weight of each term in each block of items.
        self.block_max = np.zeros((len(self.terms), len(sizes) // ITEMS_PER_BLOCK + 1), dtype=np.float32)
        for t, (items, weights) in enumerate(zip(self.items, self.weights)):
            np.maximum.at(self.block_max[t], np.array(items) // ITEMS_PER_BLOCK, weights)
        self._words: WordTable | None = None

    def _learn(self, text: str) -> np.ndarray:
        found = [t for t in map(_term, text.split()) if t]
        return np.array([self.terms.setdefault(t, len(self.terms)) for t in found], dtype=np.int64)

    def search(self, terms: np.ndarray, least: float) -> set[int]:
        """All items of which distinct ``terms`` cover a weight of ``least`` or more (block-max WAND)."""
        # No item of a block can score more than the block's highest weights together.
        promising = np.flatnonzero(self.block_max[terms].sum(axis=0) >= least - 1e-5)
        found = set()
        for block in promising.tolist():
            highest = self.block_max[terms, block]
            first, end = block * ITEMS_PER_BLOCK, (block + 1) * ITEMS_PER_BLOCK
            cursors = []
            for t, bound in zip(terms[highest > 0].tolist(), highest[highest > 0].tolist()):
                at = bisect_left(self.items[t], first)
                cursors.append([self.items[t][at], bound, t, at])
            while cursors:
                cursors.sort()
                # The pivot is the first item that the terms up to it could lift over the threshold.
                bound, pivot = 0.0, None
                for item, highest_weight, _, _ in cursors:
                    bound += highest_weight
                    if bound >= least - 1e-5:
                        pivot = item
                        break
                if pivot is None:
                    break
                if cursors[0][0] == pivot:
                    if sum(self.weights[t][at] for item, _, t, at in cursors if item == pivot) >= least - 1e-9:
                        found.add(pivot)
                    target = pivot + 1
                else:
                    target = pivot
                for cursor in cursors:
                    if cursor[0] < target:
                        items = self.items[cursor[2]]
                        cursor[3] = bisect_left(items, target, cursor[3])
                        cursor[0] = items[cursor[3]] if cursor[3] < len(items) else end
                cursors = [c for c in cursors if c[0] < end]
        return found

    def _overlap(self, item: int, terms: np.ndarray, runs: dict[int, np.ndarray]) -> float:
        """Share of an item's question or answer that stands among ``terms``, whichever is lower; 0 if it is too little."""

        def found(part: np.ndarray, n: int) -> np.ndarray:
            if n not in runs:
                runs[n] = _runs(terms, n)
            return np.isin(np.unique(_runs(part, n)), runs[n])

        parts, shares = self.parts[item], []
        for part in parts:
            # A short part is compared as one run of its own length.
            share = float(found(part, min(RUN_WORDS, len(part))).mean())
            # A word that differs breaks two pairs at most.
            if share < MIN_OVERLAP and 0 < np.sum(~found(part, 2)) <= 2 * _spare(len(part)):
                share = max(share, 1 - int(_edits(part, terms).min()) / len(part))
            shares.append(share)
        low = int(np.argmin(shares))
        if shares[low] >= MIN_OVERLAP:
            return shares[low]
        if len(parts) == 2 and shares[1 - low] >= MIN_OVERLAP and 1 < len(parts[low]) < RUN_WORDS and _spare(sum(map(len, parts))):
            way = 1 if low == 1 else -1  # a short question is looked for backwards from its answer
            if _follows(parts[1 - low][::way], parts[low][::way], terms[::way]):
                return 1 - 1 / len(parts[low])
        return 0.0

    def leaks(self, text: str | None) -> list[tuple[int, float]]:
        """Items that stand in a text, with the share of their words found there."""
        if self._words is None:
            self._words = WordTable(lambda word: self.terms.get(t, -1) if (t := _term(word)) else -2)
        self._words.trim()
        words = (text or "").split()
        terms = np.fromiter(map(self._words.__getitem__, words), dtype=np.int64, count=len(words))
        terms = terms[terms > -2]  # signs alone are no words
        # An item fits into one of these passages wherever it begins.
        candidates: set[int] = set()
        for start in range(0, max(1, len(terms) - self.longest), self.longest):
            known = np.unique(terms[start : start + 2 * self.longest])
            known = known[known >= 0]
            if len(known):
                candidates |= self.search(known, MIN_SCORE)
        found = []
        runs: dict[int, np.ndarray] = {}
        for item in sorted(candidates):
            overlap = self._overlap(item, terms, runs)
            if overlap:
                found.append((self.item_ids[item], overlap))
        return found

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_words": None}


def build_indexes(benchmark: DataFrame, text: str = "text", item_id: str = "item_id") -> list:
    """Broadcast indexes of a benchmark, each over at most about ``INDEX_CHARACTERS`` of text.

    Items without words are left out.
    """
    items = benchmark.select(F.col(item_id).cast("long").alias("item_id"), F.col(text).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_parts = size // INDEX_CHARACTERS + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts))
    context = benchmark.sparkSession.sparkContext
    return [
        context.broadcast(BenchmarkIndex([tuple(r) for r in items.where(part == p).orderBy("item_id", "text").toLocalIterator()]))
        for p in range(n_parts)
    ]


def leaked_items(text, indexes: list):
    """Column with the benchmark items in each text: ``array<struct<item_id, overlap>>``, empty if there are none."""

    @F.arrow_udf("array<struct<item_id: bigint, overlap: double>>")
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("overlap", pa.float64())]))
        found = []
        for text in texts:
            leaks = [leak for index in indexes for leak in index.value.leaks(text.as_py())]
            found.append([{"item_id": i, "overlap": s} for i, s in sorted(leaks, key=lambda leak: (leak[0] is None, leak[0] or 0))])
        return pa.array(found, kind)

    return find.asNondeterministic()(text)  # so that a filter on the result does not compute it twice


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``(doc_id, item_id, overlap)`` for each benchmark item that stands in a document.

    ``overlap`` is the share of the item's words or word runs found, in its
    question or its answer, whichever is lower.  Missing texts and an empty benchmark give
    no rows.
    """
    found = docs.select(F.col(doc_id).alias("doc_id"), leaked_items(F.col(text), build_indexes(benchmark)).alias("leaks"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.overlap")
