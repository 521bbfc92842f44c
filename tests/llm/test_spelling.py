"""Spelling variants against a comparison of all pairs, on made-up words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from shelfwise.llm import spelling


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def _expected(words: dict[str, int]) -> dict:
    near = {w: [x for x in words if _near(w, x)] for w in words}
    best = {w: min(near[w], key=lambda x: (-words[x], x), default=None) for w in words}
    form = {w: x if x is not None and words[x] >= 2 * words[w] else None for w, x in best.items()}
    found = {}
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        found[w] = (form[w], root, words[w], len(near[w]), words[form[w]] if form[w] else None)
    return found


@pytest.mark.parametrize("block", [4096, 8])  # small blocks make most files too large for their first window
def test_variants_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    rng = random.Random(13)
    words = {"".join(rng.choices("abéz", k=rng.randint(1, 8))): rng.choice([3, 3, 4, 7, 15, 40, 200]) for _ in range(900)}
    words |= {"a" * 3000 + "b" + "c" * 3000: 5, "a" * 3000 + "c" * 3000: 50, "a" * 3001 + "c" * 3000: 200}
    table = spark.createDataFrame([(w, n, "x") for w, n in words.items()], "word string, n long, form string")
    assert {r.word: tuple(r)[1:] for r in spelling.group_spellings(table).collect()} == _expected(words)


def test_words_are_counted_over_all_documents(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED_AT_ONCE", 2)
    texts = ["Straße STRAßE straße,Über", "über Über ÜBER", None, "", "words WORDS wordſ", "it's-words four 漢words", "y" * 100_000] * 3
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int").repartition(3)
    # Only A to Z are lower-cased; the long s is no letter here.
    expected = Counter({"straße": 9, "words": 12, "y" * 100_000: 3})
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == expected
    assert spelling.find_variants(docs.where("false")).count() == 0
    assert spelling.find_variants(docs).count() == 3
