"""Variants of titles against a comparison of all pairs."""

from __future__ import annotations

import random
import re
import unicodedata

import pytest

from shelfwise.operators import titles as operators
from shelfwise.operators.titles import title_variants
from shelfwise.plans import catalog
from shelfwise.sources.tables import load_table


def _plain(title: str) -> str:
    kept = "".join(c for c in unicodedata.normalize("NFD", title.lower()) if unicodedata.category(c) != "Mn")
    return " ".join(kept.split())


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def _groups(rows: list[tuple[int, str | None]]) -> dict[int, int]:
    forms: dict[str, int] = {}
    for place, title in sorted(rows):
        if title is not None:
            forms.setdefault(_plain(title), place)
    group = {form: form for form in forms}

    def top(form: str) -> str:
        while group[form] != form:
            form = group[form]
        return form

    numbers = lambda form: re.findall("[0-9]+", form)
    for a in forms:
        for b in forms:
            allowed = min(2, max(len(a), len(b)) // 10)
            if a < b and abs(len(a) - len(b)) <= allowed and numbers(a) == numbers(b) and 0 < _edits(a, b) <= allowed:
                first, second = sorted((top(a), top(b)), key=forms.get)
                group[second] = first
    return {place: place if title is None else forms[top(_plain(title))] for place, title in rows}


def _changed(rng: random.Random, title: str) -> str:
    for _ in range(rng.randrange(4)):
        at = rng.randrange(len(title) + 1)
        title = title[:at] + rng.choice(["", "x", "e", "é", " "]) + title[at + rng.randrange(2):]
    return title


def test_variants_of_the_export(spark, root):
    feed = load_table(spark, root, "catalog_feed")
    assert dict(map(tuple, catalog.title_variants(spark, root).collect())) == _groups([(r.src_ord, r.title) for r in feed.collect()])


@pytest.mark.parametrize("pairs_at_once", [10_000, 300])
def test_many_titles_with_a_common_part(spark, pairs_at_once):
    rng = random.Random(3)
    starts = ["The Complete and Illustrated Works of ", "A Short History of ", ""]
    titles = [rng.choice(starts) + rng.choice(["Ann", "Anne Moor", "Ben Marsh", "volume 1", "volume 2", "the Northern Sea"]) for _ in range(40)]
    titles += [_changed(rng, rng.choice(titles)) for _ in range(160)]
    titles += [None, None, "", "  ", "ab", "AB ", "Åb", "a" * 300, "a" * 298, "　Tab\there  and there", "tab here and there"]
    rows = list(enumerate(titles, 1))
    feed = spark.createDataFrame(rows, "src_ord long, title string")
    found = title_variants(feed, pairs_at_once)
    assert dict(map(tuple, found.collect())) == _groups(rows)


def test_groups_never_pass_through_the_driver(spark, monkeypatch):
    """Titles have many more rows by their parts than the export, so none of these joins may broadcast a side."""
    plans, find = [], operators._alike_in_groups

    def watched(rows):
        found = find(rows)
        plans.append(found._jdf.queryExecution().executedPlan().toString())
        return found

    monkeypatch.setattr(operators, "_alike_in_groups", watched)
    feed = spark.createDataFrame([(1, "The Northern Sea"), (2, "The Northern See")], "src_ord long, title string")
    assert [r.first_src_ord for r in title_variants(feed).collect()] == [1, 1]
    assert plans and not [plan for plan in plans if "Broadcast" in plan]


def test_no_titles(spark):
    assert title_variants(spark.createDataFrame([], "src_ord long, title string")).collect() == []
