"""Licence texts behind other text, and the similarity measure against a plain version."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from shelfwise.llm import licenses

BSD = {name: (licenses.TEXTS / f"{name}.txt").read_text(encoding="utf-8") for name in ("BSD-2-Clause", "BSD-3-Clause")}


def _scan(spark, texts: list) -> list:
    files = spark.createDataFrame([(str(i), text) for i, text in enumerate(texts)], "path string, text string")
    found = {int(r.path): r.license for r in licenses.scan_licenses(files).collect()}
    return [found[i] for i in range(len(texts))]


@pytest.mark.parametrize("name", list(BSD))
def test_license_text_behind_code(spark, name):
    marked = "".join(f"// {line}\n" for line in BSD[name].splitlines())
    code = "int add(int a, int b) { return a + b; }\n" * 30
    texts = [
        f"package demo;\n{marked}{code}", f"package demo;\n/*\n{BSD[name]}\n*/\n{code}", f"package demo;\n\n{BSD[name]}",
        f'import os\n"""\nAdds numbers.\n\n{BSD[name]}"""\n{code}', f"{code}/* never closed\n{BSD[name]}",
    ]
    assert _scan(spark, texts) == [name] * len(texts)


def test_notices_wrapped_over_many_lines(spark):
    notice = "This library is licensed under the GNU Lesser General Public License, version 3."
    narrow = notice.replace(" ", "\n")
    assert _scan(spark, [f"Adds numbers.\n{narrow}\nThe rest is code.\n{'x = 1\n' * 50}"]) == ["LGPL-3.0"]


def test_odd_texts(spark):
    """Nulls, empty and very long texts, and comments of very many lines."""
    lines = "# one more line of a long table\n" * 100_000
    texts = [None, "", "licence", lines + "# Released under the MIT License.\n" + lines, "/*" * 100_000 + " licence"]
    assert _scan(spark, texts) == [None, None, None, "MIT", None]
    assert licenses.scan_licenses(spark.createDataFrame([], "path string, text string")).collect() == []


def test_similarity_equals_plain_cosine(spark):
    known = licenses.known_texts()
    terms = lambda text: Counter(re.findall(licenses.TERM, text.lower()))
    frequency = Counter(term for _, _, text in known for term in terms(text))
    idf = lambda term: math.log((1 + len(known)) / frequency.get(term, 1))

    def vector(text):
        weights = {term: n * idf(term) for term, n in terms(text).items()}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        return {term: w / norm for term, w in weights.items()}

    vectors = [(license, full, vector(text)) for license, full, text in known]
    passages = [
        "Released under the MIT License", "licensed under the apache licence version 2.0", BSD["BSD-2-Clause"][:900],
        "Licensed under CC BY 4.0, 2020", "GNU General Public License version 3", "a licence to sell beer",
    ]
    rows = spark.createDataFrame(list(enumerate(passages)), "key long, line string")
    found = {r.key: (r.full, r.license, r.similarity) for r in licenses.match_texts(rows).collect()}
    for key, passage in enumerate(passages):
        mine = vector(passage)
        similar = [(not full, -sum(w * theirs.get(term, 0) for term, w in mine.items()), license) for license, full, theirs in vectors]
        best = min((s for s in similar if s[1] <= -licenses.MIN_SIMILARITY), default=None)
        assert (key in found) == (best is not None)
        if best:
            assert found[key] == (not best[0], best[2], pytest.approx(-best[1]))
    assert 3 <= len(found) < len(passages)
