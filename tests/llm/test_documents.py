"""Document operators against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import itertools
import random
import re
import textwrap
import tracemalloc
from collections import Counter

import numpy as np

from shelfwise.llm import cleaning, decontamination, language, licenses, near_duplicates, personal_data, toxicity
from shelfwise.llm.samples import sample_texts

ODD = [(9001, None), (9002, ""), (9003, "a b"), (9004, "A  b"), (9005, "a b c d"), (9006, " \n")]


def _docs(spark, rows):
    """With more columns, named like results."""
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, kept string, spans int")


def test_quality_figures(spark):
    rng = random.Random(2)
    parts = ["a ", "b ", "c\n", "\n", "a b c ", "  ", "x", "\t", "é😀 ", "#", " "]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 30)))) for i in range(400)] + ODD
    texts = dict(rows)
    for r in cleaning.judge_quality(_docs(spark, rows)).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        expected = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_quality_verdict(spark):
    prose = "\n".join(" ".join(f"word{i}x{j}" for j in range(20)) + "." for i in range(5))
    menu = "\n".join(" | ".join(f"Item{i}x{j}" for j in range(20)) for i in range(5))
    found = {r.doc_id: (r.kept, r.clean_text) for r in cleaning.judge_quality(_docs(spark, [(1, prose), (2, menu), (3, prose + "\nHome\nShop")])).collect()}
    assert found[1] == (True, prose) and not found[2][0] and found[3] == (True, prose)


def test_wrapped_prose_and_other_scripts_are_kept(spark):
    rng = random.Random(3)
    sentence = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(rng.randint(8, 25))).capitalize() + "."
    prose = [" ".join(sentence() for _ in range(12)) for _ in range(20)]
    hindi = " ".join(" ".join("".join(rng.choices("कखगघचजटडतदनपबमयरलव", k=4)) for _ in range(9)) + "।" for _ in range(20))
    menu = "\n".join(f"Item number {i} of the long list of things to buy in the shop" for i in range(30))
    rows = [(i, t) for i, t in enumerate(prose)] + [(100 + i, textwrap.fill(t, 72)) for i, t in enumerate(prose)] + [(200, hindi), (201, textwrap.fill(hindi, 72)), (300, menu)]
    found = {r.doc_id: (r.kept, r.clean_text) for r in cleaning.judge_quality(_docs(spark, rows)).collect()}
    assert found == {i: (i != 300, text if i != 300 else "") for i, text in rows}


def _components(rows, n):
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w)} if 0 < len(w) < n else {tuple(w[j : j + n]) for j in range(len(w) - n + 1)} if w else set()
    label = {i: i for i in sets}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    rng = random.Random(4)
    rows = []
    for i in range(250):
        words = [f"w{j}" for j in range(100)]
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(100)] = f"x{rng.randint(0, 99999)}"
        rows.append((5000 + i, " ".join(words)))
    rows += ODD + [(9100, rows[0][1].upper())]
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 40)  # many blocks
    found = near_duplicates.find_near_duplicates(_docs(spark, rows), shingle_words=4).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == _components(rows, 4)


def test_near_duplicates_of_an_empty_table_and_repeated_rows(spark):
    assert near_duplicates.find_near_duplicates(_docs(spark, [(1, "a")]).where("false")).count() == 0
    found = near_duplicates.find_near_duplicates(_docs(spark, [(2, "a b"), (2, "a b"), (1, "a b"), (None, "a b")])).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in found)[1:] == [(1, 1, True), (2, 1, False), (2, 1, False)]


def test_benchmark_search_finds_all_above_the_threshold():
    rng = np.random.default_rng(0)
    words = [f"w{i}" for i in range(300)]
    items = [(i, " ".join(rng.choice(words, rng.integers(1, 40))) + ". So it is.") for i in range(80)]
    index = decontamination.BenchmarkIndex(items)
    for _ in range(200):
        terms = np.unique(rng.integers(0, len(index.terms), rng.integers(1, 250)))
        least, score = float(rng.uniform(0.02, 0.9)), Counter()
        for t in terms:
            for item, weight in zip(index.items[t], index.weights[t]):
                score[item] += weight
        assert index.search(terms, least) == {i for i, s in score.items() if s >= least - 1e-9}


def test_benchmark_leaks(spark):
    item = "Which river flows through the old town of the eastern province today? It is the long river Amsel."
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "Another question about birds in the winter garden? They sing.")], "item_id long, text string")
    filler = " ".join(f"filler{i}" for i in range(200))
    rows = [(1, f"{filler} {item} {filler}"), (2, filler), (3, item.split("?")[0]), *ODD]
    assert [(r.doc_id, r.item_id) for r in decontamination.find_leaks(_docs(spark, rows), benchmark).collect()] == [(1, 7)]
    assert decontamination.find_leaks(_docs(spark, rows), benchmark.where("false")).count() == 0


def test_benchmark_leaks_with_one_word_changed():
    question = "Which river flows through the old town of the eastern province today?"
    items = [question + " It is the long river Amsel.", question + " The Amsel.", "Name it. The long river of the east is called the Amsel.", "One sentence about nine birds in the winter garden."]
    index = decontamination.BenchmarkIndex(list(enumerate(items)))
    filler = " ".join(f"filler{i}" for i in range(100))
    for item, text in enumerate(items):
        words = text.split()
        for i in range(len(words)):
            for instead in (["changed"], [], [words[i], "added"]):
                copy = " ".join([filler, *words[:i], *instead, *words[i + 1 :], filler])
                assert item in [found for found, _ in index.leaks(copy)], copy
    assert not index.leaks(f"{filler} {question} {filler}")
    assert not index.leaks(f"{filler} {question} {filler} The Rhine {filler}")


def test_toxicity_learns_sentences_from_document_labels(spark):
    rng = random.Random(0)
    def text(toxic):
        sentences = [" ".join(rng.choices([f"w{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)], k=8)) for _ in range(5)]
        return ". ".join(sentences + ["you grubblig thing"] * toxic) + "."
    rows = [(text(i % 5 == 0), int(i % 5 == 0)) for i in range(500)]
    labelled = spark.createDataFrame([(i, *r) for i, r in enumerate([*rows, (None, 1), ("x", None)])], "doc_id long, text string, toxic int")
    model = toxicity.train(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"))
    tests = spark.createDataFrame([(i, text(i % 2)) for i in range(40)] + [(100, None), (102, "")], "doc_id long, text string")
    for r in tests.select("doc_id", "text", toxicity.score_toxicity(tests.text, model).alias("f")).collect():
        assert (r.f.score >= 0.3) == (r.doc_id % 2 == 1)
        assert all("grubblig" in r.text[s.start : s.end] for s in r.f.sentences)
    # Many harmless sentences together stay harmless; one toxic sentence among many is still found.
    score = lambda text: 1 - np.prod([1 - p for _, _, p in model.value.sentences(text)])
    long_text = " ".join(text(0) for _ in range(200))
    assert score(long_text) < 0.1 and score(f"{long_text} you grubblig thing.") > score(long_text)


def test_toxicity_gradient_reaches_the_most_likely_bias():
    # Without any telling word, the bias alone must give the share of toxic documents, whatever their length.
    texts = ["one two. " * (1 + i % 7) for i in range(200)]
    labels = np.array([float(i % 4 == 0) for i in range(200)])
    model = toxicity.fit(texts, labels)
    scores = [1 - np.prod([1 - p for _, _, p in model.sentences(t)]) for t in texts]
    assert abs(np.mean(scores) - 0.25) < 0.05


def test_word_probabilities_equal_all_paths():
    rng = np.random.default_rng(0)
    scores, moves = rng.normal(size=(9, 3)), rng.normal(size=(3, 3))
    starts, lengths = np.array([0, 4, 5]), np.array([4, 1, 4])
    weights = language.forward_backward(scores, starts, lengths, moves)
    found, expected_moves = language.word_probabilities(*weights), np.zeros((3, 3))
    for start, n in zip(starts, lengths):
        expected, pairs = np.zeros((n, 3)), np.zeros((3, 3))
        for path in itertools.product(range(3), repeat=int(n)):
            weight = np.exp(sum(scores[start + i, a] for i, a in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
            for i, a in enumerate(path):
                expected[i, a] += weight
            for a, b in zip(path, path[1:]):
                pairs[a, b] += weight
        assert np.allclose(found[start : start + n], expected / expected.sum(axis=1, keepdims=True))
        expected_moves += pairs / expected[0].sum()
    assert np.allclose(language.expected_moves(weights, np.array([1, 2, 3, 6, 7, 8]), moves), expected_moves)


def test_languages_of_unseen_words(spark):
    rng = random.Random(0)
    syllables = {"one": ["ka", "to", "mi"], "two": ["schu", "berg", "ein"]}
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30))
    model = language.train(spark.createDataFrame([(text(x), x) for x in ("one", "two") * 50] + [(None, "one"), ("x", None)], "text string, lang string"))
    tests = spark.createDataFrame([("one", text("one")), ("two", text("two")), ("und", None), ("und", ""), ("und", "12 !")], "want string, text string")
    assert all(r.want == r.f.language for r in tests.select("want", language.identify_language(tests.text, model).alias("f")).collect())


def test_languages_of_many_new_words_take_little_memory(monkeypatch):
    rng = np.random.default_rng(1)
    model = language.LanguageModel(["a", "b", "c", "d"], rng.normal(size=(language.FEATURES, 4)), np.eye(4))
    # Made-up words, all different.
    texts = [" ".join("".join(map(chr, word)) for word in rng.integers(97, 123, size=(1000, 9))) for _ in range(150)]
    tracemalloc.start()
    found = model.identify(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80e6
    monkeypatch.setattr(language, "FEATURES_OF_WORDS", 700)
    monkeypatch.setattr(language, "WORDS_AT_ONCE", 2500)
    again = language.LanguageModel(model.languages, model.weights, model.transitions).identify(texts)
    assert [f[0] for f in again] == [f[0] for f in found]
    assert np.allclose([f[1] for f in again], [f[1] for f in found])


def test_training_samples_hold_rare_labels_and_no_copies(spark):
    rows = [("the same text", "one")] * 3000 + [(f"text {i}", "one") for i in range(3000)] + [(f"rare {i}", "two") for i in range(3)] + [(None, "one"), ("x", None)]
    found = sample_texts(spark.createDataFrame(rows, "text string, label string"), 100)
    assert 90 <= len(found) <= 100 and found["text"].is_unique and (found["label"] == "two").sum() == 3
    assert len(sample_texts(spark.createDataFrame(rows[:3010], "text string, label string"), 100)) == 11


def test_personal_data_patterns(spark):
    def luhn(digits):
        return sum(int(c) if i % 2 == 0 else int(c) * 2 - 9 * (int(c) > 4) for i, c in enumerate(reversed(digits))) % 10 == 0

    rng = random.Random(1)
    # Made-up addresses and numbers, whole and in pieces.
    parts = ["a", "b@", "@", ".", "1", "22", "255", "256", "+", "+1", "-", " ", "😀", "4111 1111 1111 1111", "x_", "a@b.c", "(", "0", "007", "1.2.3.4", "+49 30 123456"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 25)))) for i in range(1500)] + ODD
    texts = dict(rows)
    n_digits = lambda m: len(re.sub("[^0-9]", "", m.group()))
    for r in personal_data.find_personal_data(_docs(spark, rows)).collect():
        t = texts[r.doc_id] or ""
        expected = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", t)]
        expected += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", t) if max(map(int, m.group().split("."))) <= 255]
        expected += [(2, *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", t) if 16 <= n_digits(m) <= 19 and luhn(re.sub("[^0-9]", "", m.group()))]
        expected += [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", t) if 8 <= n_digits(m) <= 15]
        assert [(s.kind, s.start, s.end) for s in r.spans if s.kind < 4] == expected


def test_words_that_disclose_a_person_are_masked(spark):
    # Made-up people: the rare nickname always stands near one address.
    rows = [(i, f"Text number {i} says that Quixling wrote from q@x.org about topic {i}.") for i in range(5)]
    rows += [(10 + i, "Text says that others wrote about topic too.") for i in range(20)] + [(99, None)]
    masked = {r.doc_id: r for r in personal_data.remove_personal_data(_docs(spark, rows)).collect()}
    assert "Quixling" not in masked[0].text and "q@x.org" not in masked[0].text and "[TERM]" in masked[0].text
    assert masked[10].text == rows[5][1] and masked[99].text is None and masked[0].kept == "x"


def test_words_that_disclose_a_person_are_masked_far_from_the_value(spark):
    # Made-up person and address; two texts have the name alone, one of them far behind the address.
    rows = [(i, f"Text number {i} says that Quixling wrote from q@x.org about topic {i}.") for i in range(5)]
    far = " and so on" * 30
    rows += [(10, "Nobody but QUIXLING was there, said Quixling."), (11, f"Write to q@x.org{far} to Quixling."), (12, "Others wrote about that topic.")]
    rows += [(20 + i, "Text number says that others wrote from there about topic too.") for i in range(20)]
    docs = _docs(spark, rows)
    masked = {r.doc_id: r.text for r in personal_data.remove_personal_data(docs).collect()}
    assert masked[10] == "Nobody but [TERM] was there, said [TERM]."
    assert masked[11] == f"Write to [EMAIL]{far} to [TERM]." and masked[12] == rows[7][1]
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert spans[10] == [(4, 11, 19, "quixling"), (4, 36, 44, "quixling")]


def test_disclosing_words_equal_a_count_of_all_places(spark):
    # Made-up names and addresses: some names mostly stand near one address, others also elsewhere.
    rng = random.Random(8)
    rows = []
    for i in range(300):
        name, other = rng.choice(["Quixling", "Brumbold", "Tarnwick", "Fendrel"]), f"filler{i} " * 20
        address = {"Quixling": "q@x.org", "Brumbold": "b@x.org"}.get(name, rng.choice(["t@x.org", "u@x.org"]))
        near = rng.random() < {"Quixling": 0.9, "Brumbold": 0.3}.get(name, 0.5)
        rows.append((i, f"{address} {name} {address}, {other}" if near else f"{other} {name} {i}"))
    near, total, contexts = Counter(), Counter(), {}
    for i, text in rows:
        values = [(m.group(), *m.span()) for m in re.finditer(r"[a-z]@x\.org", text)]
        for m in re.finditer(r"[^\W\d_][\w'-]+", text):
            word = m.group().lower()
            total[word] += 1
            for value in {v for v, a, b in values if (m.end() <= a or m.start() >= b) and m.start() > max(a - 100, 0) - (a <= 100) and m.end() < b + 100}:
                near[value, word] += 1
                contexts.setdefault((value, word), set()).add(text[:120])
    expected = {w for (v, w), n in near.items() if len(contexts[v, w]) >= 3 and 2 * n >= total[w]}
    found = personal_data.find_personal_data(_docs(spark, rows)).collect()
    assert {s.value for r in found for s in r.spans if s.kind == 4} == expected
    assert "quixling" in expected and "brumbold" not in expected


def test_licenses_come_from_the_file_or_the_nearest_folder(spark):
    files = spark.createDataFrame([
        ("LICENSE", "Released under the MIT License."), ("src/a.py", "print()"), ("src/lib/COPYING", "Licensed under the Apache License, Version 2.0."),
        ("src/lib/deep/b.py", None), ("src/lib/c.py", "x\nLicensed under CC BY-NC 4.0.\ny"), (None, "z"),
    ], "path string, text string")
    found = {r.path: (r.license, r.inherited_from) for r in licenses.scan_licenses(files).collect()}
    assert found == {
        "LICENSE": ("MIT", None), "src/a.py": ("MIT", ""), "src/lib/COPYING": ("Apache-2.0", None),
        "src/lib/deep/b.py": ("Apache-2.0", "src/lib"), "src/lib/c.py": ("CC-BY-NC-4.0", None), None: (None, None),
    }


def test_licenses_of_whole_texts_wrapped_headers_and_tags(spark):
    name = {"GPL-3.0": "GNU General Public License", "AGPL-3.0": "GNU Affero General Public License"}
    gnu = lambda license: f"""#!/usr/bin/env python
# Copyright (C) 2020 A. Nyone
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the {name[license]} as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful.
import sys
"""
    full = {path.stem: path.read_text() for path in licenses.TEXTS.glob("*.txt")}
    code = "\n".join(f"int value{i} = compute{i}(left, right);" for i in range(80))
    cases = [(license, f"Copyright (c) 2020 A. Nyone\n\n{text}") for license, text in full.items()]
    cases += [(license, f"// SPDX-License-Identifier: {license}\n{code}") for license in ("MIT", "Apache-2.0", "AGPL-3.0", "BSD-2-Clause")]
    cases += [("GPL-2.0", f"/* SPDX-License-Identifier: GPL-2.0-or-later */\n{code}"), (None, f"// SPDX-License-Identifier: Unheard-Of\n{code}")]
    cases += [(license, gnu(license) + code) for license in name]
    cases += [("MIT", f"/*\n{full['MIT']}*/\n{code}"), ("BSD-3-Clause", "".join(f"# {line}\n" for line in full["BSD-3-Clause"].split("\n")) + code)]
    cases += [("MPL-2.0", "Mozilla Public License Version 2.0"), ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n")]
    cases += [(None, "The bar has a licence to sell beer until late, and the guests of the old town are glad of it.")]
    files = spark.createDataFrame([(str(i), text) for i, (_, text) in enumerate(cases)], "path string, text string")
    found = {int(r.path): r.license for r in licenses.scan_licenses(files).collect()}
    assert [(found[i], text[:60]) for i, (_, text) in enumerate(cases)] == [(license, text[:60]) for license, text in cases]
    below = spark.createDataFrame([("lib/COPYING", full["GPL-3.0"]), ("lib/a.c", code)], "path string, text string")
    assert {r.path: r.license for r in licenses.scan_licenses(below).collect()} == {"lib/COPYING": "GPL-3.0", "lib/a.c": "GPL-3.0"}
