"""Lines shared by documents against a plain count, on made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from shelfwise.llm import jobs, repeated_lines

_LOWER = str.maketrans(repeated_lines.CAPITALS, repeated_lines.CAPITALS.lower())


def _expected(rows, min_docs=3):
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(_LOWER)
    docs, last = Counter(), defaultdict(lambda: -1)
    for doc_id, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            docs[k] += 1
            last[k] = max(last[k], doc_id)
    found = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 20 or docs[key(line)] < min_docs or last[key(line)] == doc_id]
        found[doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    return found


def _rows():
    rng = random.Random(12)
    shared = ["", " ", "Short line", "x" * 19, "x" * 20, "X" * 20 + "  ", "\tA line that many documents have.", "a line that many documents have.\r",
              "Eine Zeile mit ÄÖÜ und mehr.", "Eine zeile mit ÄÖÜ und mehr.", "Eine Zeile mit äöü und mehr.", "  no blank at the start of this"]
    rows = [(i, "\n".join(rng.choice(shared) if rng.random() < 0.7 else f"a line of document number {i} alone" for _ in range(rng.randint(1, 9)))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, "\n\n"), (203, "\n".join(f"the long text has line {i % 30_000}" for i in range(60_000))), (-5, shared[6])]
    return rows + [rows[3], rows[4], (3, "a line that many documents have.\nanother text of the same id")]


def test_lines_stay_in_the_last_document(spark, tmp_path):
    rows = _rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, line string, at int").repartition(4)
    runs = repeated_lines.LineRuns(spark, str(tmp_path))
    batches = docs.randomSplit([1.0] * 5, seed=1)
    for i, batch in enumerate(batches):
        if i == 3:  # a later session goes on with the listed runs
            runs = repeated_lines.LineRuns(spark, str(tmp_path), runs.levels)
        runs.add(batch)
    assert [len(level) for level in runs.levels] == [1, 1]
    found = runs.clean(docs)
    assert found.columns == [*docs.columns, "n_lines", "n_dropped", "kept_text"]
    assert Counter((r.doc_id, r.n_lines, r.n_dropped, r.kept_text) for r in found.collect()) == _expected(rows)


def test_runs_are_merged_level_by_level(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(repeated_lines, "FAN_OUT", 2)
    runs = repeated_lines.LineRuns(spark, str(tmp_path))
    line = "one and the same line everywhere"
    for i in range(5):
        runs.add(spark.createDataFrame([(i, line)], "doc_id long, text string"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert [r.last_doc for r in runs.repeated(min_docs=5).collect()] == [4] and runs.repeated(min_docs=6).count() == 0


def test_empty_tables_and_missing_ids(spark, tmp_path):
    runs = repeated_lines.LineRuns(spark, str(tmp_path))
    line = "the line of nobody at all, it seems"
    docs = spark.createDataFrame([(None, line), (None, line), (None, line), (None, None)], "doc_id long, text string")
    assert runs.clean(docs.where("false")).count() == 0 and {r.n_dropped for r in runs.clean(docs).collect()} == {0}
    runs.add(docs.where("false"))
    runs.add(docs)
    assert {r.kept_text for r in runs.clean(docs).collect()} == {line, ""}
    runs.add(spark.createDataFrame([(1, line)], "doc_id long, text string"))
    assert {r.kept_text for r in runs.clean(docs).collect()} == {""}


def test_digests_of_stored_documents(spark, tmp_path):
    rows = _rows()
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = Counter({(*key[:3], sha(key[3])): n for key, n in _expected(rows).items()})
    assert Counter(map(tuple, jobs.drop_repeated_lines(spark, str(tmp_path)).collect())) == expected
