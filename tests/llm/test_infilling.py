"""Fill-in-the-middle texts against cuts between listed tokens, on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm import infilling, jobs
from shelfwise.llm.wavelet import WaveletMatrix


def _expected(doc_id, text):
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(draw % (len(tokens) + 1) for draw in h[:2])
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def _rows():
    rng = random.Random(11)
    parts = ["a", "Word", "É", "漢", "😀", " ", "\n", "1", "<", "P", ">", "<S", "<M>", "é"]
    rows = [(i, "".join(rng.choices(parts, [9] * 12 + [1, 9], k=rng.randint(0, 25)))) for i in range(800)]
    return [*rows, (900, None), (901, ""), (902, "x" * 200_000), (903, "é 1" * 50_000), (None, "no id here"), (1, rows[1][1]), (904, "漢")]


def test_texts_are_cut_between_tokens_and_restored(spark, monkeypatch):
    rows = _rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, form string, n int")
    made = docs.select("doc_id", "text", infilling.rearrange(F.col("text"), F.col("doc_id")).alias("made"))
    found = made.withColumn("back", infilling.restore(F.col("made.output"), F.col("made.form"))).collect()
    assert len(found) == len(rows) and {r.made.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert tuple(r.made) == _expected(r.doc_id, r.text), r.doc_id
        assert r.back == (r.text or "")
    assert made.where("false").count() == 0


def test_digests_of_stored_documents(spark, tmp_path):
    rows = _rows()
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = [(doc_id, *_expected(doc_id, text)[:4], sha(_expected(doc_id, text)[4]), sha(text or "")) for doc_id, text in rows]
    assert sorted(map(repr, map(tuple, jobs.rearrange_documents(spark, str(tmp_path)).collect()))) == sorted(map(repr, expected))


def test_wavelet_matrix_counts_symbols():
    rng = np.random.default_rng(0)
    for size in (0, 1, 64, 1000):
        symbols = rng.integers(0, 8, size).astype(np.uint8)
        matrix, at = WaveletMatrix(symbols, bits=3), np.arange(size + 1)
        for symbol in range(8):
            assert matrix.rank(symbol, at).tolist() == [0, *np.cumsum(symbols == symbol).tolist()]
