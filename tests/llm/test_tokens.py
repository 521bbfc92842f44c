"""Tokenizer operators against the libraries whose results they must equal."""

from __future__ import annotations

import os
import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from shelfwise.llm import bpe, huffman, token_files, unigram

WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made-up fragments that meet each other in all ways.
FRAGMENTS = [
    "a", "The", "ING", "é", "É", "Σ", "ß", "İ", "'s", "'", "'LL", "<|endoftext|>", "<|ENDOFTEXT|>", " ", "\n", "\t", "\x1c",
    "1", "٣", "漢", "😀", ".", ",", "!?", "́", "tttt", "tion", "</w>", "\x85", "　",
]


def made_up_texts(n: int, fragments: list[str] = FRAGMENTS) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(n)] + ["", "a" * 5000, "ab" * 2000, "!" * 999]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(WORD_BPE)


def test_encoding_and_decoding_equal_the_library(library):
    with open(WORD_BPE, encoding="utf-8") as f:
        own = bpe.BytePairTokenizer(f.read())
    texts = made_up_texts(3000)
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == expected.ids, text
        assert own.decode(ids).decode() == library.decode(expected.ids, skip_special_tokens=False)


def test_encoding_columns_handle_odd_rows(spark, library):
    docs = spark.createDataFrame([(1, "Two words", "x"), (1, "Two words", "x"), (2, None, None), (3, "", "y")], "doc_id long, text string, ids string")
    tokenizer = bpe.load_tokenizer(spark, WORD_BPE)
    encoded = docs.withColumn("tokens", bpe.encode_text("text", tokenizer))
    rows = encoded.select("doc_id", "ids", bpe.count_ids("tokens").alias("n"), bpe.decode_ids("tokens", tokenizer).alias("back")).collect()
    assert sorted((r.doc_id, r.n, r.back) for r in rows) == [(1, 2, "two</w> words</w>")] * 2 + [(2, 0, ""), (3, 0, "")]
    assert encoded.where("false").count() == 0


@pytest.mark.parametrize("n_symbols,max_bits", [(1, 16), (2, 16), (5, 3), (300, 16), (20000, 16), (20, 5)])
def test_huffman_round_trip(n_symbols, max_bits):
    rng = np.random.default_rng(0)
    counts = np.concatenate([[0], rng.zipf(1.3, n_symbols).clip(1, 10**9)])
    lengths = huffman.code_lengths(counts, max_bits)
    assert lengths[0] == 0 and lengths.max() <= max_bits
    code = huffman.HuffmanCode(lengths)
    for n in (0, 1, 255, 256, 257, 10000):
        ids = rng.integers(1, n_symbols + 1, n)
        payload, offsets = code.encode(ids)
        assert (code.decode(payload, offsets, n) == ids).all()


def test_token_files_hold_all_ids_in_order(spark, library, tmp_path):
    texts = made_up_texts(400)
    rows = [(i * 7 % 1009, t) for i, t in enumerate(texts)] + [(2000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path, token_files.load_library_tokenizer(spark, WORD_BPE), end_id=1)
    found = token_files.read_token_files(spark, path).select("doc_id", "start", F.crc32("ids").alias("crc")).collect()
    start, expected = 0, []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        expected.append((doc_id, start, crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, found)) == expected


def test_library_tokenizer_encodes_texts_together(library, monkeypatch):
    with open(WORD_BPE, encoding="utf-8") as f:
        own = token_files.LibraryTokenizer(f.read())
    texts = [*made_up_texts(3000), "İ", "İ,", "don't.***", "Word###", "word", None]
    expected = [np.array(library.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert own.encode(pa.array(texts)).to_pylist() == expected
    monkeypatch.setattr(token_files, "BYTES_AT_ONCE", 500)
    assert own.encode(pa.array(["cut off", *texts])[1:]).to_pylist() == expected


def test_token_files_of_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path, token_files.load_library_tokenizer(spark, WORD_BPE), end_id=1)
    assert token_files.read_token_files(spark, path).count() == 0


def test_piece_counts_equal_the_library(spark):
    counter = unigram.UnigramCounter(unigram.read_pieces(PIECES))
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *counter.pieces], 0, True))
    library.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    texts = made_up_texts(3000, ["a", "the", "ing", "é", " ", "  ", "\n", "漢", "😀", "▁", "aaaa", "ht", "<0x0A>", "1", "\t"])
    assert [counter.count(t) for t in texts] == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    docs = spark.createDataFrame([(None,), ("",), ("a b",)], "text string")
    assert [r[0] for r in docs.select(unigram.count_pieces("text", unigram.load_counter(spark, PIECES))).collect()] == [0, 0, 2]
