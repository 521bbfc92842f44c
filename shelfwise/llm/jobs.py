"""Ready-made jobs: each applies one operator to the stored tables under ``root``.

Jobs that need a tokenizer's vocabulary file take its folder, by default the
one that the TOKENIZER_DIR environment variable names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import bpe, cleaning, decontamination, infilling, language, near_duplicates, personal_data, repeated_lines, token_files, toxicity, unigram
from shelfwise.session import run_folder
from shelfwise.sources.tables import table_path

WORD_BPE = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
END_OF_DOCUMENT = 1
TOXIC_FROM = 0.3
# Batches in which the lines of a whole table are added to sorted runs: each shuffles and sorts its own lines only.
LINE_BATCHES = 4


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def vocabulary_path(folder: str | None, name: str) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _remainder(n: int):
    return F.crc32(F.col("doc_id").cast("string")) % n


def encode_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of every document and back to text: their number and digests of both."""
    tokenizer = bpe.load_tokenizer(spark, vocabulary_path(tokenizers, WORD_BPE))
    encoded = _read(spark, root, "documents").select("doc_id", bpe.encode_text("text", tokenizer).alias("ids"))
    decoded = encoded.select("doc_id", "ids", bpe.decode_ids("ids", tokenizer).alias("decoded"))
    return decoded.select(
        "doc_id", bpe.count_ids("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality figures of every document and whether it is kept."""
    return cleaning.judge_quality(_read(spark, root, "documents")).withColumn("clean_chars", F.length("clean_text")).drop("clean_text")


def deduplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component of every document, by runs of four words."""
    return near_duplicates.find_near_duplicates(_read(spark, root, "documents"), shingle_words=4)


def store_token_ids(spark: SparkSession, root: str, tokenizers: str | None = None, out: str | None = None) -> DataFrame:
    """Write the token ids of all documents to compact files and report each document from them."""
    out = out or run_folder(spark, "token-files")
    tokenizer = token_files.load_library_tokenizer(spark, vocabulary_path(tokenizers, WORD_BPE))
    token_files.write_token_files(_read(spark, root, "documents"), out, tokenizer, END_OF_DOCUMENT)
    return token_files.read_token_files(spark, out).select(
        "doc_id", "start", bpe.count_ids("ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return decontamination.find_leaks(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of the documents."""
    docs, labels = _read(spark, root, "documents").select("doc_id", "text"), _read(spark, root, "labels").select("doc_id", "toxic")
    model = toxicity.train(docs, labels.where(_remainder(4) != 2))
    scored = docs.select("doc_id", toxicity.score_toxicity(F.col("text"), model).alias("found"))
    return scored.select(
        "doc_id", (_remainder(4) == 2).alias("held_out"), "found.score",
        (F.col("found.score") >= TOXIC_FROM).cast("int").alias("predicted"), F.size("found.sentences").alias("n_offending"),
    )


def count_document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Number of unigram pieces of every document."""
    counter = unigram.load_counter(spark, vocabulary_path(tokenizers, PIECES))
    return _read(spark, root, "documents").select("doc_id", unigram.count_pieces("text", counter).alias("n_tokens"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four fifths of the documents."""
    docs = _read(spark, root, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.where(_remainder(5) != 0))
    found = docs.select("doc_id", language.identify_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", (_remainder(5) == 0).alias("held_out"), F.col("found.language").alias("lang_pred"), "found.score")


def report_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Number and places of personal data in every document."""
    found = personal_data.find_personal_data(_read(spark, root, "documents"))
    base = F.filter("spans", lambda s: s["kind"] < 4)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    names = F.array(*map(F.lit, personal_data.KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *(count(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS[:4])),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"),
    )


def rearrange_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document as a fill-in-the-middle text: its form, lengths, and digests of the result and of the text restored from it."""
    made = _read(spark, root, "documents").select("doc_id", infilling.rearrange(F.col("text"), F.col("doc_id")).alias("made")).select("doc_id", "made.*")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
        digest(infilling.restore(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )


def drop_repeated_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Lines of every document before and after those kept in a later document are dropped."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    runs = repeated_lines.LineRuns(spark, out or run_folder(spark, "line-runs"))
    for batch in range(LINE_BATCHES):
        runs.add(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(LINE_BATCHES)) == batch))
    return runs.clean(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
