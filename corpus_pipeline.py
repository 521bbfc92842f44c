"""Preparing a corpus of documents for training, stage by stage.

Each stage takes ``(spark, docs, root)``, works on all documents that the stage
before it kept and returns a DataFrame; ``root`` holds the other tables.  All
stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import bpe, decontamination, language, near_duplicates, personal_data
from shelfwise.llm.jobs import WORD_BPE, vocabulary_path
from shelfwise.session import run_folder
from shelfwise.sources.tables import table_path

# A document is rejected if no language has this share of its words.
MIN_LANGUAGE_SHARE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a clear language and fill in missing language tags."""
    model = language.train(docs)
    found = docs.select(F.struct("*").alias("doc"), language.identify_language(F.col("text"), model).alias("found"))
    clear = (F.col("found.language") != language.UNDETERMINED) & (F.col("found.score") >= MIN_LANGUAGE_SHARE)
    lang = F.coalesce("doc.lang", "found.language").alias("lang")
    return found.where(clear).select(*(lang if c == "lang" else F.col(f"doc.`{c}`") for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    found = near_duplicates.find_near_duplicates(docs)
    return docs.join(found.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain items of the benchmark."""
    indexes = decontamination.build_indexes(spark.read.parquet(table_path(root, "benchmark")))
    return docs.where(F.size(decontamination.leaked_items("text", indexes)) == 0)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask personal data in the texts."""
    return personal_data.remove_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each text, packed as 32-bit integers, and the text they decode to."""
    tokenizer = bpe.load_tokenizer(spark, vocabulary_path(None, WORD_BPE))
    encoded = docs.select("doc_id", "lang", "source", bpe.encode_text("text", tokenizer).alias("token_ids"))
    return encoded.withColumns({"n_tokens": bpe.count_ids("token_ids"), "decoded": bpe.decode_ids("token_ids", tokenizer)})


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
