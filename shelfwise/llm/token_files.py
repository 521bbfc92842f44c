"""Token ids of a corpus in compact files, in document order.

A token file is a Parquet folder with one row for each block of documents.  A
block is coded on its own: its ids as one Huffman stream (see ``huffman``) with
the bit offset of every 256th id, and the id and length of each of its
documents.  So any block can be read alone, and readers share the work by
blocks.  The code's lengths are stored next to the blocks.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from tokenizers import Tokenizer

from shelfwise.llm.huffman import HuffmanCode, code_lengths
from shelfwise.llm.words import WordTable

# A block is closed when it has this many ids; a longer document is a block of its own.
BLOCK_IDS = 1 << 18
# Texts of about this size are encoded together; a longer text is encoded on its own.
BYTES_AT_ONCE = 8 << 20
_BLOCKS = "part int, position long, n_ids long, doc_ids array<long>, doc_lengths array<long>, offsets array<long>, payload binary"


def _values(column: pa.Array) -> list:
    """A column's values; several times faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


class LibraryTokenizer:
    """Encodes texts with the ``tokenizers`` library, each distinct word once.

    For vocabularies that drop white space, lower-case and part letters from
    signs, so that no token crosses a blank or the signs after a word.
    """

    def __init__(self, vocabulary_json: str):
        self.vocabulary_json = vocabulary_json
        self._words: WordTable | None = None

    def _encode_word(self, word: str) -> bytes:
        return np.array(self._library.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        """Encode words of letters many at a time; every word ends with a token that ends a word."""
        new = list(words)
        groups = [new[i : i + 256] for i in range(0, len(new), 256)]
        for group, encoded in zip(groups, self._library.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(encoded.ids, dtype="<u4")
            ends = (4 * (np.flatnonzero(self._ends_word[ids]) + 1)).tolist()
            if len(ends) == len(group):  # else they are encoded one by one when they are needed
                packed = ids.tobytes()
                self._words.update(zip(group, (packed[a:b] for a, b in zip([0, *ends], ends))))

    def _encode_pieces(self, pieces: pa.Array) -> list[bytes]:
        """Ids of each piece between blanks: those of its word, then those of the signs after it."""
        self._words.trim()
        words = pc.ascii_rtrim(pieces, punctuation)
        other = pc.invert(pc.and_(pc.string_is_ascii(pieces), pc.ascii_is_alpha(words)))
        parts = []
        for piece in _values(pieces.filter(other)):
            word = piece.rstrip(punctuation)
            # Letters beyond ASCII are left to the library's own rules.
            parts.append((word, piece[len(word) :]) if word.lower().isalpha() else (piece, ""))
        column = lambda i: pa.array([part[i] for part in parts], pieces.type)
        words = pc.replace_with_mask(pc.ascii_lower(words), other, column(0)).dictionary_encode()
        signs = pc.replace_with_mask(pc.ascii_ltrim(pieces, ascii_letters), other, column(1)).dictionary_encode()
        distinct = _values(words.dictionary)
        self._learn({word for word in distinct if word not in self._words and word.lower().isalpha()})
        heads = [self._words[word] for word in distinct]
        tails = [self._words[sign] if sign else b"" for sign in _values(signs.dictionary)]
        return [heads[i] + tails[j] for i, j in zip(_values(words.indices), _values(signs.indices))]

    def _encode_texts(self, texts: pa.Array) -> pa.Array:
        pieces = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        found = pieces.flatten().dictionary_encode()
        ids = pa.array(self._encode_pieces(found.dictionary), pa.binary()).take(found.indices)
        _, offsets, packed = ids.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int32)[pieces.offsets.to_numpy() - pieces.offsets[0].as_py()]
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(bounds), packed or pa.py_buffer(b"")])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each text as little-endian unsigned 32-bit integers; none for a missing text."""
        if self._words is None:
            self._library = Tokenizer.from_str(self.vocabulary_json)
            self._library.no_truncation()
            self._library.no_padding()
            suffix = json.loads(self.vocabulary_json)["model"]["end_of_word_suffix"]
            vocabulary = self._library.get_vocab(with_added_tokens=True)
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
            self._ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
            self._words = WordTable(self._encode_word, max_words=500_000)
        texts = texts.fill_null("")
        step = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // BYTES_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), len(texts)]
        return pa.concat_arrays([self._encode_texts(texts[a:b]) for a, b in zip(cuts, cuts[1:])])

    def id_type(self, *more_ids: int) -> str:
        """The smallest type that holds all ids of the vocabulary and ``more_ids``."""
        spec = json.loads(self.vocabulary_json)
        largest = max(*spec["model"]["vocab"].values(), *(token["id"] for token in spec["added_tokens"]), *more_ids)
        return "<u2" if largest < 1 << 16 else "<u4"

    def __getstate__(self) -> dict:
        return {"vocabulary_json": self.vocabulary_json, "_words": None}


def load_library_tokenizer(spark: SparkSession, path: str):
    """A broadcast library tokenizer from a vocabulary file that the driver can read."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(LibraryTokenizer(f.read()))


def _encode(text: Column | str, tokenizer, end_id: int, id_type: str) -> Column:
    end = np.array([end_id], dtype="<u4").tobytes()

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        ended = pc.binary_join_element_wise(tokenizer.value.encode(texts), end, b"")
        _, offsets, packed = ended.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int32)[: len(ended) + 1]
        ids = np.frombuffer(packed, dtype="<u4")[: offsets[-1] // 4].astype(id_type)
        return pa.Array.from_buffers(pa.binary(), len(ended), [None, pa.py_buffer(offsets // 4 * ids.itemsize), pa.py_buffer(ids)])

    return encode(text)


def _count_ids(id_type: str) -> callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, dtype=np.int64)
        for batch in batches:
            packed = b"".join(batch.column("ids").to_pylist())
            more = np.bincount(np.frombuffer(packed, dtype=id_type), minlength=len(counts))
            more[: len(counts)] += counts
            counts = more
        used = np.flatnonzero(counts)
        yield pa.record_batch({"id": pa.array(used, pa.int64()), "n": pa.array(counts[used], pa.int64())})

    return count


def _pack_blocks(code, id_type: str) -> callable:
    """Joins documents that follow each other into blocks."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs: list[tuple] = []  # (part, position, doc_id, ids)
        size = 0

        def block() -> pa.RecordBatch:
            ids = np.concatenate([d[3] for d in docs])
            payload, offsets = code.value.encode(ids)
            return pa.record_batch({
                "part": pa.array([docs[0][0]], pa.int32()),
                "position": pa.array([docs[0][1]], pa.int64()),
                "n_ids": pa.array([len(ids)], pa.int64()),
                "doc_ids": pa.array([[d[2] for d in docs]], pa.list_(pa.int64())),
                "doc_lengths": pa.array([[len(d[3]) for d in docs]], pa.list_(pa.int64())),
                "offsets": pa.array([offsets], pa.list_(pa.int64())),
                "payload": pa.array([payload], pa.binary()),
            })

        for batch in batches:
            for part, position, doc_id, packed in zip(*(batch.column(c) for c in ("part", "position", "doc_id", "ids"))):
                at = position.as_py()
                if docs and (size >= BLOCK_IDS or at != docs[-1][1] + 1):
                    yield block()
                    docs, size = [], 0
                ids = np.frombuffer(packed.as_py(), dtype=id_type)
                docs.append((part.as_py(), at, doc_id.as_py(), ids))
                size += len(ids)
        if docs:
            yield block()

    return pack


def write_token_files(docs: DataFrame, path: str, tokenizer, end_id: int, text: str = "text", doc_id: str = "doc_id") -> None:
    """Encode every text, end it with ``end_id`` and write all ids under ``path`` by ascending document id.

    A missing text gives the end id alone.  Rows with the same document id
    stay separate and are ordered by a hash of their text; a NULL id comes first.
    Texts are encoded where they are read, and only their ids are put in order.
    The scratch copy of the ids lies beside the result, in ``path/ids``.
    """
    spark = docs.sparkSession
    id_type = tokenizer.value.id_type(end_id)
    encoded = _encode(F.col(text), tokenizer, end_id, id_type).alias("ids")
    docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("tie"), encoded).write.option("compression", "zstd").parquet(f"{path}/ids")
    ids = spark.read.parquet(f"{path}/ids")
    # At most one row for each id of the vocabulary.
    counted = ids.select("ids").mapInArrow(_count_ids(id_type), "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r["id"] for r in counted), default=0) + 1, dtype=np.int64)
    for r in counted:
        counts[r["id"]] = r["n"]
    lengths = code_lengths(counts, max(16, len(counts).bit_length()))
    code = spark.sparkContext.broadcast(HuffmanCode(lengths))
    ordered = ids.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie", "ids").select(
        "doc_id", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("position"), "ids"
    )
    ordered.mapInArrow(_pack_blocks(code, id_type), _BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")
    spark.createDataFrame([(bytearray(lengths.tobytes()),)], "lengths binary").coalesce(1).write.parquet(f"{path}/code")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` of each stored document.

    ``start`` is the number of ids of all documents before it; ``ids`` are
    packed little-endian unsigned 32-bit integers.
    """
    lengths = np.frombuffer(bytes(spark.read.parquet(f"{path}/code").first()["lengths"]), dtype=np.uint8)
    code = spark.sparkContext.broadcast(HuffmanCode(lengths))
    blocks = spark.read.parquet(f"{path}/blocks")
    # Sums over the parts (one row each), then over the blocks of a part.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before_part = parts.select("part", (F.sum("n").over(W.orderBy("part")) - F.col("n")).alias("before_part"))
    within = W.partitionBy("part").orderBy("position")
    before = (
        blocks.select("part", "position", "n_ids")
        .withColumn("before", F.sum("n_ids").over(within) - F.col("n_ids"))
        .join(before_part, "part")
        .select("position", (F.col("before") + F.col("before_part")).alias("start"))
    )

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                b = {c: batch.column(c)[row] for c in batch.schema.names}
                ids = code.value.decode(b["payload"].as_py(), b["offsets"].values.to_numpy(), b["n_ids"].as_py())
                lengths = b["doc_lengths"].values.to_numpy()
                ends = np.cumsum(lengths)
                yield pa.record_batch({
                    "doc_id": b["doc_ids"].values,
                    "start": pa.array(b["start"].as_py() + ends - lengths, pa.int64()),
                    "ids": pa.array([ids[e - n : e].astype("<u4").tobytes() for e, n in zip(ends, lengths)], pa.binary()),
                })

    return blocks.drop("part").join(before, "position").mapInArrow(unpack, "doc_id long, start long, ids binary")
