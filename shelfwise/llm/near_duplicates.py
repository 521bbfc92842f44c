"""Near-duplicate documents: connected sets of texts that share most of their shingles.

A document is the set of its runs of a few words.  Two documents are linked
when the Jaccard similarity of their sets reaches a threshold; linked documents
form components.

1. Each text is reduced to a 64-bit hash set, its SetSketch and the hashes of
   the sketch's bands.  Documents with equal sets become one class.
2. Classes that agree in a band are tied to the smallest class of that band.
   That is one edge for each class and band, never all pairs, and keeps any two
   classes that share a band in the same candidate group.
3. Each group is cut into blocks of bounded size by set size; only blocks whose
   sizes permit a link meet.  Inside a pair of blocks the sketches are compared
   first, then the full sets of likely pairs.  A hot group is many small tasks.
4. What is found is again one edge for each class, and connected components
   give every document its component.

At the default threshold of 0.8, two linked texts share no band with a
probability under one in 300,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from shelfwise.llm import setsketch
from shelfwise.llm.words import WordTable
from shelfwise.operators.graph import connected_components
from shelfwise.session import run_folder

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Elements of all sets of a block, and sets of a block.
BLOCK_ELEMENTS = 1 << 20
BLOCK_SETS = 512
# Pairs are verified if the sketches find this much less than the threshold likely (over five standard errors).
SKETCH_MARGIN = 0.2

# Bits of the filter that spares texts without a candidate the shuffle: 16 MB, whatever the corpus.
FILTER_BITS = 1 << 27

# Hashing a word again costs little, so a small table does.
_word_hashes = WordTable(xxh3_64_intdigest, max_words=50_000)


def shingles(text: bytes, words: int) -> np.ndarray:
    """Distinct hashes of all runs of ``words`` words, lower-cased in ASCII; of the whole text if it is shorter."""
    _word_hashes.trim()
    found = text.lower().split()
    if not found:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(_word_hashes.__getitem__, found), dtype=np.uint64, count=len(found))
    run = min(words, len(hashes))
    mixed = np.full(len(hashes) - run + 1, run, dtype=np.uint64)
    for i in range(run):
        mixed = setsketch.mix(mixed + hashes[i : len(hashes) - run + 1 + i])
    return np.unique(mixed)


def _summarise(words: int):
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands = [], [], []
            for text in batch.column("text").cast(pa.binary()):
                found = shingles(text.as_py() or b"", words)
                sizes.append(len(found))
                keys.append(xxh3_128_digest(found.tobytes()) if len(found) else None)
                bands.append(setsketch.bands(setsketch.sketch(found)) if len(found) else None)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "n_shingles": pa.array(sizes, pa.int64()),
                "set_key": pa.array(keys, pa.binary()),
                "bands": pa.array(bands, pa.list_(pa.int64())),
            })

    return summarise


def _links(sets: list[np.ndarray], similarity: float) -> Iterator[tuple[int, int]]:
    """One edge for each set that is connected to an earlier one, by exact similarity."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    sketches = np.stack([setsketch.sketch(s) for s in sets])
    pairs = np.triu(setsketch.likely_above(sketches, sizes, similarity - SKETCH_MARGIN), 1)
    involved = np.flatnonzero(pairs.any(axis=0) | pairs.any(axis=1))
    if not len(involved):
        return
    # Common elements of all involved sets at once: products of 0/1 rows, over slices of the elements.
    owner = np.repeat(np.arange(len(involved)), sizes[involved])
    _, element, count = np.unique(np.concatenate([sets[i] for i in involved]), return_inverse=True, return_counts=True)
    shared = count[element] > 1
    element, owner = np.unique(element[shared], return_inverse=True)[1], owner[shared]
    common = np.zeros((len(involved), len(involved)), dtype=np.float32)
    width = max(256, (1 << 21) // len(involved))
    order = np.argsort(element, kind="stable")
    element, owner = element[order], owner[order]
    for start in range(0, int(element[-1]) + 1 if len(element) else 0, width):
        a, b = np.searchsorted(element, [start, start + width])
        rows = np.zeros((len(involved), width), dtype=np.float32)
        rows[owner[a:b], element[a:b] - start] = 1
        common += rows @ rows.T
    n = sizes[involved]
    union = n[:, None] + n[None, :] - common
    linked = 100 * common.astype(np.float64) >= round(100 * similarity) * union
    # Smallest member of each connected set: spread minima along the links until nothing changes.
    label = np.arange(len(involved))
    while True:
        lower = np.where(linked, label[None, :], len(involved)).min(axis=1)
        lower = np.minimum(label, lower)
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    for i in np.flatnonzero(label != np.arange(len(involved))):
        yield int(involved[i]), int(involved[label[i]])


def _link_blocks(words: int, similarity: float):
    """Compares the classes of each pair of blocks; rows come sorted by pair."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edges(members: list[tuple]) -> pa.RecordBatch:
            found = list(_links([m[1] for m in members], similarity)) if len(members) > 1 else []
            return pa.record_batch({
                "src": pa.array([members[a][0] for a, _ in found], pa.int64()),
                "dst": pa.array([members[b][0] for _, b in found], pa.int64()),
            })

        pair, members = None, []
        for batch in batches:
            columns = [batch.column(c) for c in ("pair", "class_id")] + [batch.column("text").cast(pa.binary())]
            for at, class_id, text in zip(*columns):
                if at.as_py() != pair:
                    if members:
                        yield edges(members)
                    pair, members = at.as_py(), []
                members.append((class_id.as_py(), shingles(text.as_py(), words)))
        if members:
            yield edges(members)

    return link


def _block_pairs(groups: DataFrame, similarity: float) -> DataFrame:
    """``(class_id, pair)``: the block pairs that each class takes part in.

    Sizes fall into bins so wide that linked sets lie in the same or in
    neighbouring bins; a small group is one bin.  A bin of a group is dealt over as many blocks as its
    sets and their elements need.
    """
    width = -1.001 * float(np.log(similarity))
    whole = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_sets"), F.sum("n_shingles").alias("n_elements"))
    fits = (F.col("n_sets") <= BLOCK_SETS) & (F.col("n_elements") <= BLOCK_ELEMENTS)
    binned = groups.join(whole, "group_id").select(
        "class_id", "group_id", "n_shingles",
        F.when(fits, 0).otherwise(F.floor(F.log("n_shingles") / width)).alias("bin"),
    )
    blocks = binned.groupBy("group_id", "bin").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_ELEMENTS)).cast("int").alias("n_blocks")
    )
    following = blocks.select("group_id", (F.col("bin") - 1).alias("bin"), F.col("n_blocks").alias("n_next"))
    before = blocks.select("group_id", (F.col("bin") + 1).alias("bin"), F.col("n_blocks").alias("n_before"))
    sizes = blocks.join(following, ["group_id", "bin"], "left").join(before, ["group_id", "bin"], "left").na.fill(0)
    own = F.pmod(F.xxhash64("class_id"), F.col("n_blocks"))
    name = lambda bin_a, a, bin_b, b: F.xxhash64("group_id", bin_a, a, bin_b, b)
    upto = lambda n: F.when(n > 0, F.sequence(F.lit(0), n.cast("int") - 1)).otherwise(F.array().cast("array<int>"))
    here, after, earlier = F.col("bin"), F.col("bin") + 1, F.col("bin") - 1
    own = own.cast("int")
    return binned.join(sizes, ["group_id", "bin"]).withColumn("own", own).select(
        "class_id",
        F.explode(F.concat(
            # Within the bin each two blocks meet once; a lone block meets itself.
            F.transform(upto(F.col("n_blocks")), lambda b: name(here, F.least(b, F.col("own")), here, F.greatest(b, F.col("own")))),
            F.transform(upto(F.col("n_next")), lambda b: name(here, F.col("own"), after, b)),
            F.transform(upto(F.col("n_before")), lambda b: name(earlier, b, here, F.col("own"))),
        )).alias("pair"),
    )


def _maybe_in(ids: DataFrame, column: str) -> Column:
    """Whether a document id may be among ``ids``, from a bitmap of their hashes: never wrong about one that is."""
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(FILTER_BITS))
    words = ids.select(place(column).alias("at")).groupBy(F.floor(F.col("at") / 32).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("at") % 32).cast("int"))).alias("bits")
    )
    found = words.toPandas()  # at most one row for each word of the bitmap
    bitmap = np.zeros(FILTER_BITS // 32, dtype=np.uint32)
    bitmap[found["word"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.int64)
    shared = ids.sparkSession.sparkContext.broadcast(bitmap)

    @F.arrow_udf("boolean")
    def test(places: pa.Array) -> pa.Array:
        at = places.to_numpy(zero_copy_only=False)
        return pa.array((shared.value[at >> 5] >> (at & 31).astype(np.uint32)) & 1 == 1)

    return test(place(column))


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for each row.

    ``component_id`` is the smallest id among the documents that links lead to,
    the document's own included; ``kept`` marks that one.  Texts without words
    have an empty set and are linked with nothing.  Rows that repeat an id
    stay separate rows and share a component, whatever their texts.  Rows
    without an id are kept and have no component.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near-duplicates")
    read = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    columns = "doc_id long, n_shingles long, set_key binary, bands array<long>"
    read.mapInArrow(_summarise(shingle_words), columns).write.parquet(f"{folder}/summaries")
    summaries = spark.read.parquet(f"{folder}/summaries")

    classes = summaries.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(F.min("doc_id").alias("class_id"))
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    firsts = summaries.join(classes.select("set_key", F.col("class_id").alias("doc_id")), ["set_key", "doc_id"], "left_semi")

    banded = firsts.select(F.col("doc_id").alias("class_id"), F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("class_id").alias("hub"), F.max("class_id").alias("last")).where("hub < last").drop("last")
    candidates = banded.join(hubs, "band").where("class_id > hub").select(F.col("class_id").alias("src"), F.col("hub").alias("dst"))
    groups = connected_components(candidates.distinct()).select(F.col("node").alias("class_id"), F.col("label").alias("group_id"))

    firsts.select(F.col("doc_id").alias("class_id"), "n_shingles").join(groups, "class_id").write.parquet(f"{folder}/grouped")
    grouped = spark.read.parquet(f"{folder}/grouped")
    texts = read.withColumnRenamed("doc_id", "class_id").where(_maybe_in(grouped, "class_id")).join(grouped.select("class_id").distinct(), "class_id")
    edges = (
        _block_pairs(grouped, similarity).join(texts, "class_id")
        .repartition("pair")
        .sortWithinPartitions("pair")
        .select("pair", "class_id", "text")
        .mapInArrow(_link_blocks(shingle_words, similarity), "src long, dst long")
    )
    components = connected_components(edges.distinct()).select(F.col("node").alias("class_id"), F.col("label").alias("component"))
    labelled = classes.join(components, "class_id", "left").select("set_key", F.coalesce("component", "class_id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return summaries.select("doc_id", "n_shingles", "set_key").join(labelled, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )
