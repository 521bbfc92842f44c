"""Bounded training samples of labelled texts."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import cut_lineage

# Each label is sure of an equal part of this share of a sample; the rest follows how common the labels are.
EVEN_SHARE = 0.25


def shares(counts: dict, total: int) -> dict:
    """How many of ``total`` texts each label gives at most, from the number of texts that it has."""
    if sum(counts.values()) <= total:
        return dict.fromkeys(counts, total)
    sure = {label: min(n, max(1, int(total * EVEN_SHARE / len(counts)))) for label, n in counts.items()}
    rest, more = max(0, total - sum(sure.values())), sum(counts.values()) - sum(sure.values())
    return {label: sure[label] + rest * (n - sure[label]) // max(1, more) for label, n in counts.items()}


def _near(rows: DataFrame, total: int) -> tuple[DataFrame, dict]:
    """Rows of ``(label, place)`` with low places, surely enough of each label, and how many of each are wanted."""
    counted = rows.groupBy("label").agg(F.approx_count_distinct("place", 0.02).alias("n")).collect()
    counts = {r.label: max(1, r.n) for r in counted}
    wanted = shares(counts, total)
    # Copies of a text share their place, so a part of all places is a part of the distinct texts.
    parts = [(label, min(1.0, (1.5 * wanted[label] + 50) / n)) for label, n in counts.items()]
    parts = rows.sparkSession.createDataFrame(parts, rows.select("label").schema.add("part", "double"))
    inside = F.pmod("place", F.lit(1 << 30)) < F.col("part") * (1 << 30)
    return rows.join(F.broadcast(parts), "label").where(inside), wanted


def _first(near: pd.DataFrame, wanted: dict, total: int) -> pd.DataFrame:
    return near[near.groupby("label").cumcount() < near["label"].map(wanted)].head(total)


def sample_texts(labelled: DataFrame, total: int) -> pd.DataFrame:
    """At most ``total`` distinct rows of ``(text, label)``, some of each label, chosen by a hash of the text."""
    rows = labelled.where("text is not null and label is not null").withColumn("place", F.xxhash64("text"))
    near, wanted = _near(rows, total)
    found = near.select("text", "label", "place").distinct().toPandas().sort_values(["place", "text", "label"])
    return _first(found, wanted, total)[["text", "label"]].reset_index(drop=True)


def sample_labelled(docs: DataFrame, labels: DataFrame, total: int) -> pd.DataFrame:
    """As ``sample_texts``, from ``docs`` with ``(id, text)`` and ``labels`` with ``(id, label)``.

    Only hashes of the texts meet the labels; texts are fetched for the chosen ids alone.
    """
    place = F.xxhash64("text").alias("place")
    hashed = docs.where("text is not null").select("id", place)
    rows = cut_lineage(hashed.join(labels.where("label is not null"), "id").select("id", "place", "label"))
    near, wanted = _near(rows, total)
    found = near.groupBy("place", "label").agg(F.min("id").alias("id")).toPandas().sort_values(["place", "label"])
    chosen = _first(found, wanted, total)[["id", "place", "label"]]
    # At most ``total`` rows are broadcast.
    chosen = docs.sparkSession.createDataFrame(list(chosen.itertuples(index=False, name=None)), rows.schema)
    texts = docs.select("id", "text", place).join(F.broadcast(chosen), ["id", "place"]).select("place", "text", "label").distinct().toPandas()
    return texts.sort_values(["place", "text", "label"])[["text", "label"]].reset_index(drop=True)
