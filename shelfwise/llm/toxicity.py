"""Toxicity of texts, learned from labels of whole documents.

A document is a bag of sentences.  Each sentence has a probability of being
toxic, from its words and their beginnings, and the document is toxic if any
sentence is (noisy-or).  The longer the document, the less likely each of its
sentences is toxic beforehand, so length alone makes no document toxic.  Only
documents are labelled; the likelihood of their
labels trains the sentence scores, which then also point out the sentences.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.samples import sample_labelled
from shelfwise.llm.words import WordTable

_SENTENCE = re.compile(r"[^.!?\n]+")
_LETTERS = re.compile(r"[^\W\d_]+")
FEATURES = 1 << 18
PREFIX_LETTERS = (5, 6)
# Documents that the model is fitted on, at most.
TRAINING_DOCS = 10_000
# Features are kept if toxic and other documents differ in them by this log-likelihood ratio (chance: under 1 in 10,000).
MIN_RATIO = 16.0
STEPS = 150
LEARNING_RATE = 0.1
PENALTY = 1e-5


def _features(word: str) -> list[int]:
    """Hashed features of a word: itself and its beginnings."""
    found = []
    for letters in _LETTERS.findall(word.lower()):
        found.append(crc32(letters.encode()) % FEATURES)
        found += [crc32(f"{letters[:n]}*".encode()) % FEATURES for n in PREFIX_LETTERS if len(letters) >= n]
    return found


@dataclass
class ToxicityModel:
    """Weights of the sentence features and the bias of a sentence."""

    weights: np.ndarray
    bias: float
    _words: WordTable | None = None

    def _weigh(self, word: str) -> float:
        return float(self.weights[_features(word)].sum())

    def sentences(self, text: str | None) -> list[tuple[int, int, float]]:
        """Start, end and probability of each sentence."""
        if self._words is None:
            self._words = WordTable(self._weigh)
        self._words.trim()
        spans, logits = [], []
        for m in _SENTENCE.finditer(text or ""):
            words = set(m.group().split())
            if words:
                spans.append(m.span())
                logits.append(sum(map(self._words.__getitem__, words)) + self.bias)
        logits = np.array(logits) - np.log(max(1, len(spans)))
        scores = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
        return [(a, b, p) for (a, b), p in zip(spans, scores.tolist())]

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_words": None}


def _telling(texts: list[str], labels: np.ndarray) -> np.ndarray:
    """Which features toxic documents have clearly more or less often than others."""
    total, toxic = len(labels), labels.sum()
    table = WordTable(_features)
    n, n_toxic = np.zeros(FEATURES), np.zeros(FEATURES)
    for text, label in zip(texts, labels):
        table.trim()
        found = list({f for word in set((text or "").split()) for f in table[word]})
        n[found] += 1
        n_toxic[found] += label
    ratio = np.zeros(FEATURES)
    for observed, expected in (
        (n_toxic, n * toxic / total), (n - n_toxic, n * (1 - toxic / total)),
        (toxic - n_toxic, (total - n) * toxic / total), (total - toxic - n + n_toxic, (total - n) * (1 - toxic / total)),
    ):
        ratio += 2 * observed * np.log(np.maximum(observed, 1e-12) / np.maximum(expected, 1e-12))
    return ratio >= MIN_RATIO


def fit(texts: list[str], labels: np.ndarray) -> ToxicityModel:
    """Maximum likelihood of the document labels under noisy-or of sentence scores."""
    model = ToxicityModel(np.zeros(FEATURES), -6.0)
    if not 0 < labels.sum() < len(labels):
        model.bias = 6.0 if labels.sum() else -6.0
        return model
    telling = _telling(texts, labels)
    table = WordTable(lambda word: [f for f in _features(word) if telling[f]])
    features, counts, doc_of = [], [], []
    for d, text in enumerate(texts):
        table.trim()
        for m in _SENTENCE.finditer(text or ""):
            words = set(m.group().split())
            if words:
                before = len(features)
                for word in words:
                    features += table[word]
                counts.append(len(features) - before)
                doc_of.append(d)
    n_sentences = len(doc_of)
    feature, doc_of = np.array(features, dtype=np.int64), np.array(doc_of, dtype=np.int64)
    sentence = np.repeat(np.arange(n_sentences), counts)
    toxic = labels[doc_of] > 0
    length = np.log(np.bincount(doc_of, minlength=len(texts))[doc_of])
    parameters = np.append(model.weights, model.bias)
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, STEPS + 1):
        logit = np.bincount(sentence, parameters[feature], minlength=n_sentences) + parameters[-1] - length
        p = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        clean = np.bincount(doc_of, np.log1p(-np.minimum(p, 1 - 1e-12)), minlength=len(texts))  # log of no toxic sentence
        odds = np.exp(clean) / np.maximum(-np.expm1(clean), 1e-12)
        slope = np.where(toxic, -p * odds[doc_of], p) / len(texts)
        gradient = np.append(np.bincount(feature, slope[sentence], minlength=FEATURES), slope.sum())
        gradient[:-1] += PENALTY * parameters[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        parameters -= LEARNING_RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel(parameters[:-1].astype(np.float32), float(parameters[-1]))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", total: int = TRAINING_DOCS):
    """A broadcast model from documents and their 0/1 labels, which share ``key``.

    At most ``total`` distinct texts are used, some of each label, chosen by a hash
    of their text; rows without a text or label are left out.  Without both labels the model is constant.
    """
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    sample = sample_labelled(texts, labels.select(F.col(key).alias("id"), F.col(label).cast("int").alias("label")), total)
    model = fit(sample["text"].tolist(), sample["label"].to_numpy(dtype=float))
    return docs.sparkSession.sparkContext.broadcast(model)


def score_toxicity(text: Column, model, offending: float = 0.5) -> Column:
    """``struct<score, sentences>``: how likely a text is toxic, and where.

    ``sentences`` lists start, end (code points) and probability of each
    sentence at ``offending`` or more.  Texts without sentences score 0.
    """
    sentence = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    @F.arrow_udf("score double, sentences array<struct<start: bigint, end: bigint, score: double>>")
    def score(texts: pa.Array) -> pa.Array:
        scores, places = [], []
        for text in texts:
            found = model.value.sentences(text.as_py())
            scores.append(1 - float(np.prod([1 - p for _, _, p in found])))
            places.append([{"start": a, "end": b, "score": p} for a, b, p in found if p >= offending])
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(places, pa.list_(sentence))], ["score", "sentences"])

    return score.asNondeterministic()(text)  # so that a filter on the result does not compute it twice
