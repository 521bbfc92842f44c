"""Language of texts, from a labelling of their words.

A linear-chain conditional random field labels each word of a line with a
language.  A word's score comes from its beginning, its end, its letter groups
and the word itself; learned transitions favour staying in a language but
allow a switch.  The forward-backward algorithm gives each word's
probabilities, and the text's language is the one with the most words.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.setsketch import mix
from shelfwise.llm.samples import sample_texts
from shelfwise.llm.words import MAX_WORDS

UNDETERMINED = "und"
FEATURES = 1 << 16
GROUP_LETTERS = 4
# Documents that the model is fitted on, at most.
TRAINING_DOCS = 800
STEPS = 20
LEARNING_RATE = 0.2
PENALTY = 1e-6
# Words whose probabilities are worked out together, and words whose features are: each word has dozens.
WORDS_AT_ONCE = 100_000
FEATURES_OF_WORDS = 4_000


def _letters(word: str) -> str:
    word = word.lower()
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def _features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of words given by their letters, and the number of features of each word.

    They are all groups of two to four characters of the word between two
    marks, so those with a mark are its beginnings and ends, and the whole word.
    """
    characters = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le", "replace"), dtype="<u4").astype(np.uint64)
    lengths = np.array([len(w) + 2 for w in words])
    ends = np.cumsum(lengths)
    left = np.repeat(ends, lengths) - np.arange(len(characters))  # characters from here to the word's end
    group = np.zeros(len(characters), dtype=np.uint64)
    hashed, owner = [], []
    places = np.repeat(np.arange(len(words)), lengths)
    for n in range(1, GROUP_LETTERS + 1):
        group[: len(group) - n + 1] = mix(group[: len(group) - n + 1] + characters[n - 1 :])
        if n > 1:
            fits = left >= n
            hashed.append(group[fits] % np.uint64(FEATURES))
            owner.append(places[fits])
    position = np.arange(len(characters)) - np.repeat(ends - lengths, lengths)
    whole = np.add.reduceat(mix(characters + (position.astype(np.uint64) << np.uint64(32))), ends - lengths)
    hashed.append(whole % np.uint64(FEATURES))
    owner.append(np.arange(len(words)))
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(hashed)[order].astype(np.int64), np.bincount(owner, minlength=len(words))


def _word_scores(flat: np.ndarray, counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Mean weight of each word's features, for each label."""
    return np.add.reduceat(weights[flat], np.cumsum(counts) - counts, axis=0) / counts[:, None]


def forward_backward(
    scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights of each label of each word: with the words up to it, from those after it, and its own.

    ``scores`` has one row for each word; a line's words follow each other from
    its start.  All lines take their steps together, the longest first.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    running = np.searchsorted(-lengths, -np.arange(steps), side="left")  # lines longer than the step
    emission = np.exp(scores - scores.max(axis=1, keepdims=True))
    move = np.exp(transitions)
    forward, backward = emission.copy(), np.ones_like(emission)
    forward[starts] /= forward[starts].sum(axis=1, keepdims=True)
    for step in range(1, steps):
        at = starts[: running[step]] + step
        value = (forward[at - 1] @ move) * emission[at]
        forward[at] = value / value.sum(axis=1, keepdims=True)
    for step in range(steps - 1, 0, -1):
        at = starts[: running[step]] + step
        value = (backward[at] * emission[at]) @ move.T
        backward[at - 1] = value / value.sum(axis=1, keepdims=True)
    return forward, backward, emission


def word_probabilities(forward: np.ndarray, backward: np.ndarray, _own: np.ndarray) -> np.ndarray:
    """Probability of each label of each word, from the weights of ``forward_backward``."""
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True)


def expected_moves(weights: tuple[np.ndarray, np.ndarray, np.ndarray], inner: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Expected number of moves from each label to each, between the words ``inner`` and those before them."""
    forward, backward, own = weights
    move = np.exp(transitions)
    before, after = forward[inner - 1], backward[inner] * own[inner]
    total = ((before @ move) * after).sum(axis=1, keepdims=True)
    return (before.T @ (after / total)) * move


@dataclass
class LanguageModel:
    """Feature weights, transitions and the names of the languages."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    _rows: dict[str, int] | None = None

    def _scores_of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Scores of the words that have letters, and which words those are."""
        if self._rows is None or len(self._rows) > MAX_WORDS:
            self._rows, self._table = {}, np.empty((0, len(self.languages)), dtype=np.float32)
        new = {w: letters for w in set(words) if w not in self._rows and (letters := _letters(w))}
        self._rows.update(zip(new, range(len(self._table), len(self._table) + len(new))))
        letters = list(new.values())
        parts = [letters[i : i + FEATURES_OF_WORDS] for i in range(0, len(letters), FEATURES_OF_WORDS)]
        if parts:
            self._table = np.vstack([self._table, *(_word_scores(*_features(part), self.weights) for part in parts)])
        rows = np.fromiter((self._rows.get(w, -1) for w in words), dtype=np.int64, count=len(words))
        return self._table[rows[rows >= 0]], rows >= 0

    def identify(self, texts: Iterable[str | None]) -> list[tuple[str, float]]:
        """Language and its share of the words for each text."""
        results: list[tuple[str, float]] = []
        words: list[str] = []
        line_ends: list[int] = []
        text_ends: list[int] = []
        for text in texts:
            for line in (text or "").split("\n"):
                words += line.split()
                line_ends.append(len(words))
            text_ends.append(len(words))
            if len(words) >= WORDS_AT_ONCE:
                results += self._judge(words, line_ends, text_ends)
                words, line_ends, text_ends = [], [], []
        return results + self._judge(words, line_ends, text_ends)

    def _judge(self, words: list[str], line_ends: list[int], text_ends: list[int]) -> list[tuple[str, float]]:
        if not words or not self.languages:
            return [(UNDETERMINED, 0.0)] * len(text_ends)
        scores, lettered = self._scores_of(words)
        before = np.concatenate([[0], np.cumsum(lettered)])
        ends = before[line_ends]
        lengths = np.diff(ends, prepend=0)
        found = word_probabilities(*forward_backward(scores, (ends - lengths)[lengths > 0], lengths[lengths > 0], self.transitions))
        sums = np.vstack([np.zeros(len(self.languages)), np.cumsum(found, axis=0)])
        ends = before[text_ends]
        sizes = np.diff(ends, prepend=0)
        shares = (sums[ends] - sums[ends - sizes]) / np.maximum(1, sizes)[:, None]
        return [
            (self.languages[s.argmax()], min(1.0, float(s.max()))) if size else (UNDETERMINED, 0.0)
            for s, size in zip(shares, sizes)
        ]

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("_rows", "_table")} | {"_rows": None}


def fit(texts: list[str], languages: list[str]) -> LanguageModel:
    """Maximum likelihood of the words' labels; a word is labelled with its text's language.

    Lines of different texts are joined in pairs, so that the transitions are
    learned from switches as well.
    """
    names = sorted(set(languages))
    model = LanguageModel(names, np.zeros((FEATURES, len(names))), np.zeros((len(names), len(names))))
    if len(names) < 2:
        return model
    lines = [(line, names.index(lang)) for text, lang in zip(texts, languages) for line in text.split("\n") if line.strip()]
    order = np.random.default_rng(0).permutation(len(lines))
    rows: dict[str, int] = {}  # each distinct word is scored once
    word, labels, lengths = [], [], []
    for pair in np.array_split(order, max(1, len(order) // 2)):
        before = len(word)
        for line, label in (lines[i] for i in pair):
            found = [rows.setdefault(letters, len(rows)) for letters in map(_letters, line.split()) if letters]
            word += found
            labels += [label] * len(found)
        if len(word) > before:
            lengths.append(len(word) - before)
    if not word:
        return model
    word = np.array(word)
    flat, counts = _features(list(rows))
    size = counts[:, None]
    truth = np.eye(len(names))[labels]
    n = np.array(lengths)
    starts = np.cumsum(n) - n
    inner = np.ones(len(word), dtype=bool)
    inner[starts] = False
    inner = np.flatnonzero(inner)
    observed = truth[inner - 1].T @ truth[inner]
    parameters = [model.weights, model.transitions]
    square = [np.zeros_like(p) for p in parameters]
    per_label = lambda values, index, rows: np.stack([np.bincount(index, v, minlength=rows) for v in values.T], axis=1)
    for _ in range(STEPS):
        weights = forward_backward(_word_scores(flat, counts, model.weights)[word], starts, n, model.transitions)
        found = word_probabilities(*weights)
        error = per_label(found - truth, word, len(rows)) / size
        gradients = [
            per_label(np.repeat(error, counts, axis=0), flat, FEATURES) / len(word) + PENALTY * model.weights,
            (expected_moves(weights, inner, model.transitions) - observed) / len(word) + 1e-3 * model.transitions,
        ]
        for p, g, s in zip(parameters, gradients, square):
            s += g**2
            p -= LEARNING_RATE * g / (np.sqrt(s) + 1e-9)
    return model


def train(labelled: DataFrame, text: str = "text", language: str = "lang", docs: int = TRAINING_DOCS):
    """A broadcast model from documents with a known language.

    At most ``docs`` distinct texts are used, some of each language, chosen by a
    hash of their text; rows without text or language are left out.
    """
    sample = sample_texts(labelled.select(F.col(text).alias("text"), F.col(language).alias("label")), docs)
    model = fit(sample["text"].tolist(), sample["label"].tolist())
    return labelled.sparkSession.sparkContext.broadcast(model)


def identify_language(text: Column, model) -> Column:
    """``struct<language, score>``: the language with the most words, and its share of them.

    Texts that are missing or have no letters give ``und`` with a score of 0.
    """

    @F.arrow_udf("language string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        found = model.value.identify(text.as_py() for text in texts)
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["language", "score"]
        )

    return identify.asNondeterministic()(text)  # so that a filter on the result does not compute it twice
