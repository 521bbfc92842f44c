"""Counting the pieces that a unigram tokenizer would cut a text into.

The vocabulary is a list of pieces with scores.  A text is cut into words at
blanks, each with a leading blank mark, and each word into the pieces with the
highest total score.  An Aho-Corasick automaton lists all pieces in a word;
one pass over them carries the best score and its number of pieces at each
position, so no segmentation is ever built.  Of equal totals the one whose last
piece is longer wins, as in the ``tokenizers`` library.  A character without a
piece of its own counts one piece for each of its UTF-8 bytes.
"""

from __future__ import annotations

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelfwise.llm.words import WordTable

BLANK = "▁"
# Below the lowest score of the vocabulary by this much: a character that no piece covers.
UNKNOWN_PENALTY = 10.0


class UnigramCounter:
    """Counts pieces; built from ``(piece, score)`` pairs."""

    def __init__(self, pieces: list[tuple[str, float]]):
        self.pieces = pieces
        self.unknown_score = min((s for _, s in pieces), default=0.0) - UNKNOWN_PENALTY
        self._words: WordTable | None = None

    def _count_word(self, word: str) -> int:
        word = BLANK + word
        scores, counts = [0.0], [0]
        matches = self.matcher.iter(word)
        match = next(matches, None)
        for end, character in enumerate(word):
            best = count = None
            single = False
            while match is not None and match[0] == end:  # longest first
                length, score = match[1]
                total = scores[end + 1 - length] + score
                if best is None or total > best:
                    best, count = total, counts[end + 1 - length] + 1
                single |= length == 1
                match = next(matches, None)
            if not single and (best is None or scores[end] + self.unknown_score > best):
                best = scores[end] + self.unknown_score
                count = counts[end] + len(character.encode("utf-8", "replace"))
            scores.append(best)
            counts.append(count)
        return counts[-1]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if self._words is None:  # built where it is used: automata are not sent between machines
            self.matcher = ahocorasick.Automaton()
            for piece, score in self.pieces:
                self.matcher.add_word(piece, (len(piece), score))
            self.matcher.make_automaton()
            self._words = WordTable(self._count_word)
        self._words.trim()
        text = text.replace(BLANK, " ")
        return sum(map(self._words.__getitem__, text.removeprefix(" ").split(" ")))

    def __getstate__(self) -> dict:
        return {"pieces": self.pieces, "unknown_score": self.unknown_score, "_words": None}


def read_pieces(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model file, without those that no text can contain (control and unknown symbols)."""
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    return [(model.id_to_piece(i), model.get_score(i)) for i in ids if not (model.is_control(i) or model.is_unknown(i))]


def load_counter(spark: SparkSession, path: str):
    """A broadcast counter from a sentencepiece model file that the driver can read."""
    return spark.sparkContext.broadcast(UnigramCounter(read_pieces(path)))


def count_pieces(text: Column | str, counter) -> Column:
    """Number of pieces of each text; 0 for missing and empty texts, never NULL."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        c = counter.value
        return pa.array([c.count(x.as_py()) for x in texts], pa.int64())

    return count(text)
