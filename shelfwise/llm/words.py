"""Per-word work done once for each distinct word.

Running text repeats its words, so tokenizers look words up in a table and
only work on those not met before.  Of a full table only the words used since it
was last full are kept, which bounds memory and never changes a result.
"""

from __future__ import annotations

from collections.abc import Callable

MAX_WORDS = 150_000


class WordTable(dict):
    """Maps a word to ``compute(word)``, computed on first use.

    Holds up to ``max_words`` words met lately and as many from before, besides
    those of the text at hand.
    """

    def __init__(self, compute: Callable, max_words: int = MAX_WORDS):
        super().__init__()
        self.compute = compute
        self.max_words = max_words
        self.earlier: dict = {}

    def __missing__(self, word):
        value = self.earlier.get(word)
        if value is None:
            value = self.compute(word)
        self[word] = value
        return value

    def trim(self) -> None:
        """Make room in a full table; call between texts."""
        if len(self) > self.max_words:
            self.earlier = dict(self)
            self.clear()


def split_blanks(text: str) -> list[str]:
    """Pieces of a text between plain blanks and line breaks.

    Other white space stays inside the pieces, for the caller's own rules.
    """
    return [piece for piece in text.replace("\n", " ").split(" ") if piece]
