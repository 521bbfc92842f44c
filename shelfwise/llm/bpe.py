"""Byte-pair encoding and decoding of texts with a word-level vocabulary file.

The file is a ``tokenizers`` JSON file whose model is BPE with an end-of-word
suffix.  The encoder never replays merges.  An Aho-Corasick automaton finds the
longest vocabulary token at a position.  A token is accepted if it can stand
next to its left neighbour in a merged result, else the next shorter one is
tried (a table has it for each token), else the neighbour is taken back.
Each position is given up at most once, so the work is linear in the word's
length.  Two tokens can stand side by side exactly if no merge across their
border would have come before the merges that built them; the answers are kept
in a table.

The decoder copies each id's string out of one long string through a table of
offsets.
"""

from __future__ import annotations

import json
import os
import sys
import unicodedata
from array import array
from string import punctuation

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.words import MAX_WORDS, WordTable, split_blanks

# White space as the vocabulary's own patterns see it (Python also counts U+001C to U+001F).
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{_BLANK}\p{{L}}\p{{N}}]+")
# Shifts the last character of a word, so that tokens with the end-of-word suffix only match there.
_LAST = 0x2000


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def _pack(ids: list[int]) -> bytes:
    """Little-endian unsigned 32-bit integers."""
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


class BytePairTokenizer:
    """Encodes and decodes texts; built from the content of a vocabulary file."""

    def __init__(self, vocabulary_json: str):
        spec = json.loads(vocabulary_json)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_start = os.path.commonprefix(list(self.special))
        self._special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        size = max([*ids.values(), *self.special.values()]) + 1
        self.strings: list[str | None] = [None] * size
        for token, i in [*ids.items(), *self.special.items()]:
            self.strings[i] = token
        self._prepare_merges(ids, merges)
        self._prepare_decoder()
        self._pieces: WordTable | None = None

    def _prepare_merges(self, ids: dict[str, int], merges: list) -> None:
        size = len(self.strings)
        self.left, self.right = [-1] * size, [-1] * size
        self.built = [-1] * size  # rank of the merge that built a token; -1 for single bytes
        self.merge_rank: dict[tuple[int, int], int] = {}
        self.compatible_pairs: dict[tuple[int, int], bool] = {}
        symbols: list[str] = [""] * size
        for byte, c in enumerate(_byte_characters()):
            if c in ids:
                symbols[ids[c]] = chr(byte)
            if c + self.suffix in ids:
                symbols[ids[c + self.suffix]] = chr(byte + _LAST)
        reachable = [bool(s) for s in symbols]
        for rank, (a, b) in enumerate(merges):
            x, y, t = ids[a], ids[b], ids[a + b]
            self.merge_rank.setdefault((x, y), rank)
            if self.built[t] >= 0 or symbols[t]:
                continue
            symbols[t] = symbols[x] + symbols[y]
            self.left[t], self.right[t], self.built[t] = x, y, rank
            reachable[t] = reachable[x] and reachable[y] and self._stays_split(x, y, rank)
        self.length = [len(s) for s in symbols]
        self.whole_words = {s: i for i, s in enumerate(symbols) if s and reachable[i]}
        # The longest token that a token begins with; -1 if there is none.
        self.shorter = [-1] * size
        for token_symbols, i in self.whole_words.items():
            beginnings = (self.whole_words.get(token_symbols[:n], -1) for n in range(len(token_symbols) - 1, 0, -1))
            self.shorter[i] = next((t for t in beginnings if t >= 0), -1)

    def _stays_split(self, a: int, b: int, limit: float = float("inf")) -> bool:
        """Whether no merge across the border of ``a`` and ``b`` comes before rank ``limit`` and the merges inside them."""
        while True:
            rank = self.merge_rank.get((a, b))
            if rank is not None and rank < limit:
                return False
            if self.built[a] < 0 and self.built[b] < 0:
                return True
            # Undo the later merge; of two equal ones the left one came first.
            if self.built[a] > self.built[b]:
                limit, a = self.built[a], self.right[a]
            else:
                limit, b = self.built[b] + 1, self.left[b]

    def _encode_word(self, word: str) -> list[int]:
        """Ids of one lower-cased word."""
        if not word.isascii():
            word = word.encode("utf-8", "replace").decode("latin-1")  # one character for each byte
        word = word[:-1] + chr(ord(word[-1]) + _LAST)
        whole = self.whole_words.get(word)
        if whole is not None:
            return [whole]
        n, length, shorter, pairs, matches = len(word), self.length, self.shorter, self.compatible_pairs, self.matcher.iter_long
        tokens: list[int] = []
        given_up = bytearray(n + 1)
        at, last, token = 0, -1, next(matches(word))[1]
        while True:
            while token >= 0:
                if not given_up[at + length[token]]:
                    fits = last < 0 or pairs.get((last, token))
                    if fits is None:
                        fits = pairs[last, token] = self._stays_split(last, token)
                    if fits:
                        break
                token = shorter[token]
            if token >= 0:
                tokens.append(token)
                at += length[token]
                if at == n:
                    return tokens
                last, token = token, next(matches(word, at))[1]
            else:
                given_up[at] = 1
                at -= length[last]
                token = shorter[tokens.pop()]
                last = tokens[-1] if tokens else -1

    def _encode_piece(self, piece: str) -> bytes:
        """Ids of a piece of text that no word crosses, as little-endian 32-bit integers."""
        if self._special_start in piece and self._special_pattern.search(piece):
            parts = self._special_pattern.split(piece)
            return b"".join([_pack([self.special[p]]) if p in self.special else self._pieces[p] for p in parts if p])
        lower = piece if piece.isascii() else unicodedata.normalize("NFC", piece)
        # Lower-casing goes character by character: a final sigma has no form of its own.
        lower = "".join(map(str.lower, lower)) if "Σ" in lower else lower.lower()
        if lower.isalpha():
            return _pack(self._encode_word(lower)) if lower == piece else self._pieces[lower]
        word = lower.rstrip(punctuation)
        if word.isalpha():
            return self._pieces[word] + self._pieces[lower[len(word) :]]
        words = _WORD.findall(lower)
        return _pack(self._encode_word(piece)) if words == [piece] else b"".join([self._pieces[word] for word in words])

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if self._pieces is None:  # built where it is used: automata are not sent between machines
            self.matcher = ahocorasick.Automaton()
            for symbols, token in self.whole_words.items():
                self.matcher.add_word(symbols, token)
            self.matcher.make_automaton()
            self._pieces = WordTable(self._encode_piece, max_words=300_000)
        self._pieces.trim()
        if len(self.compatible_pairs) > MAX_WORDS:
            self.compatible_pairs.clear()
        return b"".join(map(self._pieces.__getitem__, split_blanks(text or "")))

    def _prepare_decoder(self) -> None:
        strings = [b"" if s is None else s.encode() + b" " for s in self.strings]
        self.offsets = np.concatenate([[0], np.cumsum([len(s) for s in strings])])
        self.letters = np.frombuffer(b"".join(strings), dtype=np.uint8)

    def decode(self, ids: bytes) -> bytes:
        """The ids' strings joined by blanks, in UTF-8; ids outside the vocabulary give nothing."""
        tokens = np.frombuffer(ids, dtype="<u4")
        tokens = tokens[tokens < len(self.strings)]
        starts = self.offsets[tokens]
        lengths = self.offsets[tokens + 1] - starts
        ends = np.cumsum(lengths)
        if not len(ends) or not ends[-1]:
            return b""
        places = np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)
        return self.letters[places].tobytes()[:-1]

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("matcher", "_pieces")} | {"_pieces": None}


def load_tokenizer(spark: SparkSession, path: str):
    """A broadcast tokenizer from a vocabulary file that the driver can read (a few MB, fixed)."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(BytePairTokenizer(f.read()))


def encode_text(text: Column | str, tokenizer) -> Column:
    """Token ids of each text, packed as little-endian unsigned 32-bit integers.

    ``tokenizer`` comes from ``load_tokenizer``.  A missing or blank text gives
    an empty value, never NULL.
    """

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        t = tokenizer.value
        return pa.array([t.encode(x.as_py()) for x in texts], pa.binary())

    return encode(text)


def decode_ids(ids: Column | str, tokenizer) -> Column:
    """The text that packed token ids stand for: the tokens' strings joined by blanks.

    NULL and empty ids give an empty text.
    """

    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        t = tokenizer.value
        return pa.array([t.decode(x.as_py() or b"") for x in packed], pa.binary()).cast(pa.string())

    return decode(ids)


def count_ids(ids: Column | str) -> Column:
    """Number of tokens in packed ids."""
    return (F.octet_length(ids) / 4).cast("long")
