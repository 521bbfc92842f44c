"""A wavelet matrix: counts of each symbol in any prefix of a sequence, in a few steps.

The sequence is stored as one row of bits for each bit of its symbols, highest
bit first.  Before each next row the symbols are dealt stably into those with a
zero and those with a one, so all equal symbols end up side by side, and a count
in a prefix is followed from row to row by counts of ones alone.
"""

from __future__ import annotations

import numpy as np


class BitRow:
    """Bits with a running count of ones for every 64 of them."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(len(bits) // 64 * 64 + 64, dtype=bool)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, at: np.ndarray) -> np.ndarray:
        """Number of ones in the first ``at`` bits."""
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """Built from an array of symbols under ``2 ** bits``."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.rows: list[tuple[int, BitRow, int]] = []  # (bit of the symbols, its row, how many are zero)
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            self.rows.append((bit, BitRow(ones), len(ones) - int(np.count_nonzero(ones))))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, at: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands in the first ``at`` places, for each of ``at``."""
        first, last = np.zeros(1, dtype=np.int64), np.asarray(at, dtype=np.int64)
        for bit, row, zeros in self.rows:
            if symbol >> bit & 1:
                first, last = zeros + row.ones(first), zeros + row.ones(last)
            else:
                first, last = first - row.ones(first), last - row.ones(last)
        return last - first
