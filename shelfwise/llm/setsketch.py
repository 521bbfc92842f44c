"""SetSketch: small mergeable summaries of sets that keep their similarity.

Each register holds the truncated logarithm, to a base near 1, of the smallest
of exponentially distributed hash values of the set's elements.  The sketch of
a union is the larger value of each register.  Similar sets agree in many
registers, so equal runs of registers (bands) find candidates, and a likelihood
over which registers are larger, smaller or equal judges a pair together with
the two set sizes.
"""

from __future__ import annotations

import numpy as np

BASE = 1.001
RATE = 20.0
BANDS = 32
BAND_ROWS = 5
REGISTERS = BANDS * BAND_ROWS

_rng = np.random.default_rng(20150101)
_FACTORS = _rng.integers(1, 1 << 63, size=(REGISTERS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 1 << 63, size=(REGISTERS, 1), dtype=np.uint64)
_BAND_FACTORS = _rng.integers(1, 1 << 63, size=(BANDS, BAND_ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CHUNK = 1024
# Sketches that are compared with all others at a time, which bounds the tables of numbers in between.
_ROWS = 64


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sketch(elements: np.ndarray) -> np.ndarray:
    """Registers of a non-empty set of 64-bit hashes."""
    smallest = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for start in range(0, len(elements), _CHUNK):
        hashed = elements[start : start + _CHUNK] * _FACTORS + _SHIFTS
        np.minimum(smallest, hashed.min(axis=1), out=smallest)
    exponential = -np.log1p(-(smallest.astype(np.float64) + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 65535).astype(np.uint16)


def bands(registers: np.ndarray) -> np.ndarray:
    """One hash for each band of registers, different for each band."""
    mixed = mix((registers.reshape(BANDS, BAND_ROWS).astype(np.uint64) + np.uint64(1)) * _BAND_FACTORS)
    return mix(mixed.sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def likely_above(registers: np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """For all pairs of sketches, whether the most likely Jaccard similarity is ``similarity`` or more.

    The log-likelihood is concave in the similarity, so its slope there tells.
    """
    n = len(sizes)
    larger = np.zeros((n, n), dtype=np.uint8 if registers.shape[1] < 256 else np.int32)
    for column in registers.T:
        larger += column[:, None] > column[None, :]
    log_base, scale = np.log(BASE), (BASE - 1) / BASE

    def term(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x = np.maximum(x, 1e-9)
        return -np.log1p(-x * scale) / log_base, scale / (1 - x * scale) / log_base

    likely = np.empty((n, n), dtype=bool)
    for start in range(0, n, _ROWS):
        rows = slice(start, start + _ROWS)
        more, less = larger[rows].astype(np.int32), larger[:, rows].T.astype(np.int32)
        u = sizes[rows, None] / (sizes[rows, None] + sizes[None, :])
        above, above_slope = term(u - (1 - u) * similarity)
        below, below_slope = term((1 - u) - u * similarity)
        same = np.maximum(1 - above - below, 1e-9)
        slope = (registers.shape[1] - more - less) * ((1 - u) * above_slope + u * below_slope) / same
        slope -= more * (1 - u) * above_slope / above + less * u * below_slope / below
        likely[rows] = slope >= 0
    return likely
