"""Canonical length-limited Huffman codes for token ids.

Ids are coded by how often they occur in the whole corpus.  Codes are
canonical, so the lengths alone describe them, and no code is longer than
``MAX_BITS``, so one table look-up decodes an id.  Streams carry the bit offset
of every ``SEGMENT`` ids; decoding starts at all of these places at once and
steps through the segments side by side.
"""

from __future__ import annotations

import numpy as np

SEGMENT = 256
MAX_BITS = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Optimal code length of each symbol under ``max_bits`` (package-merge); 0 for symbols that never occur."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) == 0:
        return lengths
    if len(used) == 1:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} symbols do not fit into codes of {max_bits} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    # One list for each bit: single symbols and pairs of the list before, by weight.
    levels = []
    packages = np.empty(0)
    for _ in range(max_bits):
        merged = np.concatenate([weights, packages])
        by_weight = np.argsort(merged, kind="stable")
        levels.append(by_weight < len(weights))
        merged = merged[by_weight]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    # Taking the 2n - 2 lightest of the last list takes the lightest symbols of each list: one bit for each time.
    take = 2 * len(weights) - 2
    found = np.zeros(len(weights), dtype=np.uint8)
    for single in reversed(levels):
        symbols = int(single[:take].sum())
        found[:symbols] += 1
        take = 2 * (take - symbols)
    lengths[order] = found
    return lengths


class HuffmanCode:
    """Encoder and decoder for the code that a table of code lengths describes."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.bits = max(1, int(lengths.max(initial=0)))
        if self.bits > MAX_BITS:
            raise ValueError(f"codes of {self.bits} bits; at most {MAX_BITS} can be read")
        used = np.flatnonzero(lengths)
        order = used[np.lexsort((used, lengths[used]))]
        spans = 1 << (self.bits - self.lengths[order])
        starts = np.cumsum(spans) - spans  # codes in canonical order, filled up to full width
        self.codes = np.zeros(len(lengths), dtype=np.uint64)
        self.codes[order] = starts >> (self.bits - self.lengths[order])
        self.symbol_at = np.zeros(1 << self.bits, dtype=np.uint32)
        self.symbol_at[: int(spans.sum())] = np.repeat(order, spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The ids' bits, and the bit offset of every ``SEGMENT``-th id."""
        if len(ids) == 0:
            return b"", np.empty(0, dtype=np.int64)
        lengths = self.lengths[ids]
        if not lengths.all():
            raise ValueError("an id has no code")
        ends = np.cumsum(lengths)
        starts = ends - lengths
        # Each code lies in a 64-bit window that begins at the 32-bit word of its first bit.
        word = starts >> 5
        window = self.codes[ids] << (64 - (starts & 31) - lengths).astype(np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        sums = np.add.reduceat(window, first)  # codes do not overlap: adding joins them
        packed = np.zeros(int(word[-1]) + 3, dtype=np.uint64)
        packed[word[first]] += sums >> np.uint64(32)
        packed[word[first] + 1] += sums & np.uint64(0xFFFFFFFF)
        return packed.astype(">u4").tobytes(), starts[::SEGMENT]

    def decode(self, payload: bytes, offsets: np.ndarray, n_ids: int) -> np.ndarray:
        """The ``n_ids`` ids of a stream; all segments are decoded side by side."""
        out = np.zeros((len(offsets), SEGMENT), dtype=np.uint32)
        if n_ids == 0:
            return out.ravel()
        words = np.frombuffer(payload, dtype=">u4").astype(np.uint64)
        at = offsets.astype(np.int64)
        shift_to_code = 64 - self.bits
        for step in range(min(SEGMENT, n_ids)):
            if step == n_ids - (len(offsets) - 1) * SEGMENT:
                at = at[:-1]  # the last segment may be shorter
            word = at >> 5
            window = (words[word] << np.uint64(32)) | words[word + 1]
            code = (window << (at & 31).astype(np.uint64)) >> np.uint64(shift_to_code)
            ids = self.symbol_at[code]
            out[: len(at), step] = ids
            at = at + self.lengths[ids]
        return out.ravel()[:n_ids]
