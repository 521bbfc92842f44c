"""Arrow columns of texts in parts of bounded size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts of about this size are worked on together; a longer text is a part of its own.
BYTES_AT_ONCE = 8 << 20


def parts_by_size(texts: pa.Array, size: int | None = None) -> list[pa.Array]:
    """The column cut into slices of about ``size`` bytes; at least one slice."""
    step = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // (size or BYTES_AT_ONCE)
    cuts = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), len(texts)]
    return [texts[a:b] for a, b in zip(cuts, cuts[1:])]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column without missing values, and where each text starts and the last one ends."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    letters = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]] if data else np.empty(0, dtype=np.uint8)
    return letters, bounds - bounds[0]
