"""Comparing many sketches at once."""

from __future__ import annotations

import tracemalloc

import numpy as np

from shelfwise.llm import setsketch


def test_comparing_all_sketches_takes_little_memory():
    rng = np.random.default_rng(4)
    common = rng.integers(0, 1 << 63, size=200, dtype=np.uint64)
    own = lambda n: np.concatenate([common[n:], rng.integers(0, 1 << 63, size=n, dtype=np.uint64)])
    registers = np.stack([setsketch.sketch(own(n)) for n in [0, 5, 180] * 300])
    tracemalloc.start()
    likely = setsketch.likely_above(registers, np.full(900, 200), 0.6)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    near = np.array([True, True, False] * 300)
    assert (likely[near][:, near]).all() and not likely[near][:, ~near].any()
    assert peak < 900 * 900 * 16  # tables of all pairs would take several times as much
