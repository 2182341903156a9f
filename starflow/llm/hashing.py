"""Numpy helpers on arrays of 64-bit word hashes."""

from __future__ import annotations

import numpy as np


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly (the finaliser of SplitMix64)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words. A shorter text is one shingle; an empty one has none."""
    words = np.asarray(words).astype(np.int64).view(np.uint64)
    size = min(size, len(words))
    if not size:
        return words
    h = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        h = h * np.uint64(0x9E3779B97F4A7C15) + words[i : i + len(h)]
    return mix(h)
