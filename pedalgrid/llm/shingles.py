"""Word shingles of texts as sets of 64-bit hashes, and their minwise signatures."""

from __future__ import annotations

import numpy as np
import xxhash

#: Minwise tokens per signature.
TOKENS = 128
_TURN = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.random.default_rng(20).integers(1 << 62, 1 << 63, TOKENS, np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finish of MurmurHash3)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words, A-Z in lower case.

    A text of fewer words is one shingle; one without words has none.
    """
    words = np.array([xxhash.xxh3_64_intdigest(w) for w in text.lower().split()], np.uint64)
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        runs = runs * _TURN + words[k : k + len(runs)]
    return np.unique(mixed(runs))


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each of many random orders, 16 bits of the set's first element."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for first in range(0, len(shingles), 1024):
        np.minimum(least, (shingles[first : first + 1024, None] * _ODD).min(0), out=least)
    return (mixed(least) >> np.uint64(48)).astype("<u2")


def similar(a: bytes, b: bytes, percent: int) -> bool:
    """Whether two sets (as bytes) share at least ``percent`` percent of their union."""
    x, y = np.frombuffer(a, "<u8"), np.frombuffer(b, "<u8")
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    both = len(x) + len(y) - len(np.union1d(x, y))
    return 100 * both >= percent * (len(x) + len(y) - both)
