"""Hashes of many spans of one byte string at once, in numpy.

The hash of a span is a polynomial in its bytes modulo 2**64, taken from prefix sums,
so that equal spans have equal hashes wherever they stand. Different spans may collide;
callers compare the bytes where that matters.
"""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
MIX = np.uint64(0xBF58476D1CE4E5B9)

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _table(which: str, base: np.uint64, size: int) -> np.ndarray:
    if len(_powers[which]) < size:
        steps = np.full(1 << (size - 1).bit_length(), base, np.uint64)
        steps[0] = 1
        _powers[which] = np.cumprod(steps)
    return _powers[which]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums of ``data`` (uint8) to pass to :func:`span_hashes`."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _table("up", BASE, len(data) + 1)[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One unsigned 64-bit hash for each span ``[start, end)``."""
    h = (sums[ends] - sums[starts]) * _table("down", INVERSE, len(sums))[starts]
    h ^= h >> np.uint64(32)
    h *= MIX
    return h ^ (h >> np.uint64(29))
