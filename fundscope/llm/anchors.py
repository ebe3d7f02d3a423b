"""Runs of equal-length windows that share a minimiser.

A window's minimiser is its sub-run of ``gram`` units with the least hash. Equal windows have equal
minimisers, and neighbouring windows mostly share theirs, so a text falls into few runs and windows
need comparing only between runs of one minimiser. Units are words or bytes, given as 64-bit values.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_PLACE_BITS = np.uint64(28)  # positions within a block of text; the other bits order the hashes
_PLACES = np.uint64((1 << 28) - 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = (np.full(size, base, np.uint64) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class SpanHash:
    """Hashes of any spans of a sequence of 64-bit values, from one running sum."""

    def __init__(self, values: np.ndarray):
        up, self.down = _powers(1 << max(20, len(values).bit_length()))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=self.sums[1:])

    def __call__(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[first]) * self.down[first])

    def grams(self, size: int) -> np.ndarray:
        """The hash of every run of ``size`` values."""
        count = max(0, len(self.sums) - size)
        return mix((self.sums[size:] - self.sums[:count]) * self.down[:count])


class Runs(NamedTuple):
    owner: np.ndarray  # index of the text
    gram: np.ndarray  # hash of the shared minimiser
    content: np.ndarray  # hash of all units that the run's windows cover
    start: np.ndarray  # first window, counted within the text
    windows: np.ndarray


def window_runs(values: np.ndarray, bounds: np.ndarray, window: int, gram: int) -> Runs:
    """The runs of all texts; text i has the values from ``bounds[i]`` to ``bounds[i + 1]``."""
    hashes = SpanHash(values)
    if len(values) < window:
        return Runs(*[np.empty(0, np.int64)] * 5)
    grams = hashes.grams(gram)
    least = (grams & ~_PLACES) | np.arange(len(grams), dtype=np.uint64)
    width, reach = window - gram + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if width > reach:
        least = np.minimum(least[: reach - width], least[width - reach :])
    place = least & _PLACES
    new = np.r_[True, place[1:] != place[:-1]]
    new[bounds[:-1][bounds[:-1] < len(new)]] = True
    start = np.flatnonzero(new)
    owner = np.searchsorted(bounds, start, "right") - 1
    limit = bounds[owner + 1] - window + 1  # windows from here on would leave the text
    end = np.minimum(np.r_[start[1:], len(new)], limit)
    inside = start < limit
    owner, start, end = owner[inside], start[inside], end[inside]
    return Runs(owner, grams[place[start].astype(np.int64)], hashes(start, end - 1 + window), start - bounds[owner], end - start)
