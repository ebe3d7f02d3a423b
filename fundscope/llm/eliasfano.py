"""Sorted numbers in Elias-Fano code: low bits packed, high bits as a unary bit vector."""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


def encode(values: np.ndarray) -> dict[str, np.ndarray]:
    """Arrays that hold the ascending 64-bit ``values`` in about 2 + log2(range / count) bits each."""
    n = len(values)
    top = int(values[-1]) if n else 0
    width = max(0, (top // max(1, n)).bit_length() - 1)
    size = (n * width >> 6) + 2
    low = np.zeros(size, np.uint64)
    if width and n:
        at = np.arange(n, dtype=np.uint64) * np.uint64(width)
        word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        bits = values & np.uint64((1 << width) - 1)
        first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        low[word[first]] |= np.bitwise_or.reduceat(bits << shift, first)
        over = np.where(shift > 0, bits >> ((np.uint64(64) - shift) & np.uint64(63)), 0)
        low[word[first] + 1] |= np.bitwise_or.reduceat(over, first)
    flags = np.zeros((n + (top >> width) + 2 + 63) // 64 * 64, np.uint8)
    flags[(values >> np.uint64(width)).astype(np.int64) + np.arange(n)] = 1
    high = np.packbits(flags, bitorder="little").view("<u8").astype(np.uint64)
    ones = np.cumsum(np.r_[0, np.bitwise_count(high[:-1]).astype(np.int64)])
    return {"low": low, "high": high, "ones": ones, "gaps": np.arange(0, 64 * len(ones), 64) - ones, "shape": np.array([n, width, top >> width])}


def _bit(code: dict[str, np.ndarray], kind: str, number: np.ndarray) -> np.ndarray:
    """Position of the one or zero bit (``ones`` or ``gaps``) with each ``number``, from 0, among the high bits."""
    word = np.searchsorted(code[kind], number, "right") - 1
    bits = code["high"][word] if kind == "ones" else ~code["high"][word]
    left, at = number - code[kind][word], word << 6
    for width in (32, 16, 8, 4, 2, 1):
        count = np.bitwise_count(bits & np.uint64((1 << width) - 1))
        beyond = left >= count
        left = left - count * beyond
        step = width * beyond
        bits, at = bits >> step.astype(np.uint64), at + step
    return at


def _low(code: dict[str, np.ndarray], index: np.ndarray, width: int) -> np.ndarray:
    at = index * width
    word, shift = at >> 6, (at & 63).astype(np.uint64)
    bits = code["low"][word] >> shift
    bits |= (code["low"][word + 1] << _ONE) << (np.uint64(63) - shift)
    return bits & np.uint64((1 << width) - 1)


def get(code: dict[str, np.ndarray], index: np.ndarray) -> np.ndarray:
    """The numbers at the given places."""
    width = int(code["shape"][1])
    high = (_bit(code, "ones", index) - index).astype(np.uint64)
    return (high << np.uint64(width)) | _low(code, index, width)


def find(code: dict[str, np.ndarray], keys: np.ndarray, start: np.ndarray | None = None, stop: np.ndarray | None = None) -> np.ndarray:
    """Index of every key, or -1: its successor is searched among the numbers that share its high bits.

    With ``start`` and ``stop``, each key is searched between these places only. Numbers must differ there.
    """
    n, width, top = code["shape"].tolist()
    out = np.full(len(keys), -1)
    high = keys >> np.uint64(width)
    asked = np.flatnonzero(high <= top)
    if not n or not len(asked):
        return out
    high, low = high[asked].astype(np.int64), keys[asked] & np.uint64((1 << width) - 1)
    first = np.where(high > 0, _bit(code, "gaps", np.maximum(high - 1, 0)) + 1 - high, 0)
    end = _bit(code, "gaps", high) - high
    if start is not None:
        first, end = np.maximum(first, start[asked]), np.minimum(end, stop[asked])
    stop = end
    while len(open_ := np.flatnonzero(first < end)):
        middle = (first[open_] + end[open_]) >> 1
        less = _low(code, middle, width) < low[open_]
        first[open_[less]] = middle[less] + 1
        end = end.copy() if end is stop else end
        end[open_[~less]] = middle[~less]
    hit = np.flatnonzero(first < stop)
    hit = hit[_low(code, first[hit], width) == low[hit]]
    out[asked[hit]] = first[hit]
    return out
