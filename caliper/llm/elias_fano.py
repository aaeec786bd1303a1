"""Sorted whole numbers in little more than their information content, searched without unpacking."""

from __future__ import annotations

import numpy as np


def _nth_one(words: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Place of the n-th set bit (from 0) in each 64-bit word, by halving."""
    place = np.zeros(len(words), np.int64)
    for width in (32, 16, 8, 4, 2, 1):
        low = words & np.uint64((1 << width) - 1)
        ones = np.bitwise_count(low).astype(np.int64)
        upper = n >= ones
        n = n - np.where(upper, ones, 0)
        words = np.where(upper, words >> np.uint64(width), low)
        place += np.where(upper, width, 0)
    return place


class EliasFano:
    """A non-decreasing sequence below 2^63: low bytes as they are, the rest in unary.

    In the bit vector of the rest, the i-th one stands at (high part of value i) + i, so that the
    zeros separate the high parts. ``keep`` takes each array and returns where it is to be read from.
    """

    def __init__(self, values: np.ndarray, keep=lambda array: array):
        values = np.ascontiguousarray(values, dtype="<u8")
        self.size = n = len(values)
        spread = (int(values[-1]) if n else 0) // max(n, 1)
        self.low_bytes = min(7, -(-spread.bit_length() // 8))
        self.shift = np.uint64(8 * self.low_bytes)
        self.low = keep(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :self.low_bytes]))
        high = (values >> self.shift).astype(np.int64)
        self.highest = int(high[-1]) if n else -1
        bits = np.zeros(-(-(n + self.highest + 2) // 64) * 64, bool)
        bits[high + np.arange(n)] = True
        self.bits = keep(np.packbits(bits, bitorder="little").view("<u8"))
        ones = np.bitwise_count(self.bits).astype(np.int64)
        self.ones = keep(np.cumsum(ones) - ones)

    def _select_one(self, i: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.ones, i, "right") - 1
        return at * 64 + _nth_one(self.bits[at], i - self.ones[at])

    def _select_zero(self, i: np.ndarray) -> np.ndarray:
        zeros = np.arange(len(self.ones)) * 64 - self.ones
        at = np.searchsorted(zeros, i, "right") - 1
        return at * 64 + _nth_one(~self.bits[at], i - zeros[at])

    def _low(self, i: np.ndarray) -> np.ndarray:
        wide = np.zeros((len(i), 8), np.uint8)
        wide[:, :self.low_bytes] = self.low[i]
        return wide.view("<u8").ravel()

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        """The values at the places ``i``."""
        return ((self._select_one(i) - i).astype("<u8") << self.shift) | self._low(i)

    def successor(self, x: np.ndarray) -> np.ndarray:
        """For each x the place of the first value that is not smaller; the length if there is none."""
        x = np.asarray(x, dtype="<u8")
        high = (x >> self.shift).astype(np.int64)
        inside = high <= self.highest
        h = high[inside]
        first = np.where(h > 0, self._select_zero(np.maximum(h - 1, 0)) - (h - 1), 0)
        last = self._select_zero(h) - h
        wanted = x[inside] & np.uint64((1 << int(self.shift)) - 1)
        open_ = np.flatnonzero(first < last)
        while len(open_):
            middle = (first[open_] + last[open_]) // 2
            below = self._low(middle) < wanted[open_]
            first[open_[below]] = middle[below] + 1
            last[open_[~below]] = middle[~below]
            open_ = open_[first[open_] < last[open_]]
        out = np.full(len(x), self.size)
        out[inside] = first
        return out
