"""Hashes of word windows, computed for whole texts at a time with numpy."""

from __future__ import annotations

import sys

import numpy as np
import xxhash
from pyspark import cloudpickle

# Task helpers travel to executors by value, so workers need not install this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BASE = 0x9E3779B97F4A7C15  # odd, so that no power of it vanishes modulo 2**64


class WordHashes(dict):
    """Word (bytes) to its 64-bit hash, remembered for up to ``limit`` words."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word, 7)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def join_windows(left: np.ndarray, right: np.ndarray, left_words: int, right_words: int) -> np.ndarray:
    """Hashes of the windows made of a left window and the right window after it.

    ``left[p]`` and ``right[p]`` are the hashes of the windows that start at
    word ``p``.  Joining two windows of one length doubles it.
    """
    n = max(0, min(len(left), len(right) - left_words))
    shift = np.uint64(pow(_BASE, right_words, 1 << 64))
    return left[:n] * shift + right[left_words:left_words + n]


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every window of ``length`` words, from powers of two upwards."""
    power, size, out, have = words, 1, None, 0
    while True:
        if length & size:
            out = power if out is None else join_windows(out, power, have, size)
            have += size
        if have == length:
            return out
        power = join_windows(power, power, size, size)
        size *= 2


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values = pick(values[:len(values) - size], values[size:])
        size *= 2
    rest = width - size
    return pick(values[:len(values) - rest], values[rest:]) if rest else values


def scrambled(values: np.ndarray) -> np.ndarray:
    """The same hashes with all bits mixed, so that their order is random."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return values ^ (values >> np.uint64(29))


def local_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Positions holding the smallest value of some ``width`` neighbours in a row.

    Every run of ``width`` values has at least one such position, and equal
    runs have it at the same place, wherever they stand.
    """
    if len(values) < width:
        return np.empty(0, np.int64)
    lowest = _sliding(values, width, np.minimum)
    edge = np.zeros(width - 1, values.dtype)
    return np.flatnonzero(_sliding(np.concatenate([edge, lowest, edge]), width, np.maximum) == values)
