"""A minimal perfect hash: n distinct 64-bit keys to the places 0 to n-1.

Keys are thrown into a table twice their number; whoever lands alone stays, the
others go on to the next, smaller table.  A key's place is the number of lone
keys before it.  This takes a few bits a key and no copy of the keys.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (keys ^ np.uint64(0xA24BAED4963EE407 * (level + 1) % (1 << 64))) * np.uint64(0x9FB21C651E98DF25)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)


def _table_size(keys: int) -> int:
    return -(-2 * keys // 8) * 8


def build(keys: np.ndarray) -> bytes:
    """The tables for distinct ``keys`` (uint64), one bit a slot."""
    packed, level = [], 0
    while len(keys):
        slots = _slots(keys, level, _table_size(len(keys)))
        landed = np.bincount(slots, minlength=_table_size(len(keys)))
        packed.append(np.packbits(landed == 1).tobytes())
        keys = keys[landed[slots] > 1]
        level += 1
    return b"".join(packed)


def places(tables: bytes, n: int, keys: np.ndarray) -> np.ndarray:
    """Each key's place among the ``n`` that ``tables`` was built from.

    A key that was not among them gets -1 or the place of another key.
    """
    found = np.full(len(keys), -1, np.int64)
    waiting, level, start, settled = np.arange(len(keys)), 0, 0, 0
    while settled < n:
        size = _table_size(n - settled)
        alone = np.unpackbits(np.frombuffer(tables, np.uint8, size // 8, start)).astype(bool)
        rank = settled - 1 + np.cumsum(alone)
        slots = _slots(keys[waiting], level, size)
        here = alone[slots]
        found[waiting[here]] = rank[slots[here]]
        waiting = waiting[~here]
        settled, start, level = int(rank[-1]) + 1, start + size // 8, level + 1
    return found
