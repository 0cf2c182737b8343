"""Minimal perfect hashing of whole numbers: n different keys get the places 0 to n - 1.

Keys are thrown onto twice as many slots.  Those alone in a slot are done, the
others go on to a smaller level.  A key's place is the number of taken slots
before its own, so about four bits a key are kept.
"""

from __future__ import annotations

import numpy as np


def _slots(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    mixed = (keys.astype(np.uint64) + np.uint64(level * 2 + 1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(64 * n_words)).astype(np.int64)


class PerfectHash:
    """Places of the keys it was built from; other keys get -1 or some key's place."""

    def __init__(self, levels: list[bytes]):
        self.levels, self.size = [], 0
        for packed in levels:
            words = np.frombuffer(packed, np.uint64)
            before = np.cumsum(np.bitwise_count(words), dtype=np.int64)
            self.levels.append((words, self.size + np.concatenate([[0], before[:-1]])))
            self.size += int(before[-1])

    @staticmethod
    def build(keys: np.ndarray) -> list[bytes]:
        """Levels of slots, one bit each, for different ``keys``."""
        levels = []
        while len(keys):
            n_words = -(-2 * len(keys) // 64)
            slots = _slots(keys, len(levels), n_words)
            alone = np.bincount(slots, minlength=64 * n_words) == 1
            levels.append(np.packbits(alone, bitorder="little").tobytes())
            keys = keys[~alone[slots]]
        return levels

    def places(self, keys: np.ndarray) -> np.ndarray:
        out, rest = np.full(len(keys), -1), np.arange(len(keys))
        for level, (words, before) in enumerate(self.levels):
            slots = _slots(keys[rest], level, len(words))
            word, bit = words[slots >> 6], (slots & 63).astype(np.uint64)
            taken = (word >> bit & np.uint64(1)).astype(bool)
            rank = before[slots >> 6] + np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[rest[taken]] = rank[taken]
            rest = rest[~taken]
        return out
