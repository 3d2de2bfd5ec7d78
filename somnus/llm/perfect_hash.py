"""A minimal perfect hash: n distinct keys get the numbers 0 to n - 1."""

from __future__ import annotations

import numpy as np

from somnus.llm.words import mix


class PerfectHash:
    """Built for a set of distinct 64-bit keys, at about four bits a key.

    Every level is a bit field of twice as many places as keys are left. Keys
    alone at their place stay there, the others go on to the next level. A key's
    number is how many places before its own are taken. Keys outside the set get
    some number too, so whoever looks one up compares it with the key stored
    under that number.
    """

    def __init__(self, keys: np.ndarray):
        left, taken, self._levels = keys.astype(np.uint64), 0, []
        while len(left):
            places = -(-2 * len(left) // 64) * 64
            place = self._place(left, places)
            alone = np.bincount(place, minlength=places) == 1
            words = np.packbits(alone, bitorder="little").view(np.uint64)
            ones = np.bitwise_count(words).astype(np.int64)
            self._levels.append((words, taken + np.cumsum(ones) - ones))
            taken += int(ones.sum())
            left = left[~alone[place]]

    def _place(self, keys: np.ndarray, places: int, level: int | None = None) -> np.ndarray:
        seed = np.uint64((len(self._levels) if level is None else level) * 0x9E3779B97F4A7C15 % (1 << 64))
        return (mix(mix(keys + np.uint64(1)) + seed) % np.uint64(places)).astype(np.int64)

    def number(self, keys: np.ndarray) -> np.ndarray:
        """The number of every key."""
        keys, out, left = keys.astype(np.uint64), np.zeros(len(keys), np.int64), np.arange(len(keys))
        for level, (words, before) in enumerate(self._levels):
            place = self._place(keys[left], 64 * len(words), level)
            word, bit = words[place >> 6], (place & 63).astype(np.uint64)
            here = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[here]] = (before[place >> 6] + below)[here]
            left = left[~here]
        return out
