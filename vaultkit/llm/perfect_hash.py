"""Minimal perfect hashing of distinct 64-bit keys with whole-array operations.

Keys are thrown into a bit array a little larger than their number. Those that
land alone keep their bit; the others try again in the next, smaller array. The
place of a key is the number of set bits before its own, so n keys get the
places 0 to n - 1 at the cost of a few bits each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from vaultkit.llm.words import mix

#: Bits per key of each array; more bits mean fewer arrays to look at.
ROOM = 2.0
_HALF = np.uint64(32)


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    spread = mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
    return ((spread >> _HALF) * np.uint64(size) >> _HALF).astype(np.int64)


@dataclass
class PerfectHash:
    """Bit arrays of all levels one after another, set bits before each word, and each level's size in bits."""

    words: np.ndarray
    before: np.ndarray
    sizes: np.ndarray

    @staticmethod
    def build(keys: np.ndarray) -> PerfectHash:
        """The hash of ``keys`` (uint64, all different; fewer than 2^31 of them)."""
        words, sizes = [np.zeros(0, np.uint64)], []
        while len(keys):
            size = 64 * int(len(keys) * ROOM // 64 + 1)
            slots = _slots(keys, len(sizes), size)
            alone = np.bincount(slots, minlength=size) == 1
            words.append(np.packbits(alone, bitorder="little").view(np.uint64))
            sizes.append(size)
            keys = keys[~alone[slots]]
        bits = np.concatenate(words)
        before = np.cumsum(np.bitwise_count(bits), dtype=np.int64) - np.bitwise_count(bits)
        return PerfectHash(bits, before, np.array(sizes, np.int64))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The place of every key. One that was not built in gets any place, or -1."""
        places = np.full(len(keys), -1, np.int64)
        open_, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            if not len(open_):
                break
            slots = _slots(keys[open_], level, int(size)) + start
            word, bit = self.words[slots >> 6], (slots & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = word[hit] & ((np.uint64(1) << bit[hit]) - np.uint64(1))
            places[open_[hit]] = self.before[slots[hit] >> 6] + np.bitwise_count(below)
            open_, start = open_[~hit], start + int(size)
        return places
