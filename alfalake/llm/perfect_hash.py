"""Minimal perfect hashing of 64-bit keys.

Every level hashes the keys that are left to about twice as many bits and
keeps those that meet no other key; the rest go to the next level.  A key's
slot is the number of set bits before its own, so n keys get the slots
0..n-1, and about four bits a key are stored.  The keys themselves aren't:
callers keep a fingerprint in each slot to tell foreign keys.
"""

from __future__ import annotations

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * int(_ODD) % 2**64)
    for _ in range(3):
        x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys, 1_000_003) >> np.uint64(32)).astype("<u4")


class PerfectHash:
    def __init__(self, sizes: list[int], bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.before = np.cumsum(bits) - bits

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys`` must be distinct."""
        sizes, levels, left = [], [], keys
        while len(left):
            size = 2 * len(left) + 1
            at = (mixed(left, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            left = left[~alone[at]]
        return cls(sizes, np.concatenate(levels) if levels else np.zeros(0, bool))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for some keys that weren't in the build."""
        found, start = np.full(len(keys), -1, np.int64), 0
        for level, size in enumerate(self.sizes):
            todo = np.flatnonzero(found < 0)
            if not len(todo):
                break
            at = start + (mixed(keys[todo], level) % np.uint64(size)).astype(np.int64)
            hit = self.bits[at]
            found[todo[hit]] = self.before[at[hit]]
            start += size
        return found
