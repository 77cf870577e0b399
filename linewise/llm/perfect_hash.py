"""A minimal perfect hash of 64-bit keys, built and looked up in whole arrays.

Every key gets a number of its own below the number of keys.  The keys are
hashed into a row of slots; those alone in their slot are settled there, and
the others try again on the next, smaller level.  A key's number is the count
of settled slots before its own.  About four bits a key are kept, not the keys:
a key that was not in the set gets a wrong number or none, so callers that meet
such keys compare the key stored under the number.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SLOTS_PER_KEY = 1.6


def mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """The keys spread over 64 bits, in another way on each level."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class PerfectHash:
    """Levels of slots as bits, and the settled keys before each word of 64 slots."""

    sizes: list[int]
    bits: list[np.ndarray]
    before: list[np.ndarray]

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """A hash of ``keys``, which must be distinct."""
        sizes, bits, before, settled = [], [], [], 0
        while len(keys):
            size = (int(len(keys) * SLOTS_PER_KEY) // 64 + 1) * 64
            slot = (mixed(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(slot, minlength=size) == 1
            words = np.packbits(alone, bitorder="little").view(np.uint64)
            counts = np.bitwise_count(words).astype(np.int64)
            sizes.append(size)
            bits.append(words)
            before.append((settled + np.cumsum(counts) - counts).astype(np.int64))
            settled += int(counts.sum())
            keys = keys[~alone[slot]]
        return cls(sizes, bits, before)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of every key, -1 where no level settles it."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            slot = mixed(keys[left], level) % np.uint64(size)
            word, bit = (slot >> np.uint64(6)).astype(np.int64), slot & np.uint64(63)
            bits = self.bits[level][word]
            here = (bits >> bit) & np.uint64(1) == 1
            lower = bits[here] & ((np.uint64(1) << bit[here]) - np.uint64(1))
            found[left[here]] = self.before[level][word[here]] + np.bitwise_count(lower)
            left = left[~here]
            if not len(left):
                break
        return found
