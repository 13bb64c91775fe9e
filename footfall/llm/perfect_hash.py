"""A minimal perfect hash function based on BBHash (Limasset et al., 2017).

Each level hashes its keys into a bit array with two bits per key. Keys without a collision set
their bit, and colliding keys move to the next, smaller level. A key's slot is the number of set
bits before its own, so ``n`` keys map exactly to slots 0 to ``n - 1``, at about 3.3 bits per key.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BITS_PER_KEY = 2
MAX_LEVELS = 100


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash, stored as level sizes and their concatenated, packed bit arrays."""

    levels: list[int]
    bits: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function from distinct keys, each a row of 64-bit words."""
        level_sizes, bits = [], [np.zeros(0, bool)]
        while len(keys):
            if len(level_sizes) == MAX_LEVELS:
                raise ValueError("the keys are not distinct")
            size = BITS_PER_KEY * len(keys)
            positions = _hash_positions(keys, len(level_sizes), size)
            is_unique = np.bincount(positions, minlength=size) == 1
            level_sizes.append(size)
            bits.append(is_unique)
            keys = keys[~is_unique[positions]]
        return cls(level_sizes, np.packbits(np.concatenate(bits)).tobytes())

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Unknown keys get an arbitrary slot or -1."""
        bits = np.unpackbits(np.frombuffer(self.bits, np.uint8)).astype(bool)
        bit_ranks = bits.cumsum() - 1
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        offset = 0
        for level, size in enumerate(self.levels):
            positions = offset + _hash_positions(keys[pending], level, size)
            found = bits[positions]
            slots[pending[found]] = bit_ranks[positions[found]]
            pending, offset = pending[~found], offset + size
        return slots


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Hash all words of each key with the SplitMix64 finaliser, seeded by the level."""
    state = np.full(len(keys), level + 1, np.uint64) * 0x9E3779B97F4A7C15
    for word in keys.T:
        state ^= word
        state = (state ^ (state >> 30)) * 0xBF58476D1CE4E5B9
        state = (state ^ (state >> 27)) * 0x94D049BB133111EB
        state ^= state >> 31
    return (state % size).astype(np.int64)
