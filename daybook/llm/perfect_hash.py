"""A minimal perfect hash function over digests (Limasset, Rizk, Chikhi and Peterlongo, 2017).

Keys are hashed into a bit array. A key with no collision sets its bit, and colliding keys are rehashed into
the next, smaller array. A key's slot is the rank of its bit (the number of set bits before it), so n keys fill
exactly the slots 0 to n - 1, at about three bits per key.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from daybook.llm.arrays import splitmix64

_BITS_PER_KEY = 2
_MAX_LEVELS = 200


@dataclass(frozen=True)
class PerfectHash:
    """Stores the size of each level's bit array and the concatenated bits. Keys are rows of unsigned 64-bit words."""

    sizes: list[int]
    bits: bytes

    @staticmethod
    def build(keys: np.ndarray) -> PerfectHash:
        """Build the hash function for ``keys``, which must be distinct."""
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            size = _BITS_PER_KEY * len(keys)
            positions = _hash_to_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        bits = np.packbits(np.concatenate([np.zeros(0, bool), *levels]))
        return PerfectHash([len(level) for level in levels], bits.tobytes())

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up the slot of each key. A key outside the original key set gets -1 or another key's slot."""
        bits = np.unpackbits(np.frombuffer(self.bits, np.uint8)).view(bool)
        ranks = np.cumsum(bits) - 1
        slots = np.full(len(keys), -1)
        unresolved, level_offset = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            positions = level_offset + _hash_to_positions(keys[unresolved], level, size)
            found = bits[positions]
            slots[unresolved[found]] = ranks[positions[found]]
            unresolved = unresolved[~found]
            level_offset = level_offset + size
        return slots


def _hash_to_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    state = np.zeros(len(keys), np.uint64)
    for word in keys.T:
        state = splitmix64(state ^ word, level)
    return (state % np.uint64(size)).astype(np.int64)
