"""A minimal perfect hash function that maps n known keys to slots 0 to n - 1 without storing the keys.

Keys are hashed into a bit array. Collision-free keys set their bit, and colliding keys are rehashed into a smaller array
(Limasset et al., 2017). A key's slot is its rank: the number of set bits before its own. Uses about five bits per key.
"""

from typing import NamedTuple

import numpy as np

from tradelens.llm.hashing import mix64

_BITS_PER_KEY = 2


def _bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    return (
        mix64(mix64(keys[:, 0] + np.uint64(level)) ^ keys[:, 1])
        % np.uint64(64 * n_words)
    ).astype(np.int64)


class PerfectHash(NamedTuple):
    """Stores each level's size in 64-bit words, the concatenated bit arrays, and the count of set bits before each word."""

    level_words: np.ndarray
    bits: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash from distinct 128-bit keys, each given as a row of two unsigned 64-bit integers."""
        levels = []
        while len(keys):
            if len(levels) == 256:
                raise ValueError("the keys of a perfect hash must be distinct")
            n_words = -(-_BITS_PER_KEY * len(keys) // 64)
            positions = _bit_positions(keys, len(levels), n_words)
            is_unique = np.bincount(positions, minlength=64 * n_words) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        bits = np.concatenate([np.empty(0, np.uint64), *levels])
        popcounts = np.bitwise_count(bits)
        return cls(
            np.array(list(map(len, levels)), np.int64),
            bits,
            np.cumsum(popcounts, dtype=np.uint32) - popcounts,
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot for each key. An unknown key maps to -1 or to the slot of an arbitrary known key."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, n_words in enumerate(self.level_words.tolist()):
            word, bit = np.divmod(
                _bit_positions(keys[pending], level, n_words) + 64 * word_offset, 64
            )
            mask = np.uint64(1) << bit.astype(np.uint64)
            found = self.bits[word] & mask != 0
            slots[pending[found]] = (
                self.ranks[word] + np.bitwise_count(self.bits[word] & (mask - 1))
            )[found]
            pending = pending[~found]
            word_offset = word_offset + n_words
        return slots
