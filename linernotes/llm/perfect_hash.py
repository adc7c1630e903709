"""Minimal perfect hashing of 128-bit keys using about five bits per key (Limasset et al., 2017).

Keys are hashed into a bit array. Collision-free keys set their bit, and colliding keys are rehashed
into a smaller array at the next level. A key's slot is its rank: the number of preceding set bits.
"""

from typing import NamedTuple

import numpy as np

from linernotes.llm.texts import mix

_BITS_PER_KEY = 2
_WORD_BITS = 64


def _bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    hashes = mix(keys[:, 0] ^ mix(keys[:, 1] + np.uint64(level)))
    return (hashes % np.uint64(n_words * _WORD_BITS)).astype(np.int64)


class PerfectHash(NamedTuple):
    """The concatenated bit arrays of all levels, the starting rank of each word, and level sizes."""

    bits: np.ndarray
    ranks: np.ndarray
    level_words: np.ndarray

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's unique slot in ``[0, n_keys)``. Unknown keys get an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        pending, level_offset = np.arange(len(keys)), 0
        for level, n_words in enumerate(self.level_words.tolist()):
            word, bit = np.divmod(
                _bit_positions(keys[pending], level, n_words), _WORD_BITS
            )
            word += level_offset
            prefix_bits = self.bits[word] << (_WORD_BITS - 1 - bit).astype(np.uint64)
            found = prefix_bits.view(np.int64) < 0
            slots[pending[found]] = (
                self.ranks[word[found]] + np.bitwise_count(prefix_bits[found]) - 1
            )
            pending = pending[~found]
            level_offset = level_offset + n_words
        return slots


def build_perfect_hash(keys: np.ndarray) -> PerfectHash:
    """Build a minimal perfect hash from distinct keys, given as an ``(n, 2)`` uint64 array."""
    levels = []
    while len(keys):
        n_words = len(keys) * _BITS_PER_KEY // _WORD_BITS + 1
        positions = _bit_positions(keys, len(levels), n_words)
        has_single_key = np.bincount(positions, minlength=n_words * _WORD_BITS) == 1
        if not has_single_key.any() and len(np.unique(keys, axis=0)) < len(keys):
            raise ValueError("the keys of a perfect hash must be distinct")
        levels.append(np.packbits(has_single_key, bitorder="little").view("<u8"))
        keys = keys[~has_single_key[positions]]
    bits = np.concatenate([np.empty(0, np.uint64), *levels])
    popcounts = np.bitwise_count(bits)
    ranks = np.cumsum(popcounts, dtype=np.uint32) - popcounts
    return PerfectHash(
        bits, ranks, np.array([len(level) for level in levels], np.int64)
    )
