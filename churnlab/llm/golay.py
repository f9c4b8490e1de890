"""The perfect binary Golay code: 23-bit words, 4096 codewords, every word within three
bits of exactly one codeword."""

from __future__ import annotations

from itertools import combinations

import numpy as np

#: Generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011


def _remainder(words: np.ndarray) -> np.ndarray:
    """Syndromes: remainders of the division by the generator, 11 bits."""
    rest = words.astype(np.int64).copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return rest


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    leader = np.zeros(2048, np.int64)
    leader[_remainder(errors)] = errors
    # The codewords nearest to a word and to each of the 23 words one bit away.
    flips = np.concatenate([[0], 1 << np.arange(23)])
    away = flips[None, :] ^ leader[np.arange(2048)[:, None] ^ _remainder(flips)[None, :]]
    near = [list(dict.fromkeys(row)) for row in away.tolist()]
    count = np.array([len(x) for x in near])
    masks = np.array([x + [x[0]] * (count.max() - len(x)) for x in near])
    return leader, masks, count


LEADER, MASKS, COUNT = _tables()


def nearest(words: np.ndarray) -> np.ndarray:
    """Index (12 bits) of the codeword nearest to each word."""
    words = words.astype(np.int64)
    return (words ^ LEADER[_remainder(words)]) >> 11


def nearby(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the codewords nearest to each word or to a word one bit away: an array of
    at most six columns, and how many of them count. If two words differ in at most one bit,
    the nearest codeword of either is among the nearby ones of the other."""
    words = words.astype(np.int64)
    rest = _remainder(words)
    return (words[:, None] ^ MASKS[rest]) >> 11, COUNT[rest]
