"""Hashes of byte strings and their parts, computed for whole arrays at once."""

from __future__ import annotations

from functools import lru_cache
from hashlib import blake2b

import numpy as np

# An odd base has an inverse modulo 2**64; random values for bytes keep ordinary text apart.
BASE = 0x9E3779B97F4A7C15 | 5
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256).astype(np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit number over all bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# A power is the product of one from each of two short tables, the second in steps of this many.
ROW = 1 << 12


@lru_cache(maxsize=4)
def _powers(bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The powers of the base and of its inverse, up to 2**bits of them: the first :data:`ROW`, and every ``ROW``-th."""
    def row(base: int, size: int) -> np.ndarray:
        values = np.full(size, base, np.uint64)
        values[0] = 1
        return np.cumprod(values, dtype=np.uint64)

    return [(row(base, ROW), row(pow(base, ROW, 1 << 64), (1 << bits) // ROW)) for base in (BASE, pow(BASE, -1, 1 << 64))]


class PrefixHashes:
    """Polynomial hashes of any part of a byte array, from one running sum."""

    def __init__(self, data: np.ndarray):
        (low, high), self._down = _powers(max(16, len(data).bit_length()))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        for row, begin in enumerate(range(0, len(data), ROW)):
            part = BYTE_VALUES[data[begin:begin + ROW]]
            part *= low[:len(part)]
            np.multiply(part, high[row], out=self._sums[begin + 1:begin + 1 + len(part)])
        np.cumsum(self._sums, out=self._sums)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hashes of ``data[start:end]``, equal wherever the bytes are."""
        low, high = self._down
        found = self._sums[end]
        found -= self._sums[start]
        found *= low[start % ROW]
        found *= high[start // ROW]
        return found


# Longer words are hashed by a digest: patterned ones can share a polynomial hash whatever its base.
LONG_WORD = 256


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each word ``data[start:end]``."""
    hashes = PrefixHashes(data).of(starts, ends)
    for i in np.flatnonzero(ends - starts > LONG_WORD):
        hashes[i] = np.frombuffer(blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest(), np.uint64)[0]
    return mix(hashes)
