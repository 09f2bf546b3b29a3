"""Hashes of any parts of a text, many at once, from one pass over its bytes."""

from __future__ import annotations

import numpy as np

MIX = np.uint64(0x9E3779B97F4A7C15)
BASE = np.uint64(0xD1342543DE82EF95)
UNBASE = np.uint64(pow(0xD1342543DE82EF95, -1, 1 << 64))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


LETTERS = mixed(np.arange(1, 257, dtype=np.uint64) * MIX)


def powers(base: np.uint64, size: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, base, dtype=np.uint64)]), dtype=np.uint64)


class PartHasher:
    """Polynomial hashes modulo 2^64: a part's hash is a difference of two running sums."""

    def __init__(self):
        self.up = self.down = powers(BASE, 0)
        self.sums = np.zeros(1, dtype=np.uint64)

    def load(self, letters: np.ndarray) -> None:
        """Take the bytes of the text whose parts come next."""
        size = len(letters)
        if size >= len(self.up):
            self.up, self.down = powers(BASE, 2 * size), powers(UNBASE, 2 * size)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(LETTERS[letters] * self.up[:size], dtype=np.uint64)])

    def parts(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])
