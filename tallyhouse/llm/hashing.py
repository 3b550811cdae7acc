"""Hashes of substrings of a byte string, all at once in numpy.

A polynomial hash modulo 2**64: running sums of ``value[byte] * factor**i``
give the hash of any substring from two sums and one multiplication.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FACTOR = 0x9E3779B97F4A7C15


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit of the hashes over all bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


class Substrings:
    """Tables for hashing substrings; they grow with the longest text seen."""

    def __init__(self, seed: int = 7):
        self.value = np.random.default_rng(seed).integers(0, 1 << 64, 256, dtype="u8")
        self.powers = self.inverses = np.ones(1, "u8")

    def reserve(self, length: int) -> None:
        if len(self.powers) < length:
            size = 1 << length.bit_length()
            grow = lambda f: np.concatenate([np.ones(1, "u8"), np.cumprod(np.full(size - 1, f, "u8"), dtype="u8")])
            self.powers, self.inverses = grow(FACTOR), grow(pow(FACTOR, -1, 1 << 64))

    def hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each ``data[start:end]``."""
        self.reserve(len(data) + 1)
        sums = np.zeros(len(data) + 1, "u8")
        np.cumsum(self.value[data] * self.powers[:len(data)], out=sums[1:], dtype="u8")
        return mixed((sums[ends] - sums[starts]) * self.inverses[starts])


WHITE = np.isin(np.arange(256), list(b"\t\n\x0b\x0c\r "))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words: runs of bytes other than ASCII white space."""
    edges = np.diff(np.concatenate([[True], WHITE[data], [True]]).astype("i1"))
    return np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
