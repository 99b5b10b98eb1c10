"""Static membership filters: three-way binary fuse filters (Graf and Lemire, 2022).

A filter is built once from a fixed set of 64-bit keys and takes about nine
bits per key.  Each key owns three cells in neighbouring segments of a byte
table; the cells of a member XOR to a byte of the key's hash.  Every member is
found; another key passes with a chance of 1 in 256.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

ATTEMPTS = 100


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    x = keys.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    for multiplier in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x = (x ^ x >> np.uint64(33)) * np.uint64(multiplier)
    return x ^ x >> np.uint64(33)


@dataclass
class FuseFilter:
    """``cells`` in segments of ``segment`` bytes (a power of two), addressed under ``seed``."""

    seed: int
    segment: int
    cells: np.ndarray

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        """The three cells of each key, one row per cell."""
        starts = np.uint64(len(self.cells) - 2 * self.segment)
        first = (hashes >> np.uint64(32)) * starts >> np.uint64(32)
        mask = np.uint64(self.segment - 1)
        places = [first, (first + mask + np.uint64(1)) ^ (hashes >> np.uint64(16) & mask),
                  (first + np.uint64(2) * (mask + np.uint64(1))) ^ (hashes & mask)]
        return np.stack(places).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may be a member; never false for a member."""
        if not len(self.cells):
            return np.zeros(len(keys), dtype=bool)
        hashes = _mixed(keys, self.seed)
        a, b, c = self.cells[self._places(hashes)]
        return a ^ b ^ c == _marks(hashes)


def _marks(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> np.uint64(24)).astype(np.uint8)


def build(keys: np.ndarray) -> FuseFilter:
    """The filter of a set of 64-bit keys; repeats count once, no keys give a filter that holds nothing."""
    keys = np.unique(keys.astype(np.uint64))
    n = len(keys)
    if not n:
        return FuseFilter(0, 0, np.zeros(0, dtype=np.uint8))
    # Segment length and spare room as the authors recommend for three cells a key.
    segment = 1 << min(18, max(2, int(math.log(n) / math.log(3.33) + 2.25)))
    room = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 2)))
    size = max(3, -(-int(n * room) // segment)) * segment
    for seed in range(1, ATTEMPTS):
        found = FuseFilter(seed, segment, np.zeros(size, dtype=np.uint8))
        if _fill(found, _mixed(keys, seed)):
            return found
    raise RuntimeError(f"no filter for {n} keys")


def _fill(out: FuseFilter, hashes: np.ndarray) -> bool:
    """Set the cells so that those of every key XOR to its mark.

    Cells that a single key uses are taken away with their keys, in waves,
    until none is left; filled in the opposite order, each key still has a
    cell of its own to put right.  False if some keys never get one.
    """
    places = out._places(hashes)
    users = np.bincount(places.ravel(), minlength=len(out.cells))
    # The XOR of the keys of a cell names the key once only one is left.
    names = np.zeros(len(out.cells), dtype=np.int64)
    for row in places:
        np.bitwise_xor.at(names, row, np.arange(len(hashes)))
    waves, left = [], len(hashes)
    single = np.flatnonzero(users == 1)
    while len(single):
        wave, first = np.unique(names[single], return_index=True)
        waves.append((wave, single[first]))
        left -= len(wave)
        for row in places[:, wave]:
            np.subtract.at(users, row, 1)
            np.bitwise_xor.at(names, row, wave)
        touched = np.unique(places[:, wave])
        single = touched[users[touched] == 1]
    if left:
        return False
    marks = _marks(hashes)
    for wave, own in reversed(waves):
        a, b, c = out.cells[places[:, wave]]
        out.cells[own] = marks[wave] ^ a ^ b ^ c
    return True
