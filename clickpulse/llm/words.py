"""Words of whole texts as NumPy arrays.

Words are runs of bytes other than ASCII white space.  All words of an Arrow
column are found and hashed at once, without a Python object for each; a word's
hash depends on its bytes alone.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_A, _B, _C = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)
_BASE = 0x5851F42D4C957F2D
_PIECE = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers; one to one."""
    x = (x ^ (x >> np.uint64(31))) * _B
    return x ^ (x >> np.uint64(29))


def joined(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Hash of two hashes in order."""
    return mix(x * _A + y * _C + _B)


@functools.cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values of bytes, the same with A-Z as a-z, and which bytes are part of words."""
    plain = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _A)
    folded = plain.copy()
    folded[65:91] = plain[97:123]
    inside = np.ones(256, bool)
    inside[[9, 10, 11, 12, 13, 32]] = False
    return plain, folded, inside


@functools.lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(count, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


@dataclass
class Words:
    """Words of several texts in order; text ``t`` has the words ``first[t]`` to ``first[t + 1]``."""

    data: np.ndarray  # all texts' bytes
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word of every run of ``length`` words in one text, and the run's hash."""
        if len(self.hash) < length:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        found, size = self.hash, 1
        while 2 * size <= length:
            found, size = joined(found[:-size], found[size:]), 2 * size
        if size < length:
            rest = length - size
            found = joined(found[:-rest], found[rest:])
        last = np.repeat(self.first[1:], self.counts)[: len(found)]
        at = np.flatnonzero(np.arange(len(found)) + length <= last)
        return at, found[at]


def words(column: pa.Array, fold: bool = False) -> Words:
    """Words of a string or binary column; ``fold`` takes A-Z as a-z.  Nulls have none."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    bounds = offsets - offsets[0]
    plain, folded, inside = _tables()
    part = np.zeros(len(data) + 1, bool)
    part[:-1] = inside[data]
    starts = part.copy()
    starts[1:] &= ~part[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    starts[edges] = part[edges]
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = part[:-1] & ~part[1:]
    edges = bounds[1:][bounds[1:] > 0]
    ends[edges] |= part[edges - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    hashes = np.empty(len(start), np.uint64)
    codes = folded if fold else plain
    low = 0
    while low < len(start):
        # As many words as make a piece of bytes, one at least.
        high = max(low + 1, int(np.searchsorted(end, start[low] + _PIECE)))
        base, size = start[low], int(end[high - 1] - start[low])
        powers, inverse = _powers(max(_PIECE, 1 << (size - 1).bit_length()))
        values = np.zeros(size + 1, np.uint64)
        np.multiply(codes[data[base : base + size]], powers[:size], out=values[:-1])
        cuts = np.stack([start[low:high], end[low:high]], axis=1).ravel() - base
        hashes[low:high] = np.add.reduceat(values, cuts)[::2] * inverse[start[low:high] - base]
        low = high
    return Words(data, start, end, np.searchsorted(start, bounds), mix(hashes ^ _A))
