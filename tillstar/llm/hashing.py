"""Vectorised hashing of bytes, words and windows inside Python tasks.

Texts arrive as Arrow batches. ``text_blocks`` cuts a batch into runs of
whole documents of about ``BLOCK`` bytes, so the temporary arrays stay small
however long a batch is; one document longer than that is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK = 1 << 18
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: ``[\x20\x09-\x0D]``, the white space that separates words everywhere in this package.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


#: One random-looking value per byte, and the same with A-Z valued as a-z.
BYTE_VALUE = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))
FOLDED_VALUE = BYTE_VALUE.copy()
FOLDED_VALUE[65:91] = BYTE_VALUE[97:123]

_powers = {_BASE: np.ones(1, _U), _INVERSE: np.ones(1, _U)}


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept for the next call."""
    if len(_powers[base]) < n:
        size = 1 << max(n - 1, BLOCK).bit_length()
        steps = np.full(size, base, _U)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


class Prefix:
    """Hashes of any stretch of a sequence of 64-bit values, from one pass over it."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, _U)
        np.cumsum(values * _power(_BASE, len(values)), out=self.sums[1:])

    def span(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Hash of each ``[start, stop)``; equal stretches hash alike wherever they lie."""
        return mix((self.sums[stop] - self.sums[start]) * _power(_INVERSE, len(self.sums))[start])

    def windows(self, n: int) -> np.ndarray:
        """Hash of every window of ``n`` values, by its start."""
        if len(self.sums) <= n:
            return np.zeros(0, _U)
        rolled = self.sums[n:] - self.sums[:-n]
        return mix(rolled * _power(_INVERSE, len(rolled)))


class Block(NamedTuple):
    """Whole documents of a batch: their rows, bytes, and each one's bounds in the bytes."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_blocks(column: pa.Array, size: int = BLOCK) -> Iterator[Block]:
    """Cut a text column without nulls into blocks of about ``size`` bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset :][: len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + size, "right")) - 1)
        bounds = ends[row : stop + 1]
        yield Block(row, data[bounds[0] : bounds[-1]], bounds - bounds[0])
        row = stop


class Words(NamedTuple):
    """Words of a block: where each starts and stops, and each document's bounds among them."""

    start: np.ndarray
    stop: np.ndarray
    bounds: np.ndarray


def words(block: Block) -> Words:
    """Words ``[^\\x20\\x09-\\x0D]+`` of each document; none crosses two documents."""
    inside = np.zeros(len(block.data) + 2, bool)
    inside[1:-1] = ~SPACE[block.data]
    cut = np.zeros(len(block.data) + 1, bool)
    cut[block.bounds] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    stop = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return Words(start, stop, np.searchsorted(start, block.bounds))


def word_hashes(block: Block, found: Words, fold_case: bool = False) -> np.ndarray:
    """One 64-bit hash per word; with ``fold_case``, A-Z count as a-z."""
    value = FOLDED_VALUE if fold_case else BYTE_VALUE
    return Prefix(value[block.data]).span(found.start, found.stop)


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Offsets of consecutive groups with the given sizes."""
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def ranges(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """All integers of the half-open ranges, one range after another."""
    size = stop - start
    ends = np.cumsum(size)
    return np.repeat(start - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)
