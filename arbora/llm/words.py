"""Word hashes of many texts at once, taken straight from Arrow's buffers.

A word is a run of bytes other than ASCII white space; A-Z count as a-z.  Its
hash is a 64-bit polynomial over the bytes, so a whole batch of texts is hashed
by a few numpy passes instead of one Python call for each word.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 20  # bytes hashed at a time, which bounds the 64-bit scratch arrays

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CODES = np.random.default_rng(20_011).integers(1, 2**64, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]
_CODES[_SPACE] = 0
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 2**64)


class Words(NamedTuple):
    """Words of a batch: hash and first byte of each, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray


@cache
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over the whole result."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its texts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def hash_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Hash the words of texts that lie one after another in ``data``."""
    solid = ~_SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    first[cuts] = solid[cuts]
    starts = np.flatnonzero(first)
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(int(np.searchsorted(starts, starts[i] + PIECE)), i + 1)
        low, high = starts[i], starts[j] if j < len(starts) else len(data)
        size = 2 * PIECE if high - low <= 2 * PIECE else 1 << int(high - low).bit_length()
        codes = _CODES[data[low:high]]
        codes *= _powers(_BASE, size)[: high - low]
        at = starts[i:j] - low
        hashes[i:j] = np.add.reduceat(codes, at) * _powers(_INVERSE, size)[at]
        i = j
    return Words(mix(hashes), starts, np.searchsorted(starts, offsets))


def words_of(column: pa.Array) -> Words:
    """Word hashes of a text column."""
    return hash_words(*text_bytes(column))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` word hashes, in order."""
    n = max(len(hashes) - width + 1, 0)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out *= np.uint64(_BASE)
        out += hashes[i : i + n]
    return mix(out)
