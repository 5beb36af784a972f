"""Splitting and hashing the words of whole Arrow text columns with numpy.

A word is a run of bytes other than the space and the controls 9 to 13.  All
work is done on the UTF-8 bytes of a batch at once, in pieces that fit the
processor's cache, so a task never holds more than a few times its batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

PIECE = 1 << 18

_rng = np.random.default_rng(20_240_229)
_BYTE = _rng.integers(1, 2**64, 256, dtype=np.uint64)
_BYTE_FOLDED = _BYTE.copy()
_BYTE_FOLDED[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15
_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, PIECE)
        both = [np.full(size, base, np.uint64) for base in (_BASE, pow(_BASE, -1, 2**64))]
        for array in both:
            array[0] = 1
            np.multiply.accumulate(array, out=array)
        _POWERS[:] = both
    return _POWERS[0], _POWERS[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows (nulls are empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and each row's first word
    (one entry more than rows)."""
    inside = ~_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash of each byte span; spans are in order of their starts.
    With ``fold_case`` A-Z count as a-z."""
    table = _BYTE_FOLDED if fold_case else _BYTE
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        at = starts[i]
        j = max(i + 1, int(np.searchsorted(starts, at + PIECE // 2)))
        stop = int(ends[i:j].max())
        power, inverse = _powers(stop - at + 1)
        total = np.zeros(stop - at + 1, np.uint64)
        np.cumsum(table[data[at:stop]] * power[: stop - at], out=total[1:])
        s = starts[i:j] - at
        out[i:j] = (total[ends[i:j] - at] - total[s]) * inverse[s]
        i = j
    return mix(out)
