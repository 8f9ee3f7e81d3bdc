"""Words and hashes of whole texts, computed for many texts at once in numpy.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  All hashes are 64 bits wide and the same in every
process.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 2**64)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64))
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class SpanHashes:
    """Hashes of any span of a sequence, from running sums of its weighted codes."""

    _up = _powers(_MULTIPLIER, 1)
    _down = _powers(_INVERSE, 1)

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        if len(SpanHashes._up) < n:
            SpanHashes._up, SpanHashes._down = _powers(_MULTIPLIER, n), _powers(_INVERSE, n)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(codes * SpanHashes._up[:n], out=self.sums[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each non-empty span ``start:end``."""
        return mixed((self.sums[end] - self.sums[start]) * SpanHashes._down[start])

    def windows(self, size: int) -> np.ndarray:
        """Hash of every window of ``size`` codes, by its start."""
        n = max(0, len(self.sums) - size)
        return mixed((self.sums[size:] - self.sums[:n]) * SpanHashes._down[:n])


class Texts(NamedTuple):
    """Rows ``first:last`` of a batch; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Word w spans bytes ``start[w]:end[w]``; text i has words ``offsets[i]:offsets[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def text_slices(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[Texts]:
    """UTF-8 bytes of a text column (null: empty), cut between texts into slices of about ``max_bytes``."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    column = column.cast(pa.large_binary())
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + max_bytes, "right")) - 1)
        yield Texts(i, j, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        i = j


def words(texts: Texts, fold_case: bool = False) -> Words:
    """Every word of every text with its hash; ``fold_case`` reads A-Z as a-z."""
    data, offsets = texts.data, texts.offsets
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~IS_SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    end = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    hashes = SpanHashes((FOLDED_CODES if fold_case else BYTE_CODES)[data]).spans(start, end)
    return Words(start, end, hashes, np.searchsorted(start, offsets))


def window_starts(offsets: np.ndarray, size: int) -> np.ndarray:
    """Starts of the windows of ``size`` items that lie within one text."""
    n = int(offsets[-1])
    fits = np.zeros(n + 1, np.int64)
    counts = np.diff(offsets) - size + 1
    full = counts > 0
    np.add.at(fits, offsets[:-1][full], 1)
    np.add.at(fits, offsets[:-1][full] + counts[full], -1)
    return np.flatnonzero(np.cumsum(fits[:-1]) > 0)
