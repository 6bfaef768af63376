"""Words of Arrow text columns as NumPy arrays, without a Python object for each word.

A word is a run of bytes other than space and the control characters 9 to 13, so other
white space (such as a no-break space) belongs to words. Words and word sequences are
identified by 64-bit hashes; equal sequences have equal hashes at every place and in every
task. Rows are worked on in slices of about a megabyte of text; one longer text forms a slice
of its own, so memory follows the longest text and not the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BYTE_STEP = 0x9E3779B97F4A7C15
_WORD_STEP = 0xD1342543DE82EF95
_WORD_BITS = (1 << 64) - 1
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible shift-and-multiply finalizer)."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0x7FB5D329728EA185)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64))


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, extended when needed."""

    def __init__(self, base: int):
        self.base, self.inverse, self.size = base, pow(base, -1, 1 << 64), 0

    def upto(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if size > self.size:
            size = max(size, 1 << 16)
            self.up, self.down = (self._series(step, size) for step in (self.base, self.inverse))
            self.size = size
        return self.up, self.down

    @staticmethod
    def _series(step: int, size: int) -> np.ndarray:
        steps = np.full(size, step & _WORD_BITS, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)


_BYTE_POWERS, _WORD_POWERS = _Powers(_BYTE_STEP), _Powers(_WORD_STEP)


class Words(NamedTuple):
    """Words of some texts. ``start`` and ``end`` are byte positions in ``data``; words
    ``offsets[r]`` up to ``offsets[r + 1]`` belong to row ``r``, as ``row`` says for each."""

    data: np.ndarray
    text_offsets: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    offsets: np.ndarray


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``limit`` bytes of text each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        begin, total = 0, 0
        for row, size in enumerate(sizes.tolist()):
            if total + size > limit and row > begin:
                yield batch.slice(begin, row - begin)
                begin, total = row, 0
            total += size
        if begin < batch.num_rows:
            yield batch.slice(begin)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts or binary values in a row, and where each begins and ends; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from ``start`` to ``end``, wherever they stand."""
    up, down = _BYTE_POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    return mixed((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """All words of the texts; ``lower`` folds A to Z (and nothing else) before hashing."""
    data, text_offsets = text_bytes(texts)
    solid = np.zeros(len(data) + 1, bool)
    solid[:-1] = ~_SPACE[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = solid[:-1]
    before[text_offsets[:-1]] = False
    start = np.flatnonzero(solid & ~before)
    stop = np.zeros(len(data) + 1, bool)
    stop[1:] = solid[:-1]
    edge = np.zeros(len(data) + 1, bool)
    edge[text_offsets] = True
    end = np.flatnonzero(stop & (~solid | edge))
    offsets = np.searchsorted(start, text_offsets)
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    return Words(data, text_offsets, span_hashes(_LOWER[data] if lower else data, start, end), start, end, row, offsets)


class Sequences:
    """Hashes of any runs of consecutive words."""

    def __init__(self, words: Words):
        self.up, self.down = _WORD_POWERS.upto(len(words.hash) + 1)
        self.sums = np.zeros(len(words.hash) + 1, np.uint64)
        np.cumsum(words.hash * self.up[: len(words.hash)], out=self.sums[1:])

    def hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[begin]) * self.down[begin] + (end - begin).astype(np.uint64))


def window_starts(words: Words, size: int) -> np.ndarray:
    """Positions at which ``size`` consecutive words of one text begin."""
    last = words.offsets[1:] - size
    at = np.arange(len(words.hash))
    return at[at <= last[words.row]] if len(at) else at


def covered(count: int, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of ``count`` places lie in at least one of the ranges."""
    edges = np.bincount(begin, minlength=count + 1)[: count + 1] - np.bincount(end, minlength=count + 1)[: count + 1]
    return np.cumsum(edges)[:count] > 0


def sums_by_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of the values between consecutive offsets."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]

