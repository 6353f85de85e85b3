"""Words of many texts at once, as numpy arrays over an Arrow column's bytes.

A word is a run of bytes other than ASCII white space (space, tab to carriage
return), or other than the bytes that a caller names. Hashes are 64 bits; callers that need identity combine two seeds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 4 << 20
#: Of each byte, whether it is white space, and whether it is none of a to z (either case) and characters beyond ASCII.
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
NO_LETTER = ~np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])
_tables: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64; the longest table so far is kept."""
    have = _tables.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        have = _tables[base] = np.multiply.accumulate(steps)
    return have[:n]


def _base(seed: int) -> int:
    """An odd multiplier for each seed."""
    return (0x9E3779B97F4A7C15 * (2 * seed + 1) + 0x5851F42D4C957F2C) % 2**64 | 5


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (from 0, one more than texts) and bytes of a text column; null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or ends[0] == ends[-1]:
        return np.zeros(len(column) + 1, np.int64), np.zeros(0, np.uint8)
    return ends - ends[0], np.frombuffer(column.buffers()[2], np.uint8)[ends[0]:ends[-1]]


def pieces(batch: pa.RecordBatch, column: str = "text", limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` of at most ``limit`` text bytes, or one longer text each."""
    ends, _ = text_buffers(batch.column(column))
    at = 0
    while at < batch.num_rows:
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
        yield batch.slice(at, stop - at)
        at = stop


class Words:
    """Words of a text column: byte ranges, texts' ranges of words, and hashes."""

    def __init__(self, column: pa.Array, lower: bool = False, gaps: np.ndarray = SPACE):
        ends, data = text_buffers(column)
        if lower:
            data = np.where((data >= 65) & (data <= 90), data | 32, data)
        self.data = data
        gap = gaps[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[ends] = True
        inside = ~gap
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= gap[:-1] | edge[1:-1]
        stops[:-1] &= gap[1:] | edge[1:-1]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.start, ends)
        self._letters = data[inside]
        self._sums: dict[int, np.ndarray] = {}

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A hash of each word."""
        if not len(self.start):
            return np.zeros(0, np.uint64)
        size = self.end - self.start
        at = np.cumsum(size) - size
        place = np.arange(len(self._letters), dtype=np.int64) - np.repeat(at, size)
        value = _powers(_base(seed), int(size.max()) + 1)[place]
        value = value * (self._letters.astype(np.uint64) + np.uint64(1))
        return mix(np.add.reduceat(value, at) + size.astype(np.uint64))

    def spans(self, begin: np.ndarray, end: np.ndarray, seed: int = 0) -> np.ndarray:
        """A hash of each sequence of words ``begin`` to before ``end``."""
        base = _base(seed + 100)
        if seed not in self._sums:
            word = self.hashes(seed)
            self._sums[seed] = np.concatenate(
                [np.zeros(1, np.uint64), np.cumsum(word * _powers(base, len(word)), dtype=np.uint64)])
        total = self._sums[seed]
        back = _powers(pow(base, -1, 2**64), len(total))
        return mix((total[end] - total[begin]) * back[begin] + (end - begin).astype(np.uint64))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and text of each run of ``width`` words within one text."""
        n = np.maximum(self.counts() - width + 1, 0)
        text = np.repeat(np.arange(len(n)), n)
        return np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - self.first[:-1], n), text


def ragged(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """A list column: ``sizes[i]`` of the values for row i."""
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values))
