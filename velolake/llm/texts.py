"""Vectorised helpers over Arrow text columns: words, lines and their hashes.

A word is a run of bytes other than space and the control characters tab to
carriage return. All functions work on the UTF-8 bytes of many texts at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts of about this many bytes are worked on at a time, which bounds memory.
CHUNK_BYTES = 8 << 20
#: Longer spans are hashed one by one.
LONG_SPAN = 256

IS_WORD = np.ones(256, bool)
IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Texts:
    """The bytes of several texts, one after the other; null texts are empty."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        data = column.buffers()[2]
        size = int(offsets[-1] - offsets[0])
        self.offsets = offsets - offsets[0]
        self.padded = np.zeros(size + 8, np.uint8)
        if size:
            self.padded[:size] = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
        self.data = self.padded[:size]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """How many marked bytes each text has."""
        total = np.zeros(len(marks) + 1, np.int64)
        np.cumsum(marks, out=total[1:])
        return np.diff(total[self.offsets])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and the text it belongs to."""
        return self._spans(IS_WORD[self.data])

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every line between newlines, without empty ones, and its text."""
        return self._spans(self.data != 10)

    def _spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        filled = np.flatnonzero(np.diff(self.offsets))
        begin, end = self.offsets[filled], self.offsets[filled + 1] - 1
        first[begin], last[end] = inside[begin], inside[end]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        return starts, ends, self.text_of(starts)

    def text_of(self, sorted_positions: np.ndarray) -> np.ndarray:
        """The index of the text that each of the ascending byte positions lies in."""
        return np.repeat(np.arange(len(self)), np.diff(np.searchsorted(sorted_positions, self.offsets)))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span."""
        at_each = np.ndarray(len(self.data) + 1, "<u8", self.padded, strides=(1,))
        left = ends - starts
        out = mixed(left.astype(np.uint64))
        rows, at = np.flatnonzero(left <= LONG_SPAN), starts
        while len(rows):
            part = at_each[at[rows]] & _LOW_BYTES[np.minimum(left[rows], 8)]
            out[rows] = mixed(out[rows] ^ part)
            at, left = at + 8, left - 8
            rows = rows[left[rows] > 0]
        for i in np.flatnonzero(ends - starts > LONG_SPAN):
            out[i] = int.from_bytes(hashlib.blake2b(self.data[starts[i] : ends[i]], digest_size=8).digest(), "little")
        return out


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit integers over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


def paired(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash of two hashes, which depends on their order."""
    return mixed(a * np.uint64(0xC2B2AE3D27D4EB4F) + b)


def window_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive unit hashes.

    Runs double in length until two overlapping ones cover the window.
    """
    if len(units) < length:
        return np.empty(0, np.uint64)
    size, out = 1, units
    while size * 2 <= length:
        out, size = paired(out[:-size], out[size:]), size * 2
    return out if size == length else paired(out[: len(units) - length + 1], out[length - size :])


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Marks the units that lie in a window of ``length`` from any of the starts."""
    out = np.zeros(total, bool)
    out[starts] = True
    return spread(out, length)


def spread(starts: np.ndarray, length: int) -> np.ndarray:
    """The same for starts that are marked, in place and with a byte for each unit."""
    size = 1
    while size < length:
        step = min(size, length - size)
        starts[step:] |= starts[:-step]
        size += step
    return starts


def chunks(batches: Iterator[pa.RecordBatch], column: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows again, in slices whose texts have about ``size`` bytes, or lists that many items, or one row if it is longer."""
    for batch in batches:
        length = pc.list_value_length if pa.types.is_list(batch[column].type) else pc.binary_length
        total = np.cumsum(pc.fill_null(length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        begin = 0
        while begin < batch.num_rows:
            done = total[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(total, done + size, "right")))
            yield batch.slice(begin, end - begin)
            begin = end
