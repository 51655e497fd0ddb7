"""Words and hashes of whole Arrow batches of texts, computed with NumPy.

A batch of texts is one byte buffer with document offsets. Words are found by
byte classes and hashed by differences of one prefix sum, so the cost per byte
is a few array operations and no Python code runs per word. Texts are handled
as bytes: broken UTF-8 is ordinary input.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers = {"base": np.ones(1, np.uint64), "inverse": np.ones(1, np.uint64)}

#: Bytes of text handled at once. A longer text is handled whole, alone.
SLICE_BYTES = 1 << 19

SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LETTER_OR_DIGIT = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)


def _power(kind: str, n: int) -> np.ndarray:
    table = _powers[kind]
    if len(table) < n:
        step = np.full(max(n, SLICE_BYTES + 1), _BASE if kind == "base" else _INVERSE, np.uint64)
        step[0] = 1
        table = _powers[kind] = np.cumprod(step, dtype=np.uint64)
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class SpanHashes:
    """64-bit hashes of any spans of an array; equal spans have equal hashes wherever they lie."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _power("base", len(values)), out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * _power("inverse", len(self._sums))[start])


def window_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of ``k`` successive word hashes."""
    n = max(0, len(words) - k + 1)
    total = np.zeros(n, np.uint64)
    for j in range(k):
        total = total * _BASE + words[j : j + n]
    return mix(total)


def sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Sum of ``values`` between successive offsets; 0 for empty spans."""
    out = np.zeros(len(offsets) - 1, dtype)
    full = offsets[1:] > offsets[:-1]
    if full.any():
        out[full] = np.add.reduceat(values, offsets[:-1][full], dtype=dtype)
    return out


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does it occur more than once, and does it occur earlier in the array?"""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:]] = same
    several = again.copy()
    several[order[:-1]] |= same
    return several, again


@dataclass
class Texts:
    """Consecutive texts of a batch: row ``first`` onwards, their bytes and where each begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and first index per text of the longest runs of true bytes; none crosses a text's border."""
        if not len(self.data):
            none = np.zeros(0, np.int64)
            return none, none, np.zeros(len(self) + 1, np.int64)
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        full = self.offsets[1:] > self.offsets[:-1]
        at, last = self.offsets[:-1][full], self.offsets[1:][full] - 1
        begins[at], ends[last] = inside[at], inside[last]
        start = np.flatnonzero(begins)
        return start, np.flatnonzero(ends) + 1, np.searchsorted(start, self.offsets)


def slices(column: pa.Array) -> Iterator[Texts]:
    """Cut a column of texts into runs of whole texts of about ``SLICE_BYTES``. Null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    if not n:
        return
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64, n + 1 + column.offset)[column.offset :]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES, "right")) - 1)
        j = min(j, n)
        yield Texts(i, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        i = j


def lists(values: np.ndarray, row: np.ndarray, rows: int) -> pa.ListArray:
    """A list per row from values whose rows rise."""
    offsets = np.searchsorted(row, np.arange(rows + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
