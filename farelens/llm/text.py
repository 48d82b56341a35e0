"""Vectorised word and shingle hashing over Arrow string columns.

A word is a run of characters other than space and the control characters
0x09 to 0x0D; the letters A-Z count as a-z. All hashes are 64-bit and depend on
the characters only, so they agree between tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_FORWARD = np.uint64(_BASE)
_BACKWARD = np.uint64(pow(_BASE, -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit values (splitmix64 finaliser), differently per salt."""
    x = values.astype(np.uint64, copy=True)
    x += np.uint64((salt * 0xD1342543DE82EF95 + _BASE) & 0xFFFFFFFFFFFFFFFF)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def string_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets (one more than rows) and UTF-8 bytes; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.uint8)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return bounds - bounds[0], raw[bounds[0]:bounds[-1]]


class Words:
    """The words of consecutive rows: 64-bit hashes and where each row starts."""

    def __init__(self, first_row: int, hashes: np.ndarray, bounds: np.ndarray):
        self.first_row, self.hashes, self.bounds = first_row, hashes, bounds

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


def words(column: pa.Array | pa.ChunkedArray) -> Iterator[Words]:
    """Word hashes of a string column, in slices of about two megabytes of text."""
    offsets, raw = string_buffers(column)
    row, total = 0, len(offsets) - 1
    while row < total:
        stop = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        stop = min(total, max(stop, row + 1))
        yield _slice_words(row, offsets[row:stop + 1] - offsets[row], raw[offsets[row]:offsets[stop]])
        row = stop


@lru_cache(maxsize=2)
def _cached_powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _powers(base: np.uint64, count: int) -> np.ndarray:
    """The first powers of ``base`` modulo 2**64, kept for slices of usual size."""
    if count <= SLICE_BYTES:
        return _cached_powers(int(base), SLICE_BYTES)[:count]
    return _cached_powers.__wrapped__(int(base), count)


def _slice_words(first_row: int, offsets: np.ndarray, raw: np.ndarray) -> Words:
    if len(raw) == 0:
        return Words(first_row, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    inside = ~_IS_SPACE[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    row_starts = offsets[:-1][offsets[:-1] < len(raw)]
    begins[row_starts] = inside[row_starts]
    starts = np.flatnonzero(begins)
    # A word's last byte lies before white space or before the next row's first word.
    last = inside.copy()
    last[:-1] &= ~inside[1:] | begins[1:]
    ends = np.flatnonzero(last) + 1
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_powers(_FORWARD, len(raw)) * (_LOWER[raw].astype(np.uint64) + np.uint64(1)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(_BACKWARD, len(raw))[starts])
    return Words(first_row, hashes, np.searchsorted(starts, offsets).astype(np.int64))


def shingle_sets(part: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingles of ``size`` words, sorted, with row bounds.

    A row with fewer words has its whole word sequence as its only shingle; a
    row without words has none.
    """
    count = len(part.hashes)
    rolled = np.zeros(count, dtype=np.uint64)
    for step in range(size):
        rolled[:count - step] += mix(part.hashes[step:], salt=step + 1)
    sets = []
    for begin, end in zip(part.bounds[:-1], part.bounds[1:]):
        if end - begin >= size:
            found = np.sort(rolled[begin:end - size + 1])
            sets.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        elif end > begin:
            steps = [mix(part.hashes[begin + i:begin + i + 1], salt=i + 1) for i in range(end - begin)]
            sets.append(mix(np.sum(steps, axis=0), salt=int(end - begin) + 100))
        else:
            sets.append(part.hashes[:0])
    bounds = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int64)
    return (np.concatenate(sets) if sets else part.hashes[:0]), bounds
