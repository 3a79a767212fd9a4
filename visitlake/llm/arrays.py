"""Word and character fingerprints of Arrow text columns, computed with numpy on the UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on together: small enough for the processor's cache and for any task's memory.
SLICE_BYTES = 1 << 18

_ODD = 0x9E3779B97F4A7C17


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    series = lambda r: np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, r, np.uint64)]))
    return series(_ODD), series(pow(_ODD, -1, 1 << 64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, for 0 to n at least."""
    return _powers(1 << max(SLICE_BYTES.bit_length(), int(n).bit_length()))


#: A number for each byte, and the same with A-Z read as a-z.
BYTE = mix(np.arange(1, 257, dtype=np.uint64))
LOWER_BYTE = BYTE.copy()
LOWER_BYTE[65:91] = BYTE[97:123]
#: Bytes between words: space, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: Bytes between terms: all of ASCII but letters and digits.
IS_MARK = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive pieces of a string column: first row, UTF-8 bytes, and where each row's bytes begin and end.

    A null is an empty text. A row longer than ``limit`` is a piece of its own.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, rows: np.ndarray, between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last-plus-one byte of each word, and the first word of each row (with the end of the last)."""
    inside = ~between[data]
    starts, ends = inside.copy(), inside.copy()
    if len(data):
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        cuts = rows[1:-1][(rows[1:-1] > 0) & (rows[1:-1] < len(data))]
        starts[cuts] = inside[cuts]
        ends[cuts - 1] = inside[cuts - 1]
    begin = np.flatnonzero(starts)
    return begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, rows)


def fingerprints(data: np.ndarray, begin: np.ndarray, end: np.ndarray, byte: np.ndarray = BYTE) -> np.ndarray:
    """A 64-bit number for each stretch of bytes, equal for equal stretches."""
    up, down = powers(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte[data] * up[:len(data)], out=total[1:])
    return mix((total[end] - total[begin]) * down[begin])


def runs(word: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit number for each run of ``width`` words; a run may cross rows."""
    n = len(word) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = word[:n].copy()
    for k in range(1, width):
        out *= np.uint64(_ODD)
        out += word[k:n + k]
    return mix(out)


def stretches(word: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit number for each stretch of words, equal for equal stretches."""
    up, down = powers(len(word))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(word * up[:len(word)])])
    return mix((total[end] - total[begin]) * down[begin] + (end - begin).astype(np.uint64))


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``values`` between neighbours of ``first``; 0 where there are none."""
    out = np.zeros((len(first) - 1, *values.shape[1:]), values.dtype)
    full = np.flatnonzero(first[1:] > first[:-1])
    if len(full):
        out[full] = np.add.reduceat(values[:first[-1]], first[:-1][full], axis=0)
    return out
