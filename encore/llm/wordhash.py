"""Split and hash the words of whole Arrow columns with numpy, without a Python loop per word.

Spark hands a task its texts as Arrow batches.  The functions here work on the
batch's UTF-8 bytes directly: a word is a run of bytes that a 256-entry table
marks as word bytes.  All separators are ASCII, so a multi-byte character is
never cut.  A word's hash depends only on its lower-cased bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are hashed in slices of about this many bytes, so memory stays bounded
#: by the slice or by the longest single text.
SLICE_BYTES = 1 << 19
#: Tasks take rows in parts with about this many bytes of text, so what they make of them stays small too.
PART_BYTES = 1 << 21

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Words are separated by blanks, tabs and line ends.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

#: Words consist of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[ord("0") : ord("9") + 1] = True
ALPHANUMERIC[ord("A") : ord("Z") + 1] = True
ALPHANUMERIC[ord("a") : ord("z") + 1] = True
ALPHANUMERIC[0x80:] = True

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """The words of a slice of texts.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``start`` and ``end``
    are byte positions in ``data``, the slice's lower-cased bytes.
    """

    data: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    def row(base: int) -> np.ndarray:
        steps = np.full(length, base, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return row(_BASE), row(_BASE_INVERSE)


def span_hashes(codes: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Hash each span of ``codes`` (overwritten) from one start to the next; zeros at a span's end don't count."""
    power, inverse = _powers(max(SLICE_BYTES, 1 << int(len(codes) - 1).bit_length()))
    codes *= power[: len(codes)]
    return mix(np.add.reduceat(codes, start) * inverse[start])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and their offsets; a null counts as an empty text."""
    if not len(column):
        return np.empty(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8), bounds


def slices(bounds: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """``(from_row, to_row)`` of consecutive texts that together have at most ``size`` bytes, or of one longer text."""
    row, rows = 0, len(bounds) - 1
    while row < rows:
        to = int(np.searchsorted(bounds, bounds[row] + size, side="right")) - 1
        to = min(max(to, row + 1), rows)
        yield row, to
        row = to


def small_batches(batches: Iterator[pa.RecordBatch], text: int | str) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts of bounded size, measured by the column ``text``."""
    for batch in batches:
        for row, to in slices(utf8(batch.column(text))[1], PART_BYTES):
            yield batch.slice(row, to - row)


def words(column: pa.Array, word_bytes: np.ndarray = SPACED) -> Iterator[tuple[int, int, Words]]:
    """Yield ``(from_row, to_row, Words)`` for consecutive slices of a column of texts."""
    data, bounds = utf8(column)
    for row, to in slices(bounds, SLICE_BYTES):
        yield row, to, _split(data[bounds[row] : bounds[to]], bounds[row : to + 1] - bounds[row], word_bytes)


def _split(raw: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray) -> Words:
    inside = word_bytes[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    at_text = bounds[:-1][bounds[:-1] < len(raw)]
    begins[at_text] = inside[at_text]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    last = bounds[1:][bounds[1:] > 0] - 1
    ends[last] = inside[last]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    data = LOWER[raw]
    if len(start):
        codes = _BYTE_CODE[data]
        codes *= inside
        code = span_hashes(codes, start)
    else:
        code = np.empty(0, dtype=np.uint64)
    return Words(data, np.searchsorted(start, bounds), start, end, code)


def runs(code: np.ndarray, length: int) -> np.ndarray:
    """Hash every run of ``length`` consecutive words; run ``i`` starts at word ``i``."""
    n = len(code) - length + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.full(n, length, dtype=np.uint64)
    for i in range(length):
        total *= np.uint64(_BASE)
        total += code[i : i + n]
    return mix(total)


def shingles(code: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word runs; a shorter text is one run as a whole."""
    if not len(code):
        return code
    return np.unique(runs(code, min(length, len(code))))
