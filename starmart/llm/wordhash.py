"""Vectorised word and n-gram hashes over Arrow string columns.

Two kinds of word are known: ``VISIBLE``, a run of bytes other than the ASCII
white space 0x20 and 0x09-0x0D, and ``LETTERS``, a run of ASCII letters, with
A-Z taken as lower case, and non-ASCII characters.
Hashes are polynomial sums modulo 2**64 taken from prefix sums, so a whole
batch is hashed with a few numpy passes and no Python loop over words. They
depend only on the bytes of a word and are equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21  # text hashed at once; a longer text is still one chunk
BASE = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (an invertible step)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Alphabet(NamedTuple):
    """Which bytes belong to a word, and the value that each adds to its hash."""

    inside: np.ndarray
    value: np.ndarray


_BYTE = np.arange(256)
_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE)
VISIBLE = Alphabet(~np.isin(_BYTE, [9, 10, 11, 12, 13, 32]), _VALUE)
LETTERS = Alphabet((_LOWER >= 128) | (_LOWER >= 97) & (_LOWER <= 122), _VALUE[_LOWER])


@lru_cache(maxsize=4)
def _powers(size: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, base, np.uint64)
    down = np.full(size, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(n: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse modulo 2**64, at least ``n`` of each."""
    return _powers(max(1 << 16, 1 << (n - 1).bit_length()), base)


class Words(NamedTuple):
    """Words of some consecutive rows: rows ``first`` to ``first + len(bounds) - 2``.

    ``bounds[i]:bounds[i + 1]`` are the words of the i-th of them, ``start`` and
    ``end`` their byte positions in ``data``, ``hashes`` one value per word, 
    ``sums`` the running sum over bytes that the hashes come from, and
    ``origin`` the byte where each row begins.
    """

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    sums: np.ndarray
    origin: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """For every word, which of the rows it is in, from 0."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def beginnings(self, size: int) -> np.ndarray:
        """Hash of the first ``size`` bytes of every word, or of all where it has fewer."""
        last = np.minimum(self.start + size, self.end)
        return mix((self.sums[last] - self.sums[self.start]) * powers(len(self.data) + 1, BASE)[1][self.start])


def words_of(column: pa.Array, alphabet: Alphabet = VISIBLE) -> Iterator[Words]:
    """Split a string column into hashed words, some rows at a time. Null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        yield _words(row, offsets[row:last + 1], data, alphabet)
        row = last


def _words(first: int, offsets: np.ndarray, data: np.ndarray, alphabet: Alphabet) -> Words:
    text = data[offsets[0]:offsets[-1]]
    edges = offsets - offsets[0]
    inside = alphabet.inside[text]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    rows = edges[:-1][edges[:-1] < edges[1:]]  # a row's first byte also starts a word
    begins[rows] = inside[rows]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    lasts = edges[1:][edges[:-1] < edges[1:]] - 1
    ends[lasts] = inside[lasts]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = powers(len(text) + 1, BASE)
    total = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(alphabet.value[text] * up[:len(text)], out=total[1:])
    hashes = mix((total[end] - total[start]) * down[start])
    return Words(first, np.searchsorted(start, edges), hashes, start, end, text, total, edges[:-1])


def ngrams(hashes: np.ndarray, n: int, base: int = 0xD1342543DE82EF95) -> np.ndarray:
    """Hash of every run of ``n`` consecutive words; one value per start, across row bounds too."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    up, down = powers(len(hashes) + 1, base)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:len(hashes)], out=total[1:])
    return mix((total[n:] - total[:-n]) * down[:len(hashes) - n + 1])
