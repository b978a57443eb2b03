"""Vectorised hashing of words and shingles over Arrow text columns.

A word is a maximal run of ASCII letters (lower-cased), digits and non-ASCII characters.  Texts
are hashed in chunks of whole documents, straight from Arrow's UTF-8 buffers.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

_random = np.random.Generator(np.random.PCG64(20240501))
FACTORS = _random.integers(1 << 62, 1 << 64, 512, dtype=np.uint64) | np.uint64(1)
_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
CODES = _random.integers(1, 1 << 64, 256, dtype=np.uint64)[_LOWER]
IN_WORD = ((_LOWER >= 48) & (_LOWER <= 57)) | ((_LOWER >= 97) & (_LOWER <= 122)) | (_LOWER >= 128)


class Chunk(NamedTuple):
    """Rows ``first`` to ``last`` of a batch: their bytes and the offset where each row starts."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Split a string column into runs of rows of about ``limit`` bytes; NULL counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Chunk(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_tables: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base**i`` modulo 2**64 for i below ``n``."""
    if base not in _tables or len(_tables[base]) < n:
        table = np.full(max(n, 2 * CHUNK_BYTES), base, np.uint64)
        table[0] = 1
        _tables[base] = np.cumprod(table, dtype=np.uint64)
    return _tables[base][:n]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Running polynomial hash: the hash of any slice is a difference of two entries."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers(BASE, len(values)), dtype=np.uint64)])


def slice_hashes(sums: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the slices, independent of where they stand."""
    return mix((sums[ends] - sums[begins]) * powers(INVERSE, len(sums))[begins])


def word_hashes(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and for each row the index of its first word (one more at the end)."""
    inside = np.concatenate([[False], IN_WORD[chunk.data], [False]])
    edge = np.zeros(len(chunk.data) + 1, bool)
    edge[chunk.offsets] = True
    begins = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return slice_hashes(prefix_sums(CODES[chunk.data]), begins, ends), np.searchsorted(begins, chunk.offsets)


def shingles(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``size`` words, and where each row's begin.

    A row with fewer words, but not none, has one shingle of all its words.
    """
    counts = np.diff(offsets)
    made = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    starts = np.concatenate([[0], np.cumsum(made)])
    at = np.arange(starts[-1]) + np.repeat(offsets[:-1] - starts[:-1], made)
    end = np.minimum(at + size, np.repeat(offsets[1:], made))
    return slice_hashes(prefix_sums(words), at, end), starts


def whole_hashes(words: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """A 16-byte identity of each row's sequence of words."""
    halves = [slice_hashes(prefix_sums(w), offsets[:-1], offsets[1:]) for w in (words, mix(words ^ FACTORS[0]))]
    raw = np.stack(halves, 1).tobytes()
    return [raw[i : i + 16] for i in range(0, len(raw), 16)]


def min_hash_bands(values: np.ndarray, starts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Band hashes (row by band) of each set of values; rows without values get zeros."""
    full = np.flatnonzero(np.diff(starts) > 0)
    out = np.zeros((len(starts) - 1, bands), np.int64)
    if len(full):
        for band in range(bands):
            key = np.full(len(full), band, np.uint64)
            for factor in FACTORS[band * rows : (band + 1) * rows]:
                key = mix(key * np.uint64(BASE) + np.minimum.reduceat(values * factor, starts[:-1][full]))
            out[full, band] = key.view(np.int64)
    return out


def band_count(threshold: float, rows: int, recall: float) -> int:
    """Bands of ``rows`` min-hashes that find a pair at ``threshold`` with probability ``recall``."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - threshold**rows)))
