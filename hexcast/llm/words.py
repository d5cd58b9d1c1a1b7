"""Words and hashed word windows of UTF-8 texts, vectorised per text.

A word is a run of bytes other than the ASCII white space ``\\x20 \\x09-\\x0D``.  That is what
``bytes.split()`` yields, and ``bytes.lower()`` folds A-Z alone, so both run at C speed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: list[np.ndarray] = []


def text_rows(batch: pa.RecordBatch, text: str = "text") -> list[bytes]:
    """The batch's texts as UTF-8 bytes, null as the empty text."""
    values = batch.column(text).cast(pa.large_binary()).to_pylist()
    return [value or b"" for value in values]


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values, so that their order and low bits look random."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if not _powers or len(_powers[0]) < n:
        size = max(4096, 2 * n)
        tables = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers[:] = tables
    return _powers


class Spans:
    """Hashes of any word spans of one text in constant time each, from running sums."""

    def __init__(self, hashes: np.ndarray):
        self.size = len(hashes)
        self.up, down = _power_tables(self.size + 1)
        self.sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(hashes * down[:self.size], out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Equal for spans ``[start, end)`` of equal words, wherever they lie."""
        return mix((self.sums[end] - self.sums[start]) * self.up[start] + (end - start).astype(np.uint64))

    def windows(self, length: int) -> np.ndarray:
        start = np.arange(max(0, self.size - length + 1))
        return self.hash(start, start + length)


def shingles(words: list[bytes], length: int) -> np.ndarray:
    """Hashes of the distinct word windows, ascending; a shorter text is one window as a whole."""
    if not words:
        return np.zeros(0, np.uint64)
    return np.unique(Spans(hash_words(words)).windows(min(length, len(words))))


def batches_of(schema: pa.Schema, rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    """One record batch for each mapping of column name to values."""
    for columns in rows:
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[field.name], type=field.type) for field in schema], schema=schema)
