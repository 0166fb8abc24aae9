"""Words of a text as arrays of numbers, for vectorised work inside Arrow batches.

A word is a run of characters other than space and the control characters 9 to
13; on UTF-8 bytes that is exactly what `bytes.split()` yields.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

# Odd constants for mixing 64-bit hashes (multiplication modulo 2**64).
MIX = np.uint64(0x9E3779B97F4A7C15)
STEP = 0xD6E8FEB86659FD93

MEMO_WORDS = 400_000


class WordHashes(dict):
    """64-bit hash of each word, remembered while the memo is small."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > MEMO_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def grams(units: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of `length` consecutive units, by doubling: one
    multiplication per unit and power of two, whatever the length."""
    if len(units) < length:
        return np.zeros(0, np.uint64)
    n = len(units) - length + 1
    power, size, done = units, 1, 0
    total = np.zeros(n, np.uint64)
    while size <= length:
        if length & size:
            total = total * np.uint64(pow(STEP, size, 1 << 64)) + power[done : done + n]
            done += size
        if size * 2 <= length:
            power = power[:-size] * np.uint64(pow(STEP, size, 1 << 64)) + power[size:]
        size *= 2
    return mixed(total)


def texts(batches: Iterator[pa.RecordBatch], column: str = "text", rows: int = 512) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Batches of at most `rows` rows with their texts as bytes; null counts as empty."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            yield part, [value or b"" for value in part.column(column).to_pylist()]
