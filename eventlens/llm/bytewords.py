"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Arrow hands a task the texts of a batch as one byte buffer with offsets.
Splitting and hashing words on that buffer needs no Python string per word,
which is what makes whole-corpus word work affordable inside tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Bytes processed together; bounds a task's working arrays (about 40 bytes
# per text byte) unless a single text is longer.
PIECE_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Non-ASCII text, digits and letters; everything else separates words.
LETTER_WORDS = np.zeros(256, dtype=bool)
LETTER_WORDS[48:58] = LETTER_WORDS[65:91] = LETTER_WORDS[97:123] = LETTER_WORDS[128:] = True

# Everything but ASCII white space.
SPACED_WORDS = np.ones(256, dtype=bool)
SPACED_WORDS[[9, 10, 11, 12, 13, 32]] = False

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the n + 1 offsets of its texts (null: empty)."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(offsets: np.ndarray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts holding about ``limit`` bytes each."""
    first, count = 0, len(offsets) - 1
    while first < count:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), count)
        yield first, last
        first = last


class WordHasher:
    """Finds and hashes words; keeps its tables between calls of one task."""

    def __init__(self, in_word: np.ndarray, fold_case: bool = True):
        self.in_word = in_word
        self.values = _BYTE_VALUES[LOWER] if fold_case else _BYTE_VALUES
        self.powers = self.inverse = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) < size:
            factors = np.full(size, _STEP)
            factors[0] = 1
            self.powers = np.multiply.accumulate(factors)
            factors[1:] = _BACK
            self.inverse = np.multiply.accumulate(factors)

    def spans(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of each word, and the n + 1 bounds of each text's words."""
        if not len(data):
            none = np.zeros(0, np.int64)
            return none, none, np.zeros(len(offsets), np.int64)
        inside = self.in_word[data]
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = offsets[:-1][np.diff(offsets) > 0]
        starts[edges] = inside[edges]
        ends[edges[1:] - 1] = inside[edges[1:] - 1]
        starts = np.flatnonzero(starts)
        return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)

    def hashes(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each word, with A-Z taken as a-z if the hasher folds case."""
        if not len(starts):
            return np.zeros(0, np.uint64)
        self._grow(len(data))
        terms = self.values[data]
        terms *= self.powers[:len(data)]
        terms *= self.in_word[data]
        return mix(np.add.reduceat(terms, starts) * self.inverse[starts])

    def stretches(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes from each start to its end; stretches may overlap."""
        if not len(starts):
            return np.zeros(0, np.uint64)
        first, last = int(starts.min()), int(ends.max())
        self._grow(last - first + 1)
        sums = np.zeros(last - first + 1, np.uint64)
        np.cumsum(self.values[data[first:last]] * self.powers[:last - first], out=sums[1:])
        starts, ends = starts - first, ends - first
        return mix((sums[ends] - sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
