"""Vectorised word and shingle hashing of text columns.

Words are runs of characters between ASCII white space, with A-Z in lower case.
A whole slice of documents is hashed at once as one byte array: every word gets
a 64-bit polynomial hash from two prefix sums, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240601).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _base_powers(size: int) -> list[np.ndarray]:
    if len(_powers[0]) < size:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


@dataclass
class Words:
    """Words of consecutive documents; ``first[d]:first[d + 1]`` are those of document d."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``limit`` bytes.

    Yields (first row, end row, bytes, offsets of the rows in the bytes); a null
    is an empty text, and a single text is never cut.
    """
    texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        end = min(end, len(texts))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Hash every word of the documents that ``offsets`` mark out in ``data``."""
    if not len(data):
        empty = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), empty, empty, np.zeros(len(offsets), np.int64))
    letter = ~_IS_SPACE[data]
    before = np.empty(len(data) + 1, bool)
    before[0], before[1:] = False, letter
    before[offsets] = False
    starts = np.flatnonzero(letter & ~before[:-1])
    after = np.empty(len(data) + 1, bool)
    after[-1], after[:-1] = False, letter
    after[offsets] = False
    ends = np.flatnonzero(letter & ~after[1:]) + 1
    powers, inverses = _base_powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, in text order, and each document's first.

    A document with fewer words has one shingle, its whole word sequence; one
    without words has none.
    """
    counts = words.counts()
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.zeros(len(made) + 1, np.int64)
    np.cumsum(made, out=first[1:])
    doc = np.repeat(np.arange(len(made)), made)
    start = np.arange(first[-1]) - first[doc] + words.first[doc]
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    total = np.zeros(len(start), np.uint64)
    short = counts[doc] < size
    for k in range(size):
        word = padded[start + k]
        if short.any():
            word = np.where(short & (k >= counts[doc]), np.uint64(0), word)
        total = (total + word) * np.uint64(0xD6E8FEB86659FD93)
        total ^= total >> np.uint64(32)
    return mix(total), first


def distinct_per_document(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of every document, and each document's first."""
    hashes = hashes.copy()
    for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
        hashes[start:end].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[first[:-1][first[:-1] < len(hashes)]] = True
    ahead = np.zeros(len(hashes) + 1, np.int64)
    np.cumsum(new, out=ahead[1:])
    return hashes[new], ahead[first]
