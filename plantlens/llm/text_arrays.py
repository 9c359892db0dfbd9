"""Texts of an Arrow column as flat numpy arrays: bytes, word spans and word hashes.

UTF-8 never uses bytes below 0x80 inside a longer character, so splitting on
ASCII separators and lower-casing A-Z work byte by byte, without Python
strings. A batch is cut into runs of whole texts of bounded total size, so
memory follows the run size (or the longest single text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that separate words: space and \t \n \v \f \r.
WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

RUN_BYTES = 1 << 19


@dataclass
class Texts:
    """A run of texts: their bytes one after another, text i at ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a run of texts: byte spans, and the words of text i at ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


def texts_of(column: pa.Array) -> Texts:
    """All texts of an Arrow string column; a null text is an empty one."""
    column = column.cast(pa.large_string())
    column = pc.fill_null(column, "") if column.null_count else column
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    if not len(ends):
        ends = np.zeros(1, np.int64)
    return Texts(data[ends[0] : ends[-1]], ends - ends[0])


def runs(column: pa.Array, limit: int = RUN_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Runs of whole texts of at most ``limit`` bytes, or of one longer text, as (first row, end row, texts)."""
    lengths = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(lengths)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(ends, ends[start] - lengths[start] + limit, side="right"))
        end = min(max(end, start + 1), len(column))
        yield start, end, texts_of(column.slice(start, end - start))
        start = end


def find_words(texts: Texts, separators: np.ndarray = WHITE) -> Words:
    """Maximal spans without a separator byte; no word crosses from one text into the next."""
    inside = ~separators[texts.data]
    edges = np.zeros(len(inside) + 1, dtype=bool)
    edges[texts.offsets] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | edges[1:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | edges[1:-1]
    starts = np.flatnonzero(first)
    return Words(starts, np.flatnonzero(last) + 1, np.searchsorted(starts, texts.offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finalizer: near values become unrelated ones."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def draws(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values."""
    with np.errstate(over="ignore"):
        return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) * np.uint64(0x9E3779B97F4A7C15))


_BYTE_VALUES = draws(256, 1)


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes; equal words have equal hashes in every task."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    lengths = words.ends - words.starts
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    place = np.arange(total) - np.repeat(before, lengths)
    source = place + np.repeat(words.starts, lengths)
    with np.errstate(over="ignore"):
        terms = _BYTE_VALUES[data[source]] * (draws(int(lengths.max()), 2) | np.uint64(1))[place]
        return mix(np.add.reduceat(terms, before) + lengths.astype(np.uint64))


def shingle_hashes(word_hashes: np.ndarray, words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's ``size``-word windows and the text each belongs to.

    A text with fewer words has one window, its whole word sequence; a text
    without words has none.
    """
    counts = words.counts()
    n = np.where(counts >= size, counts - size + 1, (counts > 0).astype(counts.dtype))
    owners = np.repeat(np.arange(len(counts)), n)
    first = np.repeat(words.bounds[:-1] - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))
    left = words.bounds[1:][owners] - first
    padded = np.concatenate([word_hashes, np.zeros(size, np.uint64)])
    factors = draws(size, 3) | np.uint64(1)
    total = np.zeros(len(first), np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            total += np.where(left > k, padded[first + k] * factors[k], np.uint64(0))
    return mix(total), owners
