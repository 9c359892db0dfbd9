"""Token ids of words that come up again and again, each encoded once."""

from __future__ import annotations

import sys
from collections.abc import Callable
from typing import TypeVar

import numpy as np

from plantlens.llm.text_arrays import Words, hash_words

Kept = TypeVar("Kept")


def kept(name: str, make: Callable[[], Kept]) -> Kept:
    """What ``make`` returns, held by the worker process for its later tasks.

    A process holds one such object, so a task that asks for another name
    frees the last one. It must not change what the tasks return.
    """
    release(name)
    held = sys.__dict__.setdefault("_held_for_later_tasks", {})
    if name not in held:
        held[name] = make()
    return held[name]


def release(keep: str | None = None) -> None:
    """Free what the process holds for later tasks, unless its name is ``keep``."""
    held = sys.__dict__.get("_held_for_later_tasks", {})
    if keep not in held:
        held.clear()


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places of several ranges, one range after another."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(int(lengths.sum()))


class DistinctWords:
    """The different words of a run of texts: a 64-bit hash and one place of each, and which one each word is."""

    def __init__(self, data: np.ndarray, words: Words):
        self.data, self.words = data, words
        self.hashes, self.first, self.which = np.unique(hash_words(data, words), return_index=True, return_inverse=True)

    def texts(self, chosen: np.ndarray) -> list[str]:
        data = self.data.tobytes()
        at = self.first[chosen]
        return [data[a:b].decode() for a, b in zip(self.words.starts[at].tolist(), self.words.ends[at].tolist())]


class KnownWords:
    """Ids of words, looked up by hash; all are forgotten once there are more than ``limit``.

    ``encode`` returns the ids of a list of words, one after another, and each word's number of ids.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int):
        self.encode, self.limit = encode, limit
        self.forget()

    def forget(self) -> None:
        self.keys, self.starts, self.lengths, self.pool = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def ids(self, found: DistinctWords) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words of a run of texts, and each word's number of ids."""
        if len(self.keys) > self.limit:
            self.forget()
        new = np.flatnonzero(~np.isin(found.hashes, self.keys, assume_unique=True))
        if len(new):
            flat, lengths = self.encode(found.texts(new))
            starts = len(self.pool) + np.cumsum(lengths) - lengths
            keys = np.concatenate([self.keys, found.hashes[new]])
            order = np.argsort(keys)
            self.keys = keys[order]
            self.starts, self.lengths = (np.concatenate(parts)[order] for parts in ((self.starts, starts), (self.lengths, lengths)))
            self.pool = np.concatenate([self.pool, flat.astype(np.uint32)])
        at = np.searchsorted(self.keys, found.hashes)[found.which]
        return self.pool[spans(self.starts[at], self.lengths[at])], self.lengths[at]
