"""Repeated passages within a text, found with a suffix array over its words.

The words of a run of texts are ranked by prefix doubling: after round k, two
places have equal ranks exactly if their next 2^k words are equal and lie in
the same text. Only places that are still tied go on to the next round, so
plain prose ends after two or three. The final ranks are the suffix array, and
the ranks of all rounds give the common prefix of neighbours in it. The
longest repeated passage that starts at a word is the longer of its two common
prefixes; the union of those spans covers every maximal repeated substring.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlens.llm.tables import map_batches
from plantlens.llm.text_arrays import WHITE, Texts, Words, find_words, hash_words, runs

#: Windows of this many words count as repeated words.
WINDOW = 5

_NEWLINE = np.arange(256) == 10
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CHARACTER = (np.arange(256) & 0xC0) != 0x80


@dataclass(frozen=True)
class RepetitionRules:
    """When a text counts as too repetitive.

    Passages of at least ``min_words`` repeated words may cover up to
    ``max_share`` of the text, and none may be longer than ``max_longest`` words.
    """

    min_words: int = 10
    max_share: float = 0.2
    max_longest: int = 100


def repeated_prefixes(hashes: np.ndarray, words: Words, least: int = WINDOW) -> np.ndarray:
    """For each word, the length in words of the longest passage starting there that its text has twice.

    Lengths under ``least`` may be given as 0.
    """
    n = len(hashes)
    if not n:
        return np.zeros(0, np.int64)
    owners = words.owners()
    ends = words.bounds[1:][owners]
    order = np.lexsort((hashes, owners))
    new = np.ones(n, dtype=bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owners[order][1:] != owners[order][:-1])
    ranks = np.empty(n, np.int64)
    ranks[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    tied = ~new
    tied[:-1] |= ~new[1:]
    places, levels, step = order[tied], [ranks], 1
    while len(places):
        after = places + step
        follow = np.where(after < ends[places], ranks[np.minimum(after, n - 1)], -1)
        turn = np.lexsort((follow, ranks[places]))
        places, follow, base = places[turn], follow[turn], ranks[places[turn]]
        group = np.ones(len(places), dtype=bool)
        group[1:] = base[1:] != base[:-1]
        new = group.copy()
        new[1:] |= follow[1:] != follow[:-1]
        at = np.arange(len(places))
        within = np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
        ranks = ranks.copy()
        ranks[places] = base + within
        tied = ~new
        tied[:-1] |= ~new[1:]
        places, step = places[tied], step * 2
        if len(places):
            levels.append(ranks)
    suffixes = np.empty(n, np.int64)
    suffixes[ranks] = np.arange(n)
    screen = levels[min(len(levels) - 1, least.bit_length() - 1)]
    pairs = np.flatnonzero(screen[suffixes[1:]] == screen[suffixes[:-1]])
    a, b = suffixes[pairs], suffixes[pairs + 1]
    common = np.zeros(len(pairs), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        x, y = a + common, b + common
        same = (x < ends[a]) & (y < ends[b])
        same &= levels[k][np.minimum(x, n - 1)] == levels[k][np.minimum(y, n - 1)]
        common[same] += 1 << k
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest


def _covered(longest: np.ndarray, least: int, bounds: np.ndarray) -> np.ndarray:
    """Per text, the words inside repeated passages of at least ``least`` words."""
    spans = np.where(longest >= least, longest, 0)
    reach = np.maximum.accumulate(np.arange(len(spans)) + spans)
    inside = np.concatenate([[0], np.cumsum(reach > np.arange(len(spans)))])
    return inside[bounds[1:]] - inside[bounds[:-1]]


def _most(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The largest value of each text, 0 for one without words."""
    out, full = np.zeros(len(bounds) - 1, values.dtype), np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = np.maximum.reduceat(values, bounds[full])
    return out


def _repeated_lines(texts: Texts) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    lines = find_words(texts, _NEWLINE)
    filled = np.concatenate([[0], np.cumsum(~WHITE[texts.data])])
    keep = filled[lines.ends] > filled[lines.starts]
    hashes, owners = hash_words(texts.data, lines)[keep], lines.owners()[keep]
    order = np.lexsort((hashes, owners))
    again = (hashes[order][1:] == hashes[order][:-1]) & (owners[order][1:] == owners[order][:-1])
    return np.bincount(owners[order][1:][again], minlength=len(texts))


def _per_text(mask: np.ndarray, texts: Texts) -> np.ndarray:
    """Per text, how many of its bytes are marked."""
    total = np.concatenate([[0], np.cumsum(mask)])
    return total[texts.offsets[1:]] - total[texts.offsets[:-1]]


def text_repetition(docs: DataFrame, rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """Word, symbol and repetition counts of every text, and whether it is kept.

    Reads ``doc_id`` and ``text``; other columns are ignored. One row per input
    row: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (fewer than ten words, or over 20 % of them repeated), kept,
    longest_repeat (words) and repeated_share (of words, in passages of at
    least ``rules.min_words``). A null text has no words, so it is not kept.
    Texts are judged one by one: repeated rows get equal results.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, texts in runs(batch.column("text")):
                words = find_words(texts)
                longest = repeated_prefixes(hash_words(texts.data, words), words)
                n, repeated = words.counts(), _covered(longest, WINDOW, words.bounds)
                share = _covered(longest, rules.min_words, words.bounds) / np.maximum(n, 1)
                most = _most(longest, words.bounds)
                failed = (n < 10) | (100 * repeated > 20 * n)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(start, end - start),
                        "n_words": n,
                        "word_chars": _per_text(_CHARACTER[texts.data] & ~WHITE[texts.data], texts),
                        "n_symbols": _per_text(_SYMBOLS[texts.data], texts),
                        "n_dup_lines": _repeated_lines(texts),
                        "n_repeat_words": repeated,
                        "base_failed": failed,
                        "kept": ~failed & (share <= rules.max_share) & (most <= rules.max_longest),
                        "longest_repeat": most,
                        "repeated_share": share,
                    }
                )

    return map_batches(
        docs.select("doc_id", F.col("text").cast("string").alias("text")),
        judge,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, base_failed boolean, kept boolean, longest_repeat long, repeated_share double",
    )
