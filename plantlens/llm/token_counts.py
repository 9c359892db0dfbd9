"""Exact token counts of a BPE model without building the tokens.

Texts are cut into pre-tokens, a run of spaces and what follows it, which no
piece of the model crosses. Each different pre-token of a task is merged once,
all of them side by side in flat arrays: in every round each sequence merges
its pair of lowest rank, and what is left at the end are its tokens. Equal
ranks merge from the left, as the model does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlens.llm.tables import map_batches
from plantlens.llm.text_arrays import Texts, Words, hash_words, runs

#: Different pre-tokens whose counts a task remembers.
KNOWN_WORDS = 1 << 20

_SPACE = "▁"
_NONE = np.iinfo(np.int32).max


class PieceModel:
    """The merges of a sentencepiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        own, n = self.processor, self.processor.get_piece_size()
        plain = [i for i in range(n) if not (own.is_control(i) or own.is_unknown(i) or own.is_byte(i) or own.is_unused(i))]
        if not any(own.is_byte(i) for i in range(n)):
            raise ValueError("the model has no byte fallback")
        pieces = {own.id_to_piece(i): own.get_score(i) for i in plain}
        if any(_SPACE in piece.lstrip(_SPACE) for piece in pieces):
            raise ValueError("the model has pieces that go on after a space")
        symbols = {piece: k for k, piece in enumerate(pieces)}
        for char in sorted({char for piece in pieces for char in piece}):
            symbols.setdefault(char, len(symbols))
        ranks = {score: k for k, score in enumerate(sorted(set(pieces.values()), reverse=True))}
        pairs = sorted(
            (symbols[piece[:cut]] * len(symbols) + symbols[piece[cut:]], ranks[score], symbols[piece])
            for piece, score in pieces.items()
            for cut in range(1, len(piece))
            if piece[:cut] in symbols and piece[cut:] in symbols
        )
        self.n, (keys, self.ranks, self.made) = len(symbols), np.array(pairs, np.int64).reshape(-1, 3).T.copy()
        self.keys = np.append(keys, np.iinfo(np.int64).max)
        self.ranks = np.append(self.ranks, _NONE)
        self.made = np.append(self.made, 0)
        #: Tokens that a symbol left over stands for: itself, or the bytes of a character without a piece.
        self.costs = np.array([1 if symbol in pieces else len(symbol.encode()) for symbol in symbols])
        self.of_char = np.full(0x110000, -1, np.int32)
        for symbol, k in symbols.items():
            if len(symbol) == 1:
                self.of_char[ord(symbol)] = k
        self.of_char[ord(" ")] = self.of_char[ord(_SPACE)]
        #: Pieces that no better merge can use: all places of such a merge are independent.
        best_use = np.full(self.n, _NONE, np.int64)
        for part in (keys // self.n, keys % self.n):
            np.minimum.at(best_use, part, self.ranks[:-1])
        rank_of = np.full(self.n, _NONE, np.int64)
        rank_of[: len(pieces)] = [ranks[score] for score in pieces.values()]
        self.settled = best_use > rank_of
        #: ASCII characters that no longer piece contains; each is a token, or a byte, of its own.
        longer = {char for piece in pieces if len(piece) > 1 for char in piece}
        self.alone = np.array([k < 128 and chr(k) not in longer and k != 32 for k in range(256)])

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The row of each pair in the merge table; the last row, without a rank, for none."""
        keys = np.where((left >= 0) & (right >= 0), left.astype(np.int64) * self.n + right, -1)
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, at, len(self.keys) - 1)

    def count(self, text: str, lengths: np.ndarray) -> np.ndarray:
        """Tokens of each sequence of characters; ``lengths`` cuts ``text`` into the sequences."""
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        symbols = self.of_char[codes]
        unknown = np.where(symbols < 0, 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF).astype(np.int64), 0)
        owners = np.repeat(np.arange(len(lengths)), lengths)
        counts = np.bincount(owners, unknown, len(lengths)).astype(np.int64)
        pair = np.full(len(symbols), len(self.keys) - 1)
        inner = np.flatnonzero(owners[1:] == owners[:-1])
        pair[inner] = self._pairs(symbols[inner], symbols[inner + 1])
        while len(symbols):
            ranks = self.ranks[pair]
            starts = np.flatnonzero(np.append(True, owners[1:] != owners[:-1]))
            best = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(ranks))))
            ended = best == _NONE
            if ended.any():
                known = symbols[ended]
                counts += np.bincount(owners[ended], np.where(known >= 0, self.costs[known], 0), len(lengths)).astype(np.int64)
                symbols, owners, pair, ranks, best = (x[~ended] for x in (symbols, owners, pair, ranks, best))
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == best)
            first = np.append(True, owners[at[1:]] != owners[at[:-1]])
            # Of places that overlap, every second one merges; only the leftmost if a new pair could come first.
            breaks = first | np.append(True, at[1:] != at[:-1] + 1)
            run = np.arange(len(at)) - np.maximum.accumulate(np.where(breaks, np.arange(len(at)), 0))
            lead = pair[at[np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))]]
            at = at[first | (self.settled[self.made[lead]] & (pair[at] == lead) & (run % 2 == 0))]
            symbols[at] = self.made[pair[at]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            moved = at - np.arange(len(at))
            symbols, owners, pair = symbols[keep], owners[keep], pair[keep]
            touched = np.zeros(len(symbols) + 1, dtype=bool)
            touched[moved], touched[moved - 1] = True, True
            changed = np.flatnonzero(touched[:-1])
            follow = np.minimum(changed + 1, len(symbols) - 1)
            inside = (follow > changed) & (owners[follow] == owners[changed])
            pair[changed] = np.where(inside, self._pairs(symbols[changed], symbols[follow]), len(self.keys) - 1)
        return counts

    def pre_tokens(self, texts: Texts) -> Words:
        """Spans that no piece crosses; together they cover all texts."""
        space, alone = texts.data == 32, self.alone[texts.data]
        first = space | alone
        first[1:] &= ~space[:-1] | alone[1:]
        first[1:] |= alone[:-1]
        first[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
        starts = np.flatnonzero(first)
        return Words(starts, np.append(starts[1:], len(texts.data)), np.searchsorted(starts, texts.offsets))


class PieceCounter:
    """Token counts of texts, merging each different pre-token once."""

    def __init__(self, model: bytes):
        self.model = PieceModel(model)
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def count(self, texts: Texts) -> np.ndarray:
        words = self.model.pre_tokens(texts)
        hashes, first, which = np.unique(hash_words(texts.data, words), return_index=True, return_inverse=True)
        if len(self.keys) > KNOWN_WORDS:
            self.keys, self.counts = self.keys[:0], self.counts[:0]
        new = first[~np.isin(hashes, self.keys, assume_unique=True)]
        if len(new):
            lengths = words.ends[new] - words.starts[new]
            before = np.cumsum(lengths) - lengths
            data = texts.data[np.repeat(words.starts[new] - before, lengths) + np.arange(int(lengths.sum()))]
            chars = np.add.reduceat((data & 0xC0) != 0x80, before, dtype=np.int64)
            keys = np.concatenate([self.keys, hashes[~np.isin(hashes, self.keys, assume_unique=True)]])
            order = np.argsort(keys)
            counts = np.concatenate([self.counts, self.model.count(data.tobytes().decode(), chars)])
            self.keys, self.counts = keys[order], counts[order]
        total = np.concatenate([[0], np.cumsum(self.counts[np.searchsorted(self.keys, hashes)][which])])
        return total[words.bounds[1:]] - total[words.bounds[:-1]]


def token_counts(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every whole text under a sentencepiece BPE model.

    Reads ``doc_id`` and ``text``; other columns are ignored. One row per input
    row: doc_id, n_bytes (UTF-8), n_tokens (as the library counts them, without
    begin and end tokens) and over_limit (more than ``limit`` tokens). A null
    text is an empty one and has no tokens.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in batches:
            counter = counter or PieceCounter(model)
            text = pc.fill_null(batch.column("text"), "")
            for start in range(0, len(text), 256):
                part = text.slice(start, 256)
                plain = pa.array(counter.model.processor.normalize(part.to_pylist()), pa.large_string())
                plain = pc.replace_substring(plain, _SPACE, " ")
                n_tokens = np.concatenate([counter.count(texts) for _, _, texts in runs(plain, 1 << 20)])
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(start, len(part)),
                        "n_bytes": pc.binary_length(part).cast(pa.int64()),
                        "n_tokens": n_tokens,
                        "over_limit": n_tokens > limit,
                    }
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(
        docs.select("doc_id", F.col("text").cast("string").alias("text")), count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean"
    )
