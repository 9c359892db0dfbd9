"""Which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers cut the same bytes, so their tokens can be laid side by side:
two tokens are linked where their byte ranges overlap, and the text is cut
wherever a token of each ends at the same byte. The walk along both token lists
runs in lockstep for all texts of a batch: one array holds each text's place in
its two lists, every step links the pairs at those places, cuts where both end,
moves on the side that ends first (or both), and drops the texts that are done.
Long texts enter as several lanes that start at shared token ends, so a batch
takes as many steps as a lane has tokens, not as its longest text has.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlens.llm.known_words import DistinctWords, KnownWords, kept, spans
from plantlens.llm.tables import map_batches, written
from plantlens.llm.text_arrays import Texts, Words, runs

#: Tokens of the first tokenizer after which a lane ends at the next shared token end.
LANE_TOKENS = 256

#: Pairs linked in the most documents are broadcast, at most this many; the rest are joined by a shuffle.
COMMON_PAIRS = 300_000

#: Different pieces of text whose ids a process remembers.
KNOWN_PIECES = 1 << 18

#: Stands for a piece of text whose tokens don't give back its bytes.
LOST = (1 << 32) - 1

#: An id pair as one number.
_SHIFT = 32

#: First bytes of characters that include white space outside ASCII.
_WIDE_SPACE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


class Tokens:
    """Ids of pieces of text under one tokenizer, and how many bytes each id stands for."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], names: list[bytes]):
        self.encode, self.names = encode, names
        self.lengths = np.array([len(name) for name in names], np.int64)
        self.known = KnownWords(self._checked, KNOWN_PIECES)

    def _checked(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each piece, or ``LOST`` where they don't give back its bytes."""
        found = [ids if b"".join([self.names[k] for k in ids]) == piece.encode() else [LOST] for piece, ids in zip(pieces, self.encode(pieces))]
        return np.array([k for ids in found for k in ids], np.uint32), np.array([len(ids) for ids in found], np.int64)


def byte_level_tokens(tokenizer: str) -> Tokens:
    """A byte-level BPE from its JSON description; special tokens inside texts are plain text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(tokenizer)
    model.encode_special_tokens = True
    # Byte-level vocabularies write printable Latin-1 bytes as themselves and the others as characters from U+0100 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(k): k for k in plain}
    byte_of |= {chr(256 + k): byte for k, byte in enumerate(sorted(set(range(256)) - set(plain)))}
    special = model.get_added_tokens_decoder()
    names = [model.id_to_token(k) or "" for k in range(model.get_vocab_size())]
    names = [name.encode() if k in special else bytes(byte_of[char] for char in name) for k, name in enumerate(names)]

    def encode(pieces: list[str]) -> list[list[int]]:
        return [one.ids for k in range(0, len(pieces), 4096) for one in model.encode_batch_fast(pieces[k : k + 4096], add_special_tokens=False)]

    return Tokens(encode, names)


def piece_tokens(model: bytes) -> Tokens:
    """A sentencepiece model, which puts a space before each text by itself."""
    from sentencepiece import SentencePieceProcessor

    own = SentencePieceProcessor(model_proto=model)
    names = [own.id_to_piece(k) for k in range(own.get_piece_size())]
    if any("▁" in name.lstrip("▁") for name in names):
        raise ValueError("the model has pieces that go on after a space")
    names = [bytes([int(name[3:-1], 16)]) if own.is_byte(k) else name.replace("▁", " ").encode() for k, name in enumerate(names)]
    return Tokens(lambda pieces: own.encode([piece[1:] for piece in pieces], num_threads=1), names)


def text_pieces(texts: Texts) -> tuple[np.ndarray, Words]:
    """All texts with a space before each, cut before every single space within.

    No token of either kind goes on across such a cut. A space next to white
    space, or to a character that could be white space outside ASCII, is no cut.
    """
    lengths = np.diff(texts.offsets)
    data = np.insert(texts.data, texts.offsets[:-1][lengths > 0], 32)
    offsets = np.concatenate([[0], np.cumsum(lengths + (lengths > 0))])
    padded = np.concatenate([np.zeros(3, np.uint8), data, np.zeros(1, np.uint8)])
    before, after = padded[2:-2], padded[4:]
    cut = (data == 32) & (before > 32) & (after > 32) & ~_WIDE_SPACE[after] & ~_WIDE_SPACE[padded[1:-3]] & ~_WIDE_SPACE[padded[:-4]]
    cut[offsets[:-1][lengths > 0]] = True
    starts = np.flatnonzero(cut)
    return data, Words(starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets))


def _lanes(ends_a: np.ndarray, ends_b: np.ndarray, bounds_a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First token of each lane in both lists: the texts' own, and shared ends about every ``LANE_TOKENS`` tokens."""
    cuts = np.maximum(np.diff(bounds_a) - 1, 0) // LANE_TOKENS
    places = np.repeat(bounds_a[:-1], cuts) + LANE_TOKENS * spans(np.ones(len(cuts), np.int64), cuts)
    shared = np.zeros(len(places), dtype=bool)
    while not shared.all():
        ends = ends_a[places[~shared] - 1]
        met = ends_b[np.minimum(np.searchsorted(ends_b, ends), len(ends_b) - 1)] == ends
        open_ = np.flatnonzero(~shared)
        shared[open_[met]] = True
        places[open_[~met]] += 1
    first = np.unique(np.concatenate([bounds_a[:-1][np.diff(bounds_a) > 0], places[places < len(ends_a)]]))
    return first, np.searchsorted(ends_b, np.where(first > 0, ends_a[first - 1], 0), side="right")


def lockstep(ends_a: np.ndarray, ends_b: np.ndarray, bounds_a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links (places in both token lists) and cuts (places of the tokens that end together), in no order.

    ``ends`` are the byte offsets where tokens end, counted through all texts;
    ``bounds_a`` tells where each text's tokens begin. Both lists cover the
    same bytes and end together at the end of each text.
    """
    at_a, at_b = _lanes(ends_a, ends_b, bounds_a)
    stop = np.append(at_a[1:], len(ends_a))
    links_a, links_b, cuts_a, cuts_b = ([np.zeros(0, np.int64)] for _ in range(4))
    while len(at_a):
        end_a, end_b = ends_a[at_a], ends_b[at_b]
        links_a.append(at_a)
        links_b.append(at_b)
        cut = end_a == end_b
        cuts_a.append(at_a[cut])
        cuts_b.append(at_b[cut])
        at_a, at_b = at_a + (end_a <= end_b), at_b + (end_b <= end_a)
        going = at_a < stop
        if not going.all():
            at_a, at_b, stop = at_a[going], at_b[going], stop[going]
    return tuple(np.concatenate(parts) for parts in (links_a, links_b, cuts_a, cuts_b))


def _written_groups(ids: tuple[np.ndarray, np.ndarray], groups: tuple[np.ndarray, np.ndarray], bounds: tuple[np.ndarray, np.ndarray]) -> list[bytes]:
    """Each text's groups as text: ids of both sides in decimals, as in ``1,2|3;4|5,6``."""
    n_groups = int(groups[0][-1]) + 1
    per_group = [np.bincount(own, minlength=n_groups) for own in groups]
    before = [np.cumsum(own) - own for own in per_group]
    places = np.arange(len(ids[0])) + before[1][groups[0]], np.arange(len(ids[1])) + (before[0] + per_group[0])[groups[1]]
    total = len(ids[0]) + len(ids[1])
    merged, marks = np.zeros(total, np.int64), np.full(total, ord(","), np.uint8)
    for own, place, group, first, mark in zip(ids, places, groups, before, b";|"):
        merged[place] = own
        marks[place[first]] = mark
    digits = np.searchsorted(10 ** np.arange(1, 10), merged, side="right") + 1
    starts = np.cumsum(digits + 1) - digits - 1
    out = np.zeros(int((digits + 1).sum()), np.uint8)
    out[starts] = marks
    for k in range(int(digits.max())):
        own = digits > k
        out[(starts + digits)[own] - k] = 48 + merged[own] // 10**k % 10
    ends = np.append(starts, len(out))[bounds[0] + bounds[1]]
    return [out[a + 1 : b].tobytes() for a, b in zip(ends[:-1], ends[1:])]


def _align(texts: Texts, sides: tuple[Tokens, Tokens]) -> dict:
    """Counts, group digest and linked id pairs of each text of a run."""
    n = len(texts)
    data, pieces = text_pieces(texts)
    distinct, owners = DistinctWords(data, pieces), pieces.owners()
    found = [side.known.ids(distinct) for side in sides]
    text_of = [np.repeat(owners, lengths) for _, lengths in found]
    same = np.diff(texts.offsets) > 0
    for (ids, _), own in zip(found, text_of):
        same[own[ids == LOST]] = False
    flat = [ids[same[own]].astype(np.int64) for (ids, _), own in zip(found, text_of)]
    text_of = [own[same[own]] for own in text_of]
    counts = [np.bincount(own, minlength=n) for own in text_of]
    bounds = [np.concatenate([[0], np.cumsum(own)]) for own in counts]
    totals = {"n_a": counts[0], "n_b": counts[1], "n_groups": np.zeros(n, np.int64), "n_links": np.zeros(n, np.int64)}
    digests, pairs, times, pair_bounds = [""] * n, np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(n + 1, np.int32)
    if len(flat[0]):
        links_a, links_b, *cuts = lockstep(*(np.cumsum(side.lengths[own]) for side, own in zip(sides, flat)), bounds[0])
        groups = []
        for own, cut in zip(flat, cuts):
            last = np.zeros(len(own), np.int64)
            last[cut] = 1
            groups.append(np.cumsum(last) - last)
        totals["n_groups"], totals["n_links"] = (np.bincount(text_of[0][x], minlength=n) for x in (cuts[0], links_a))
        digests = [hashlib.sha256(x).hexdigest() if keep else "" for x, keep in zip(_written_groups(tuple(flat), tuple(groups), tuple(bounds)), same)]
        keys, owners = (flat[0][links_a] << _SHIFT) + flat[1][links_b], text_of[0][links_a]
        order = np.lexsort((keys, owners))
        keys, owners = keys[order], owners[order]
        first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])))
        pairs, times = keys[first], np.diff(np.append(first, len(keys))).astype(np.int32)
        pair_bounds = np.searchsorted(owners[first], np.arange(n + 1)).astype(np.int32)
    return totals | {
        "groups_sha256": digests,
        "pairs": pa.ListArray.from_arrays(pa.array(pair_bounds), pa.array(pairs)),
        "times": pa.ListArray.from_arrays(pa.array(pair_bounds), pa.array(times)),
    }


def align_tokens(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Align two tokenizers' tokens in every whole text, and rate the links by how common they are.

    Reads ``doc_id`` and ``text``; other columns are ignored. ``byte_level_path``
    names a byte-level BPE (A), ``piece_path`` a sentencepiece model (B). One row
    per input row: doc_id, n_a and n_b (tokens), n_groups (parts between shared
    token ends), n_links (token pairs whose bytes overlap), n_best (links whose id
    pair no other pair with the same A id beats in the number of documents that
    link it), count_sum (those numbers over all links) and groups_sha256 (of the
    groups' ids, as ``a1,a2|b1;a3|b2,b3``).

    A null or empty text, and one whose tokens don't give back its bytes after a
    space, has no tokens: zeros and an empty digest. Repeated rows and rows
    without doc_id are documents of their own.
    """
    with open(byte_level_path, encoding="utf-8") as file:
        tokenizer = file.read()
    with open(piece_path, "rb") as file:
        model = file.read()
    name = f"tokens {zlib.crc32(tokenizer.encode())} {zlib.crc32(model)}"

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = kept(name, lambda: (byte_level_tokens(tokenizer), piece_tokens(model)))
        for batch in batches:
            for start, end, texts in runs(batch.column("text")):
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(start, end - start), **_align(texts, sides)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"
    aligned = map_batches(docs.select("doc_id", F.col("text").cast("string").alias("text")), align, schema, keep=name)
    aligned = written(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")

    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    counts = written(counts.withColumn("a", F.shiftright("pair", _SHIFT)), "linked-pairs")
    best = counts.groupBy("a").agg(F.max("documents").alias("most"))
    rated = written(counts.join(best, "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best")), "rated-pairs")
    # At most COMMON_PAIRS pairs can each hold that part of all links, and no other pair has many rows to join.
    often = F.col("documents") > (rated.agg(F.sum("documents")).first()[0] or 0) // COMMON_PAIRS

    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")
    links = links.withColumnRenamed("pairs", "pair")
    common = F.broadcast(rated.where(often))
    others = links.join(common.select("pair"), "pair", "left_anti").join(rated.where(~often), "pair")
    rows = links.join(common, "pair").unionByName(others).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
    )
    return aligned.join(rows, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"),
        "groups_sha256",
    )
