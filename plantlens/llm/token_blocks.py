"""Token ids of a corpus as compressed blocks that can be read one by one.

Ids are cut into blocks of ``BLOCK`` and stored by patched frame of reference:
a block keeps its smallest id and the differences to it, packed with a width
that fits ``PERCENTILE`` % of them; the high bits of the rest go to an
exception list. Blocks are gathered in frames, each one binary value that
starts with the index of its blocks:

======================  =====================================================
int64 x 2               number of ids, number of exceptions
uint32, uint8, uint16   per block: smallest id, width in bits, exceptions
uint32                  per block: where its packed differences start
uint64                  packed differences, ``BLOCK * width / 64`` per block
uint16, uint32          per exception: place in its block, bits over the width
======================  =====================================================

A frame holds whole documents and is a row of a Parquet table, with their
ids and lengths; Spark's committed writes keep the table right when tasks or
executors are lost, on any file system.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlens.llm.known_words import DistinctWords, KnownWords, kept
from plantlens.llm.tables import map_batches
from plantlens.llm.text_arrays import LOWER, Texts, Words, find_words, runs

BLOCK = 512
PERCENTILE = 90

#: Ids after which a frame is closed.
FRAME_IDS = 1 << 17

#: Different words whose ids a process remembers.
KNOWN_WORDS = 1 << 18

#: ASCII punctuation but the apostrophe, which tokenizers may join to letters.
_MARKS = np.isin(np.arange(256), list(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"))

FRAME_SCHEMA = "shard long, frame int, doc_ids array<long>, lengths array<long>, n_ids long, ids binary"


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of ``BLOCK`` values under 2^width as rows of 64-bit words."""
    lanes = values.astype(np.uint64).reshape(len(values), -1, 64)
    out = np.zeros((*lanes.shape[:2], width), np.uint64)
    for k in range(64 if width else 0):
        word, shift = divmod(k * width, 64)
        out[:, :, word] |= lanes[:, :, k] << np.uint64(shift)
        if shift + width > 64:
            out[:, :, word + 1] |= lanes[:, :, k] >> np.uint64(64 - shift)
    return out.reshape(len(values), -1)


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    words = packed.reshape(len(packed), -1, max(width, 1))
    out = np.zeros((len(packed), BLOCK // 64, 64), np.uint64)
    for k in range(64 if width else 0):
        word, shift = divmod(k * width, 64)
        out[:, :, k] = words[:, :, word] >> np.uint64(shift)
        if shift + width > 64:
            out[:, :, k] |= words[:, :, word + 1] << np.uint64(64 - shift)
    return out.reshape(len(packed), BLOCK) & np.uint64((1 << width) - 1)


def encode_ids(ids: np.ndarray) -> bytes:
    """Ids (unsigned 32-bit) as one frame."""
    n = len(ids)
    rows = np.concatenate([ids, np.repeat(ids[-1:], -n % BLOCK)]).astype(np.uint32).reshape(-1, BLOCK)
    least = rows.min(axis=1) if n else np.zeros(0, np.uint32)
    rest = rows - least[:, None]
    rank = BLOCK * PERCENTILE // 100
    fitting = np.partition(rest, rank, axis=1)[:, rank] if n else least
    widths = np.ceil(np.log2(fitting.astype(np.float64) + 1)).astype(np.uint8)
    over = rest >> np.minimum(widths, 31).astype(np.uint32)[:, None]
    over[widths == 32] = 0
    block, place = np.nonzero(over)
    sizes = widths.astype(np.int64) * (BLOCK // 64)
    starts = np.cumsum(sizes) - sizes
    packed = np.zeros(int(sizes.sum()), np.uint64)
    for width in np.unique(widths[widths > 0]):
        own = np.flatnonzero(widths == width)
        low = rest[own].astype(np.uint64) & np.uint64((1 << int(width)) - 1)
        packed[starts[own][:, None] + np.arange(int(width) * (BLOCK // 64))] = _pack(low, int(width))
    parts = [
        np.array([n, len(block)], np.int64),
        least,
        widths,
        np.bincount(block, minlength=len(rows)).astype(np.uint16),
        starts.astype(np.uint32),
        packed,
        place.astype(np.uint16),
        over[block, place].astype(np.uint32),
    ]
    return b"".join(part.tobytes() for part in parts)


def decode_ids(frame: bytes, first: int = 0, end: int | None = None) -> np.ndarray:
    """The ids of a frame, or of its blocks ``first`` to ``end`` only, as unsigned 32-bit values."""
    n, n_over = np.frombuffer(frame, np.int64, 2)
    blocks, at = -(-int(n) // BLOCK), 16

    def take(kind: type, count: int) -> np.ndarray:
        nonlocal at
        part = np.frombuffer(frame, kind, count, at)
        at += part.nbytes
        return part

    least, widths, exceptions, starts = (take(kind, blocks) for kind in (np.uint32, np.uint8, np.uint16, np.uint32))
    packed = take(np.uint64, int(widths.astype(np.int64).sum()) * (BLOCK // 64))
    place, over = take(np.uint16, int(n_over)), take(np.uint32, int(n_over))
    end = blocks if end is None else min(end, blocks)
    rest = np.zeros((end - first, BLOCK), np.uint64)
    for width in np.unique(widths[first:end]):
        own = np.flatnonzero(widths[first:end] == width)
        if width:
            rest[own] = _unpack(packed[starts[first:end][own].astype(np.int64)[:, None] + np.arange(int(width) * (BLOCK // 64))], int(width))
    before = np.concatenate([[0], np.cumsum(exceptions, dtype=np.int64)])
    part = slice(int(before[first]), int(before[end]))
    block = np.repeat(np.arange(end - first), exceptions[first:end])
    rest[block, place[part]] |= over[part].astype(np.uint64) << widths[first:end][block].astype(np.uint64)
    ids = (rest + least[first:end, None]).astype(np.uint32).ravel()
    return ids[: int(n) - first * BLOCK]


class WordEncoder:
    """Token ids of whole texts, encoding each different word once.

    For tokenizers that drop white space and never join what it separates;
    another one is refused.
    """

    def __init__(self, tokenizer: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id = Tokenizer.from_str(tokenizer), end_id
        special = {k: token.content for k, token in self.tokenizer.get_added_tokens_decoder().items() if token.special}
        self.mark = next(((text, k) for k, text in special.items()), ("", -1))
        self.special = [text.lower().encode() for text in special.values()]
        self.folds = self._same("AZ", "az")
        self.splits = all(self._same("a" + chr(k) + "b", "a", chr(k), "b") for k in np.flatnonzero(_MARKS))
        if not all(self._same(f" {white}a{white} b{white}", "a", "b") for white in " \t\n\v\f\r"):
            raise ValueError("the tokenizer keeps white space")
        self.known = KnownWords(self.encode_words, KNOWN_WORDS)

    def _same(self, text: str, *parts: str) -> bool:
        """Whether a text has the ids of its parts, one after another."""
        ids = [self.tokenizer.encode(x, add_special_tokens=False).ids for x in (text, *parts)]
        return ids[0] == [x for part in ids[1:] for x in part]

    def words(self, texts: Texts) -> tuple[np.ndarray, Words]:
        """Bytes and spans to encode: words, without case and punctuation where the tokenizer parts with them too.

        That leaves far fewer different words. Texts that could hold a special
        token are taken as they are.
        """
        lowered = LOWER[texts.data]
        if any(token in lowered.tobytes() for token in self.special):
            return texts.data, find_words(texts)
        data, found = lowered if self.folds else texts.data, find_words(texts)
        if self.splits and len(data) > 1:
            letter, mark = (lowered > 96) & (lowered < 123), _MARKS[lowered]
            between = np.flatnonzero((letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])) + 1
            between = between[~np.isin(between, texts.offsets)]
            starts = np.sort(np.concatenate([found.starts, between]))
            found = Words(starts, np.sort(np.concatenate([found.ends, between])), np.searchsorted(starts, texts.offsets))
        return data, found

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and each word's number of ids.

        Words go through the tokenizer in groups joined by a special token,
        which always stands for itself; that costs less than a call for each.
        """
        mark, mark_id = self.mark
        odd = [k for k, word in enumerate(words) if mark in word] if mark else range(len(words))
        alone = {k: self.tokenizer.encode(words[k], add_special_tokens=False).ids for k in odd}
        if len(alone) == len(words):
            return np.array([x for ids in alone.values() for x in ids], np.uint32), np.array([len(ids) for ids in alone.values()], np.int64)
        joined = [mark.join(["" if k in alone else words[k] for k in range(a, min(a + 64, len(words)))]) + mark for a in range(0, len(words), 64)]
        parts = (self.tokenizer.encode_batch_fast(joined[k : k + 64], add_special_tokens=False) for k in range(0, len(joined), 64))
        ids = np.concatenate([np.array(one.ids, np.uint32) for part in parts for one in part])
        marks = np.flatnonzero(ids == mark_id)
        lengths = np.diff(marks, prepend=-1) - 1
        if alone:
            places = np.repeat(marks[list(alone)], [len(x) for x in alone.values()])
            ids = np.insert(ids, places, [x for own in alone.values() for x in own])
            lengths[list(alone)] = [len(x) for x in alone.values()]
            marks = np.cumsum(lengths + 1) - 1
        return np.delete(ids, marks), lengths

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids with an end id after each text, and each text's number of ids."""
        data, words = self.words(texts)
        ids, lengths = self.known.ids(DistinctWords(data, words))
        ends = np.concatenate([[0], np.cumsum(lengths)])[words.bounds[1:]]
        return np.insert(ids, ends, np.uint32(self.end_id)), np.diff(ends, prepend=0) + 1


def write_token_blocks(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 1) -> None:
    """Encode every text and write the ids in ascending doc_id order as a table of frames at ``path``.

    Reads ``doc_id`` and ``text``; other columns are ignored. ``end_id`` follows
    each document; a null text has that id only. Documents are range-partitioned
    by doc_id, and a shard is what one task writes, named by its first doc_id.
    Rows without doc_id come first; rows that repeat a doc_id stand together in
    any order.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    name = f"words {zlib.crc32(tokenizer.encode())} {end_id}"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept(name, lambda: WordEncoder(tokenizer, end_id))
        shard, frame = None, 0
        held: list[tuple[list, np.ndarray, np.ndarray]] = []

        def close() -> pa.RecordBatch:
            doc_ids = [x for part in held for x in part[0]]
            ids = np.concatenate([part[1] for part in held])
            row = {
                "shard": shard, "frame": frame, "doc_ids": doc_ids,
                "lengths": np.concatenate([part[2] for part in held]).tolist(), "n_ids": len(ids), "ids": encode_ids(ids),
            }
            held.clear()
            return pa.RecordBatch.from_pylist([row], schema=schema)

        schema = pa.schema(
            [("shard", pa.int64()), ("frame", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("ids", pa.binary())]
        )
        for batch in batches:
            for start, end, texts in runs(batch.column("text")):
                doc_ids = batch.column("doc_id").slice(start, end - start).to_pylist()
                shard = next((x for x in doc_ids if x is not None), None) if shard is None else shard
                held.append((doc_ids, *encoder.encode(texts)))
                if sum(len(part[1]) for part in held) >= FRAME_IDS:
                    yield close()
                    frame += 1
        if held:
            yield close()

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    map_batches(texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id"), encode, FRAME_SCHEMA, keep=name).write.parquet(path)


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Each document of a table of frames: doc_id, start (ids before it in the corpus), n_tokens and ids_crc32.

    The check sum covers the document's ids as little-endian unsigned 32-bit
    values.
    """
    frames = spark.read.schema(FRAME_SCHEMA).parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, ends = decode_ids(row["ids"]).astype("<u4"), np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.record_batch(
                    {
                        "shard": pa.array([row["shard"]] * len(ends), pa.int64()),
                        "frame": pa.array([row["frame"]] * len(ends), pa.int32()),
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "within": starts,
                        "n_tokens": pa.array(row["lengths"], pa.int64()),
                        "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64()),
                    }
                )

    shards = frames.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    shards = shards.select("shard", (F.sum("n").over(Window.orderBy(F.col("shard").asc_nulls_first())) - F.col("n")).alias("shard_start"))
    own = Window.partitionBy("shard").orderBy("frame")
    offsets = frames.select("shard", "frame", (F.sum("n_ids").over(own) - F.col("n_ids")).alias("frame_start"))
    offsets = offsets.join(shards, offsets["shard"].eqNullSafe(shards["shard"])).select(
        offsets["shard"], "frame", (F.col("shard_start") + F.col("frame_start")).alias("frame_start")
    )
    found = map_batches(frames, decode, "shard long, frame int, doc_id long, within long, n_tokens long, ids_crc32 long")
    same = found["shard"].eqNullSafe(offsets["shard"]) & (found["frame"] == offsets["frame"])
    return found.join(offsets, same).select("doc_id", (F.col("frame_start") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
