"""Texts whose n-gram sets overlap, by a join on their rarest n-grams.

A text is the set of its distinct word n-grams, ordered from rare to frequent
over the whole corpus. Two sets that share enough n-grams must share one among
the first few of each in that order, so only those prefixes are joined. Pairs
that meet there pass three filters before anything is read again:

* length: the smaller set must be large enough for the share asked for;
* position: what is left of both sets after the shared n-gram must suffice;
* suffix: the sets are counted in ``RANGES`` fixed ranges of n-grams, and the
  differences of these counts bound from below how many n-grams only one has.

So few ranges tell long texts apart badly. What passes forms clusters, whose
members are compared once more in ``FINE_RANGES`` ranges. The clusters that are
left have their texts read once more and compared on
their full sets, each pair at most once and never two texts already joined.

Most n-grams of a prefix are in no other one. They are dropped after a single
shuffle of narrow rows; only the shared ones get what the filters read.

Rarity is counted in ``BUCKETS`` buckets of n-grams. Any one order for all
texts gives the same result; the buckets keep n-grams that are frequent enough
to make long lists at the end, with a table that doesn't grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantlens.llm.components import connected_components
from plantlens.llm.group_links import group_links
from plantlens.llm.near_duplicates import spanning_labels
from plantlens.llm.tables import BROADCAST_ROWS, group_bounds, map_batches, small_side, written
from plantlens.llm.text_arrays import LOWER, Texts, draws, find_words, hash_words, mix, runs, shingle_hashes

NGRAM_WORDS = 5
BUCKETS = 1 << 18
SLICE = 1 << 12
RANGES = 32
FINE_RANGES = 1024

#: Members of one unit of a list of texts with a common n-gram and of a cluster compared by ranges, and n-grams of one unit of a cluster.
LIST_LIMIT = 8192
SKETCH_LIMIT = 1 << 12
CLUSTER_LIMIT = 1 << 21


def ngram_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-gram hashes in ascending order, and where each text's begin."""
    data = LOWER[texts.data]
    words = find_words(texts)
    hashes, owners = shingle_hashes(hash_words(data, words), words, NGRAM_WORDS)
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[new], np.searchsorted(owners[new], np.arange(len(texts) + 1))


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(BUCKETS)).astype(np.int64)


def _range_counts(hashes: np.ndarray, bounds: np.ndarray, ranges: int) -> pa.Array:
    """Each set's number of n-grams, 255 at most, in equal ranges of their hashes, whose number is a power of two."""
    n = len(bounds) - 1
    # The range is taken from other bits than the bucket, so both vary independently.
    places = np.repeat(np.arange(n), np.diff(bounds)) * ranges + (hashes >> np.uint64(65 - ranges.bit_length())).astype(np.int64)
    counts = np.minimum(np.bincount(places, minlength=n * ranges), 255).astype(np.uint8).reshape(n, ranges)
    return pa.array([row.tobytes() for row in counts], pa.binary())


def _fine_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, texts in runs(batch.column("text")):
            hashes, bounds = ngram_sets(texts)
            size = np.diff(bounds).astype(np.int64)
            own = {name: batch.column(name).slice(start, end - start) for name in ("group", "doc_id")}
            yield pa.record_batch(own | {"weight": np.ones_like(size), "size": size, "left": size, "ranges": _range_counts(hashes, bounds, FINE_RANGES)})


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, two check sums and counts by range of each text's set, then the task's number of n-grams per bucket.

    The numbers come in rows of their own, ``SLICE`` buckets in each, with the slice for a doc_id.
    """
    salts, counts = draws(2, 6), np.zeros(BUCKETS, np.uint32)
    for batch in batches:
        for start, end, texts in runs(batch.column("text")):
            hashes, bounds = ngram_sets(texts)
            counts += np.bincount(_bucket(hashes), minlength=BUCKETS).astype(np.uint32)
            sizes, prints = np.diff(bounds), np.zeros((2, end - start), np.uint64)
            full = np.flatnonzero(sizes)
            for k in range(2 if len(full) else 0):
                prints[k, full] = np.add.reduceat(mix(hashes ^ salts[k]), bounds[full])
            own = {"doc_id": batch.column("doc_id").slice(start, end - start), "size": sizes.astype(np.int64)}
            own |= {"print_a": prints[0].view(np.int64), "print_b": prints[1].view(np.int64)}
            own["ranges"] = _range_counts(hashes, bounds, RANGES)
            yield pa.record_batch(own | {"counts": pa.nulls(end - start, pa.binary())})
    if counts.any():
        slices = counts.reshape(-1, SLICE)
        none = {name: pa.nulls(len(slices), pa.int64()) for name in ("size", "print_a", "print_b")}
        none["ranges"] = pa.nulls(len(slices), pa.binary())
        yield pa.record_batch({"doc_id": np.arange(len(slices)), **none, "counts": pa.array([part.tobytes() for part in slices], pa.binary())})


def _bucket_counts(parts: DataFrame) -> np.ndarray:
    """The number of n-grams in each bucket over all tasks, a table of fixed size."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("doc_id").to_pylist(), batch.column("counts").to_pylist()):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts, np.uint32).astype(np.int64)
        yield pa.record_batch({"doc_id": pa.array(list(totals), pa.int64()), "counts": pa.array([x.tobytes() for x in totals.values()], pa.binary())})

    counts = np.zeros((BUCKETS // SLICE, SLICE), np.int64)
    for row in map_batches(parts.select("doc_id", "counts").repartition("doc_id"), add, "doc_id long, counts binary").collect():
        counts[row["doc_id"]] = np.frombuffer(row["counts"], np.int64)
    return counts.ravel()


def _similar_members(percent: int, n_ranges: int):
    """A solver for texts that may be alike: joins those that pass all three filters."""

    def solve(batch: pa.RecordBatch, bounds: np.ndarray) -> np.ndarray:
        sizes, left = batch.column("size").to_numpy(), batch.column("left").to_numpy()
        column = batch.column("ranges")
        begin = np.frombuffer(column.buffers()[1], np.int32)[column.offset]
        ranges = np.frombuffer(column.buffers()[2], np.uint8)[begin : begin + len(sizes) * n_ranges].reshape(-1, n_ranges)

        def near(one: np.ndarray | int, others: np.ndarray) -> np.ndarray:
            both = sizes[one] + sizes[others]
            shared = -(-percent * both // (100 + percent))
            fits = (np.minimum(sizes[one], sizes[others]) >= shared) & (np.minimum(left[one], left[others]) >= shared)
            some = np.flatnonzero(fits)
            fits[some] = differences(ranges[one if np.isscalar(one) else one[some]], ranges[others[some]]) <= (both - 2 * shared)[some]
            return fits

        counts = np.diff(bounds)
        first, roots = np.repeat(bounds[:-1], counts), np.arange(len(sizes))
        many = np.flatnonzero(np.repeat(counts, counts) > 1)
        if not len(many):
            return roots
        like = np.ones(len(sizes), dtype=bool)
        like[many] = (many == first[many]) | near(first[many], many)
        done = np.logical_and.reduceat(like, bounds[:-1])
        roots[like] = first[like]
        for g in np.flatnonzero(~done & (counts > 2)):
            own = np.arange(bounds[g], bounds[g + 1])
            roots[own] = bounds[g] + first_of_label(spanning_labels(len(own), lambda i, own=own: near(own[i], own)))
        return roots

    return solve


def differences(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The sum of absolute differences between rows of bytes."""
    return (np.maximum(one, others) - np.minimum(one, others)).sum(axis=1, dtype=np.int64)


def first_of_label(labels: np.ndarray) -> np.ndarray:
    """The first place at which each member's label occurs."""
    _, first, which = np.unique(labels, return_index=True, return_inverse=True)
    return first[which]


def _confirmed_members(percent: int):
    """A solver for clusters: joins the texts whose full sets share enough."""

    def labels_of(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        n, sizes = len(bounds) - 1, np.diff(bounds)
        order = np.argsort(hashes, kind="stable")
        lists = group_bounds(hashes[order])
        which = np.empty(len(hashes), np.int64)
        which[order] = np.repeat(np.arange(len(lists) - 1), np.diff(lists))
        members = np.repeat(np.arange(n), sizes)[order]

        def near(i: int) -> np.ndarray:
            own = which[bounds[i] : bounds[i + 1]]
            starts, lengths = lists[own], lists[own + 1] - lists[own]
            places = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(int(lengths.sum()))
            shared = np.bincount(members[places], minlength=n)
            return (100 * shared >= percent * (sizes + sizes[i] - shared)) & (shared > 0)

        return first_of_label(spanning_labels(n, near))

    def solve(batch: pa.RecordBatch, bounds: np.ndarray) -> np.ndarray:
        roots = np.arange(batch.num_rows)
        for start, end in zip(bounds[:-1], bounds[1:]):
            if end - start > 1:
                parts = [ngram_sets(texts) for _, _, texts in runs(batch.column("text").slice(start, end - start))]
                sizes = np.concatenate([np.diff(own) for _, own in parts])
                roots[start:end] = start + labels_of(np.concatenate([hashes for hashes, _ in parts]), np.concatenate([[0], np.cumsum(sizes)]))
        return roots

    return solve


def _shared_ngrams(prefixed: DataFrame, sets: DataFrame) -> DataFrame:
    """A row for each n-gram of a prefix that other rows have as well, with what the filters read of its text's set.

    ``prefixed`` has doc_id, size and prefix, ``sets`` doc_id, size and ranges.
    """
    posts = prefixed.select(F.posexplode("prefix").alias("place", "group"), "doc_id", "size")
    shared = posts.withColumn("posts", F.count("*").over(Window.partitionBy("group"))).where("posts > 1")
    left = (F.col("size") - F.col("place")).alias("left")
    return shared.join(sets.distinct(), ["doc_id", "size"]).select("group", "doc_id", F.lit(1).cast("long").alias("weight"), "size", left, "ranges")


def _clusters(links: DataFrame) -> DataFrame:
    """The members of each component of ``links``, under the component as their group."""
    found = connected_components(links, "ngram-clusters")
    found = found.unionByName(found.select(F.col("component").alias("node"), "component")).distinct()
    return written(found.select(F.col("node").alias("doc_id"), F.col("component").alias("group")), "ngram-clusters")


def _members(texts: DataFrame, clusters: DataFrame) -> DataFrame:
    # Two longs a row make a narrow table; texts are shuffled for the join only if it's really large.
    return texts.join(small_side(clusters, 4 * BROADCAST_ROWS), "doc_id").select("group", "doc_id", "text")


def ngram_links(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group texts whose word n-gram sets share at least ``percent`` % of their union.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: doc_id, n_shingles (the set's size) and component_id, the
    smallest doc_id that links lead to, itself included.

    A text of fewer than five words has one n-gram, all its words; a null or
    blank text has none and is linked with nothing. A row without doc_id is
    linked with nothing and has no component_id. Rows that repeat a doc_id are
    one document with several texts.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = written(map_batches(texts, _describe, "doc_id long, size long, print_a long, print_b long, ranges binary, counts binary"), "ngram-sets")
    counts = _bucket_counts(described.where("counts is not null"))
    described = described.where("counts is null").drop("counts")

    prints = ["print_a", "print_b", "size"]
    usable = described.where("size > 0 and doc_id is not null")
    classes = written(usable.groupBy(*prints).agg(F.min("doc_id").alias("class")), "ngram-classes")
    several = usable.select("doc_id", *prints).distinct().groupBy("doc_id").count().where("count > 1").select("doc_id")
    several = written(several, "ngram-repeated-ids")
    repeated = usable.join(small_side(several), "doc_id").join(classes, prints).select(F.col("class").alias("a"), F.col("doc_id").alias("b"))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, own in runs(batch.column("text")):
                hashes, bounds = ngram_sets(own)
                sizes = np.diff(bounds)
                owners = np.repeat(np.arange(len(sizes)), sizes)
                order = np.lexsort((hashes, counts[_bucket(hashes)], owners))
                place = np.arange(len(hashes)) - np.repeat(bounds[:-1], sizes)
                kept = place < np.repeat(sizes - -(-percent * sizes // 100) + 1, sizes)
                ends = np.concatenate([[0], np.cumsum(np.bincount(owners[kept], minlength=len(sizes)))]).astype(np.int32)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(start, end - start),
                        "size": sizes.astype(np.int64),
                        "prefix": pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[order][kept].view(np.int64))),
                    }
                )

    single = classes.select(F.col("class").alias("doc_id"))
    prefixed = map_batches(texts, prefixes, "doc_id long, size long, prefix array<long>").join(single, "doc_id", "left_semi")
    lists = written(_shared_ngrams(prefixed, usable.select("doc_id", "size", "ranges")), "ngram-posts")
    candidates = group_links(lists, _similar_members(percent, RANGES), LIST_LIMIT, "ngram-lists")

    coarse = _members(texts, _clusters(candidates))
    sketches = written(map_batches(coarse, _fine_ranges, "group long, doc_id long, weight long, size long, left long, ranges binary"), "ngram-sketches")
    alike = group_links(sketches, _similar_members(percent, FINE_RANGES), SKETCH_LIMIT, "ngram-alike")
    members = _members(texts, _clusters(alike)).withColumn("weight", F.coalesce(F.length("text"), F.lit(0)).cast("long"))
    confirmed = group_links(written(members, "ngram-members"), _confirmed_members(percent), 6 * CLUSTER_LIMIT, "ngram-texts")
    components = connected_components(confirmed.unionByName(repeated), "ngram-components").withColumnRenamed("node", "class")

    component_of = classes.join(components, "class", "left").select(*prints, F.coalesce("component", "class").alias("component"))
    return described.join(component_of, prints, "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    )
