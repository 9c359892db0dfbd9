"""Near-duplicate texts by an inverted join over MinHash signature coordinates.

A text is the set of its distinct five-word shingles. Two texts are linked if
the shared part of their sets is at least ``similarity`` of the union. The
search runs in three steps:

1. *Signatures.* Each set gets ``COORDINATES`` MinHash values. Texts with
   equal sets are one class and go on as one representative.
2. *Inverted join.* Two sets that agree in ``MATCHES`` coordinates must agree
   in one of the first ``COORDINATES - MATCHES + 1``, so only those are posted,
   under their (coordinate, value) pair. Within a posting list, collisions are
   counted over the whole signature; members that the list's largest group
   already holds are skipped, for they can add nothing to it. Groups that
   agree often enough become candidate clusters. A pair at the similarity
   limit agrees in 24 of 32 coordinates on average and in fewer than 14 about
   four times in 100,000.
3. *Confirmation.* Each text of a cluster moves once, to its cluster, where
   links are decided on the full shingle sets.

Long posting lists and large clusters are dealt out in blocks, so no task gets
a whole hot group, and copies are visited once. A long list of texts that have
little more in common than its value, a boilerplate passage for example, is
posted again under one more coordinate: a pair that agrees in enough
coordinates also agrees in a second one, so the work grows with the list and
not with its square.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlens.llm.components import connected_components
from plantlens.llm.group_links import Solver, group_links
from plantlens.llm.tables import group_bounds, map_batches, small_side, written
from plantlens.llm.text_arrays import LOWER, draws, find_words, hash_words, mix, runs, shingle_hashes, texts_of

SHINGLE_WORDS = 5
COORDINATES = 32
MATCHES = 14
POSTED = COORDINATES - MATCHES + 1

#: Members of one block of a posting list, and characters of one block of a cluster.
LIST_BLOCK = 4096
CLUSTER_BLOCK = 12 << 20


def _distinct_shingles(texts) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in ascending order, and where each text's begin."""
    data = LOWER[texts.data]
    words = find_words(texts)
    hashes, owners = shingle_hashes(hash_words(data, words), words, SHINGLE_WORDS)
    order = np.argsort(hashes)
    order = order[np.argsort(owners[order], kind="stable")]
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[new], np.searchsorted(owners[new], np.arange(len(texts) + 1))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors, salts = draws(COORDINATES, 4) | np.uint64(1), draws(COORDINATES, 5)
    for batch in batches:
        for start, end, texts in runs(batch.column("text")):
            hashes, bounds = _distinct_shingles(texts)
            n = np.diff(bounds)
            full = np.flatnonzero(n)
            least = np.zeros((len(n), COORDINATES), np.uint64)
            prints = np.zeros((len(n), 2), np.uint64)
            if len(full):
                with np.errstate(over="ignore"):
                    for k in range(COORDINATES):
                        ranks = (hashes ^ salts[k]) * factors[k]
                        ranks ^= ranks >> np.uint64(32)
                        least[full, k] = np.minimum.reduceat(ranks * factors[k - 1], bounds[full])
                    for k in range(2):
                        prints[full, k] = np.add.reduceat(mix(hashes ^ salts[k]), bounds[full])
            posted = mix(least[:, :POSTED] + salts[:POSTED]).view(np.int64)
            match = mix(least).astype(np.uint8)
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id").slice(start, end - start),
                    "n_shingles": n.astype(np.int64),
                    "print_a": prints[:, 0].view(np.int64),
                    "print_b": prints[:, 1].view(np.int64),
                    "posted": pa.FixedSizeListArray.from_arrays(pa.array(posted.ravel()), POSTED).cast(pa.list_(pa.int64())),
                    "signature": pa.array([row.tobytes() for row in match], pa.binary()),
                }
            )


def spanning_labels(n: int, near: Callable[[int], np.ndarray]) -> np.ndarray:
    """Component labels of ``n`` members, where ``near(i)`` is a mask of the members linked with i.

    Asks only for members outside the largest component found so far: a link
    between two components always has such an end.
    """
    labels, asked, largest = np.arange(n), np.zeros(n, dtype=bool), 0
    while True:
        left = np.flatnonzero(~asked & (labels != largest))
        if not len(left):
            return labels
        for i in left:
            asked[i] = True
            met = np.unique(labels[near(i)])
            if len(met) > 1 or len(met) == 1 and met[0] != labels[i]:
                met = np.union1d(met, labels[i])
                labels[np.isin(labels, met)] = met[0]
                largest = int(np.bincount(labels).argmax())
                break


def _first_places(labels: np.ndarray) -> np.ndarray:
    """The first place at which each member's label occurs."""
    _, first, which = np.unique(labels, return_index=True, return_inverse=True)
    return first[which]


def _matching_members(batch: pa.RecordBatch, bounds: np.ndarray) -> np.ndarray:
    """A solver for posting lists: joins texts whose signatures agree often enough."""
    sizes, n = np.diff(bounds), batch.num_rows
    column = batch.column("signature")
    begin = np.frombuffer(column.buffers()[1], np.int32)[column.offset]
    signatures = np.frombuffer(column.buffers()[2], np.uint8)[begin : begin + n * COORDINATES].reshape(-1, COORDINATES)
    first, roots = np.repeat(bounds[:-1], sizes), np.arange(n)
    many = np.flatnonzero(np.repeat(sizes, sizes) > 1)
    if not len(many):
        return roots
    like = np.ones(n, dtype=bool)
    like[many] = (signatures[many] == signatures[first[many]]).sum(1) >= MATCHES
    done = np.logical_and.reduceat(like, bounds[:-1])
    roots[like] = first[like]
    for g in np.flatnonzero(~done & (sizes > 2)):
        own = signatures[bounds[g] : bounds[g + 1]]
        labels = spanning_labels(len(own), lambda i, own=own: (own == own[i]).sum(1) >= MATCHES)
        roots[bounds[g] : bounds[g + 1]] = bounds[g] + _first_places(labels)
    return roots


def _by_next_coordinate(posts: DataFrame) -> DataFrame:
    """Posts under one coordinate more than before, always a later one.

    The coordinates in which two texts agree, in ascending order, end so that
    enough are left: the k-th is at most ``COORDINATES - MATCHES + k``.
    """
    later = posts.withColumn("next", F.explode(F.sequence(F.col("last") + 1, F.col("depth") + POSTED - 1)))
    group = F.xxhash64("group", "next", F.expr("substring(signature, next + 1, 1)"))
    return later.select(group.alias("group"), "doc_id", "weight", "signature", F.col("next").alias("last"), (F.col("depth") + 1).alias("depth"))


def _confirmed_members(percent: int) -> Solver:
    """A solver for clusters: joins texts whose full shingle sets share enough."""

    def linked(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        n, sizes = len(bounds) - 1, np.diff(bounds)
        owners = np.repeat(np.arange(n), sizes)
        order = np.argsort(hashes, kind="stable")
        ranked = hashes[order]
        lists = group_bounds(ranked)
        number = np.empty(len(hashes), np.int64)
        number[order] = np.repeat(np.arange(len(lists) - 1), np.diff(lists))
        members = owners[order]

        def near(i: int) -> np.ndarray:
            own = number[bounds[i] : bounds[i + 1]]
            starts, lengths = lists[own], lists[own + 1] - lists[own]
            places = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(int(lengths.sum()))
            shared = np.bincount(members[places], minlength=n)
            return (100 * shared >= percent * (sizes + sizes[i] - shared)) & (shared > 0)

        return spanning_labels(n, near)

    def solve(batch: pa.RecordBatch, bounds: np.ndarray) -> np.ndarray:
        roots = np.arange(batch.num_rows)
        for start, end in zip(bounds[:-1], bounds[1:]):
            if end - start > 1:
                parts = [_distinct_shingles(texts) for _, _, texts in runs(batch.column("text").slice(start, end - start))]
                sizes = np.concatenate([np.diff(own) for _, own in parts])
                labels = linked(np.concatenate([hashes for hashes, _ in parts]), np.concatenate([[0], np.cumsum(sizes)]))
                roots[start:end] = start + _first_places(labels)
        return roots

    return solve


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group texts whose shingle sets share at least ``percent`` % of their union.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: doc_id, n_shingles, component_id (the smallest doc_id that
    links lead to, itself included) and kept (true for that document).

    A null or blank text has no shingles and is linked with nothing. A row
    without doc_id is linked with nothing either: its component_id is null and
    it is kept. Rows that repeat a doc_id are one document with several texts.
    """
    signed = written(
        map_batches(
            docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")),
            _signatures,
            "doc_id long, n_shingles long, print_a long, print_b long, posted array<long>, signature binary",
        ),
        "signatures",
    )
    prints = ["print_a", "print_b", "n_shingles"]
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    classes = written(usable.groupBy(*prints).agg(F.min("doc_id").alias("representative")), "classes")

    # The texts of a repeated id belong to one document, so their classes are linked.
    several = usable.select("doc_id", *prints).distinct().groupBy("doc_id").count().where("count > 1").select("doc_id")
    several = written(several, "repeated-ids")
    repeated = usable.join(small_side(several), "doc_id").join(classes, prints).select(F.col("representative").alias("a"), F.col("doc_id").alias("b"))

    representatives = classes.select(F.col("representative").alias("doc_id")).distinct()
    members = usable.join(representatives, "doc_id", "left_semi")
    posts = members.select(F.posexplode("posted").alias("last", "group"), "doc_id", F.lit(1).cast("long").alias("weight"), "signature")
    posts = posts.select("group", "doc_id", "weight", "signature", "last", F.lit(1).alias("depth"))
    posts = written(posts, "posts")
    candidates = group_links(posts, _matching_members, LIST_BLOCK, "lists", _by_next_coordinate)
    clusters = connected_components(candidates, "clusters")
    clusters = clusters.unionByName(clusters.select(F.col("component").alias("node"), "component")).distinct()
    clusters = written(clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("group")), "clusters")

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.join(small_side(clusters), "doc_id").select("group", "doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("weight"), "text")
    confirmed = group_links(texts, _confirmed_members(percent), CLUSTER_BLOCK, "texts")
    components = connected_components(confirmed.unionByName(repeated)).withColumnRenamed("node", "representative")

    class_of = classes.join(components, "representative", "left").select(
        *prints, F.coalesce("component", "representative").alias("component")
    )
    component = F.coalesce("component", "doc_id")
    return signed.join(class_of, prints, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )
