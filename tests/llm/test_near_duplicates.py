"""Near duplicates in long posting lists, with repeated ids and close to the similarity limit."""

from __future__ import annotations

import random

import numpy as np
import pytest

from plantlens.llm import near_duplicates as N
from plantlens.llm.group_links import group_links


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdehinorst", k=8)) for _ in range(n)]


def test_texts_of_a_repeated_id_are_one_document(spark):
    rng = random.Random(1)
    a, b = (" ".join(words(rng, 30)) for _ in range(2))
    rows = N.near_duplicates(spark.createDataFrame([(2, a), (3, b), (5, a), (5, b), (6, None)], "doc_id long, text string")).collect()
    assert sorted((row.doc_id, row.component_id, row.kept) for row in rows) == [(2, 2, True), (3, 2, False), (5, 2, False), (5, 2, False), (6, 6, True)]


def test_pairs_at_the_similarity_limit_are_found(spark):
    """Of 200 pairs with 75 to 78 % of their shingles in common, at least nine in ten are linked."""
    rng, rows = random.Random(2), []
    for k in range(200):
        text = words(rng, 244)
        end = 34 - k % 5
        rows += [(2 * k, " ".join(text[:-end])), (2 * k + 1, " ".join(text[end:]))]
    found = N.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    shared = [(240 - 2 * (34 - k % 5)) / 240 for k in range(200)]
    expected = sum(s >= 0.75 for s in shared)
    linked = found.where("not kept").count()
    assert 0 < expected and 0.9 * expected <= linked <= expected


@pytest.mark.parametrize("copies", [0, 300])
def test_work_on_a_boilerplate_value_grows_with_its_texts(spark, copies):
    """One value that all signatures share: pairs are found although only a few texts meet, however long the list."""
    rng, visited = np.random.default_rng(3), []
    signatures = rng.integers(0, 256, (4000, N.COORDINATES), np.uint8)
    signatures[:, 0] = 7
    signatures[:copies] = signatures[0]
    pairs = [(1000 + 2 * k, 1001 + 2 * k) for k in range(200)]
    for a, b in pairs:
        agree = rng.choice(np.arange(1, N.COORDINATES), N.MATCHES - 1, replace=False)
        signatures[b, agree] = signatures[a, agree]
    rows = [(1, k, 1, bytes(s), 0, 1) for k, s in enumerate(signatures)]
    posts = spark.createDataFrame(rows, "group long, doc_id long, weight long, signature binary, last int, depth int")

    def split(rows):
        finer = N._by_next_coordinate(rows)
        visited.append(finer.count())
        return finer

    found = {frozenset(row) for row in group_links(posts, N._matching_members, 64, "lists", split).collect()}
    assert {frozenset(pair) for pair in pairs} <= found
    assert {frozenset((0, k)) for k in range(1, copies)} <= found
    assert all((signatures[a] == signatures[b]).sum() >= N.MATCHES for a, b in found)
    assert visited == [N.POSTED * len(rows)]
