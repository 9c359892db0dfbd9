"""The n-gram join against comparing all pairs, with lists and clusters small enough to be dealt into blocks."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from plantlens.llm import ngram_join
from plantlens.llm.group_links import group_links
from plantlens.llm.ngram_join import ngram_links
from plantlens.llm.text_arrays import runs

SCHEMA = "doc_id long, text string, size int, group string"


def prose(seed: int, n: int) -> list[str]:
    """Made-up words for the tests."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdehinorst", k=rng.randint(2, 7))) for _ in range(n)]


def ngrams(text: str | None) -> set[tuple[str, ...]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def groups_by_all_pairs(rows: list[tuple[int | None, str | None]], percent: int) -> dict[int, int]:
    """The smallest doc_id reachable from each, comparing every pair; rows with one doc_id are one document."""
    sets = [(k, ngrams(text)) for k, text in rows if k is not None]
    least = {k: k for k, _ in sets}
    links = [(a, b) for a, x in sets for b, y in sets if x and y and 100 * len(x & y) >= percent * len(x | y)]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None]]:
    rng, passage, found = random.Random(5), prose(1, 60), []
    found += [(0, None), (1, ""), (2, " \n"), (3, "One two"), (4, "one TWO"), (None, "one two"), (5, "É é")]
    for family in range(6):  # texts around the limit: each differs from its base in up to 12 places
        base = prose(100 + family, 150 + 40 * family)
        for k in range(14):
            own = list(base)
            for place in rng.sample(range(len(own)), k % 7 * 2):
                own[place] = "other"
            found.append((1000 + 100 * family + k, " ".join(own)))
    found += [(200 + k, " ".join(passage + prose(300 + k, rng.randint(0, 25)))) for k in range(60)]
    found += [(400 + k, " ".join(passage)) for k in range(20)]
    found += [(500, " ".join(prose(7, 30000))), (501, " ".join(prose(7, 29000))), (502, "ab " * 500)]
    return found + [(600, found[10][1]), (600, found[30][1]), (601, "one line"), (601, "one line")]


@pytest.mark.parametrize("limits", [None, (8, 4000)])
@pytest.mark.parametrize("percent", [80, 60])
def test_groups_match_all_pairs(spark, rows, limits, percent, monkeypatch):
    if limits:  # nearly every list and cluster is dealt into blocks
        monkeypatch.setattr(ngram_join, "LIST_LIMIT", limits[0])
        monkeypatch.setattr(ngram_join, "SKETCH_LIMIT", limits[0])
        monkeypatch.setattr(ngram_join, "CLUSTER_LIMIT", limits[1] // 6)
    docs = spark.createDataFrame([(k, text, 1, None) for k, text in rows], SCHEMA).repartition(5)
    found = ngram_links(docs, percent).collect()
    expected = groups_by_all_pairs(rows, percent)
    assert len(found) == len(rows)
    assert {row["doc_id"]: row["component_id"] for row in found} == {**expected, None: None}
    sizes = sorted((str(k), len(ngrams(text))) for k, text in rows)
    assert sorted((str(row["doc_id"]), row["n_shingles"]) for row in found) == sizes


def test_no_rows(spark):
    assert ngram_links(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.fixture
def compared(monkeypatch) -> dict[str, int]:
    """The number of rows that each step compares."""
    found = {}

    def counted(rows, solve, limit, label):
        found[label] = rows.count()
        return group_links(rows, solve, limit, label)

    monkeypatch.setattr(ngram_join, "group_links", counted)
    return found


def test_only_ngrams_in_several_texts_are_compared(spark, compared):
    texts = [" ".join(prose(900 + k, 300)) for k in range(20)]
    docs = spark.createDataFrame([(k, text, 1, None) for k, text in enumerate([*texts, texts[0] + " more"])], SCHEMA)
    assert sorted(row["component_id"] for row in ngram_links(docs).collect()) == [0, *range(20)]
    assert 0 < compared["ngram-lists"] <= 2 * 61  # both prefixes of the one pair, not those of all texts
    assert compared["ngram-texts"] == 2


def test_fine_ranges_tell_long_texts_apart():
    ((_, _, texts),) = runs(pa.array([" ".join(prose(1, 300) + prose(950 + k, 3000)) for k in range(2)]))
    hashes, bounds = ngram_join.ngram_sets(texts)
    size = np.diff(bounds).astype(np.int64)
    for n, first in ((ngram_join.RANGES, [0, 0]), (ngram_join.FINE_RANGES, [0, 1])):
        batch = pa.record_batch({"size": size, "left": size, "ranges": ngram_join._range_counts(hashes, bounds, n)})
        assert ngram_join._similar_members(80, n)(batch, np.array([0, 2])).tolist() == first
