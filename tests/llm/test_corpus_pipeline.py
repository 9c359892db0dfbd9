"""The corpus pipeline over small made-up documents."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string"


def prose(seed: int, n: int, letters: str = "abcdehinorst") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def test_rows_without_or_with_shared_doc_id_are_judged_by_themselves(spark, tmp_path):
    passage = prose(1, 40)
    ids = [*range(20), None, None, None, 30, 30, 31, 31, -5, 1 << 62]
    rows = [(doc_id, prose(100 + k, 60), "xx", "web") for k, doc_id in enumerate(ids)]
    # One of two texts named 31, and one without a name, hold a benchmark passage; another is a copy.
    rows += [(31, passage, "xx", "web"), (None, passage + " " + prose(2, 20), "xx", "web"), (None, rows[0][1], "xx", "web")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert Counter(row.doc_id for row in found) == Counter(ids)
    places = sorted((row.start, row.n_tokens) for row in found)
    assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))


def test_texts_in_several_learned_languages_are_kept(spark):
    # Made-up languages, told apart by their letters.
    alphabets = {"xa": "abcde", "xb": "fghij", "xc": "klmno"}
    rows = [(100 * n + k, prose(100 * n + k, 40, own), name, "web") for n, (name, own) in enumerate(alphabets.items()) for k in range(60)]
    rows += [(1000, " ".join(prose(7, 30, own) for own in alphabets.values()), None, "web"), (1001, "12 !", None, "web")]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert {row.doc_id for row in kept.collect()} == {row[0] for row in rows} - {1001}
