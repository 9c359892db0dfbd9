"""Corpus operators against brute-force versions and round trips on small made-up texts."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantlens.llm import decontamination
from plantlens.llm.chat_windows import chat_windows, read_chat_windows
from plantlens.llm.components import connected_components
from plantlens.llm.decontamination import contamination
from plantlens.llm.language_tagger import languages
from plantlens.llm.license_scan import TEMPLATES, license_scan
from plantlens.llm.near_duplicates import near_duplicates
from plantlens.llm.quality_model import quality_scores
from plantlens.llm.repetition import text_repetition
from plantlens.llm.source_mix import min_cost_flow, mix_sources, source_targets
from plantlens.llm.token_blocks import decode_ids, encode_ids, read_token_blocks, write_token_blocks
from plantlens.llm.token_counts import token_counts

DATA_DIR = os.environ["TEST_DATA_DIR"]
SCHEMA = "doc_id long, text string, lang string, source string, unit int, node int"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdehinorst", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base, passage = prose(1, 120), prose(2, 60)
    found = {0: None, 1: "", 2: " \n\t ", 3: "one", 4: "one", 5: base, 6: base, 7: base.upper(), 8: base + " more words here"}
    found |= {10 + k: " ".join(w for i, w in enumerate(base.split()) if i % 40 != k) for k in range(12)}
    found |= {30 + k: passage + " " + prose(50 + k, 80) for k in range(6)}
    found |= {40: prose(3, 30000), 41: "ab " * 400, 42: "x" * 30000, 43: "line one\nline one\n\nMIT License, Apache license\n###"}
    return found | {44: "<|endoftext|> <s> é́ ▁▁ 日本語   \U0001f600\r\n\x00", 45: prose(4, 40) + "\n" + prose(4, 40)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with two extra columns whose names operators use inside."""
    return spark.createDataFrame([(k, text, None, None, 1, 2) for k, text in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_duplicates_match_all_pairs(docs, texts, none):
    def shingles(text):
        own = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()

    sets, parent = {k: shingles(text) for k, text in texts.items()}, {k: k for k in texts}

    def root(k):
        return k if parent[k] == k else root(parent[k])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    found = {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in near_duplicates(docs).collect()}
    assert found == {k: (len(sets[k]), root(k), root(k) == k) for k in texts}
    assert near_duplicates(none).count() == 0


def test_near_duplicates_keep_rows_without_id(spark):
    rows = near_duplicates(spark.createDataFrame([(None, "a b"), (None, "a b"), (1, "a b")], "doc_id long, text string")).collect()
    assert sorted((row.doc_id is None, row.component_id, row.kept) for row in rows if row.doc_id) == [(False, 1, True)]
    assert all(row.kept and row.component_id is None for row in rows if row.doc_id is None)


def test_components_of_long_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {k: 0 for k in range(1, 41)} | {k: 100 for k in range(101, 160)}


def test_repeated_words_match_window_counts(docs, texts, none):
    for row in text_repetition(docs).collect():
        own, places = words(texts[row.doc_id]), {}
        for i in range(len(own) - 4):
            places.setdefault(tuple(own[i : i + 5]), []).append(i)
        repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(5)}
        assert (row.n_words, row.n_repeat_words) == (len(own), len(repeated))
        assert row.base_failed == (len(own) < 10 or 100 * len(repeated) > 20 * len(own))
        assert not (row.kept and row.base_failed)
    assert text_repetition(none).count() == 0


def test_packed_ids_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 511, 512, 513, 3000):
        for top in (1, 2, 1000, 2**32 - 1):
            ids = rng.integers(0, top, n, dtype=np.uint32)
            ids[rng.random(n) < 0.05] = 2**32 - 1
            assert (decode_ids(encode_ids(ids)) == ids).all()
            if n > 1024:
                assert (decode_ids(encode_ids(ids), 1, 2) == ids[512:1024]).all()


def test_token_blocks_hold_the_tokenizers_ids(spark, docs, texts, none, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_blocks(docs, path, str(tmp_path / "ids"))
    found = {row.doc_id: tuple(row)[1:] for row in read_token_blocks(spark, str(tmp_path / "ids")).collect()}
    tokenizer, at = Tokenizer.from_file(path), 0
    for k in sorted(texts):
        ids = np.array([*tokenizer.encode(texts[k] or "", add_special_tokens=False).ids, 1], "<u4")
        assert found[k] == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    write_token_blocks(none, path, str(tmp_path / "none"))
    assert read_token_blocks(spark, str(tmp_path / "none")).count() == 0


def test_token_counts_match_the_library(docs, texts, none):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    found = {row.doc_id: (row.n_bytes, row.n_tokens) for row in token_counts(docs, path).collect()}
    assert found == {k: (len((text or "").encode()), len(library.encode(text or ""))) for k, text in texts.items()}
    assert token_counts(none, path).count() == 0


def test_licenses(spark, docs, none):
    notice = prose(8, 90) + " " + TEMPLATES["bsd"].upper().replace("SOURCE", "") + " " + prose(9, 90)
    rows = docs.select("doc_id", "text").union(spark.createDataFrame([(-1, notice)], "doc_id long, text string"))
    found = {row.doc_id: row for row in license_scan(rows).collect()}
    assert tuple(found[43])[2:] == (2, 4, 6, "apache,mit", "apache,mit", 1.0)
    assert (found[-1].base_labels, found[-1].labels) == ("", "bsd") and 0.8 <= found[-1].score < 1
    assert all(row.labels == "" and row.score == 0 for k, row in found.items() if k not in (43, -1))
    assert license_scan(none).count() == 0


@pytest.mark.parametrize("broadcast", [200_000, 0])
def test_contamination_matches_window_search(spark, docs, texts, none, monkeypatch, broadcast):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", broadcast)
    items = {1: texts[30][:300], 2: "one", 3: None, 4: " ".join(texts[40].split()[500:520]), 5: texts[30][:300]}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")

    def plain(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for k, text in items.items():
        own = plain(text)
        for i in range(max(1, len(own) - 12) if own else 0):
            windows.setdefault(tuple(own[i : i + 13]), set()).add(str(k))
    for row in contamination(docs, benchmark).collect():
        own, hit, found = plain(texts[row.doc_id]), set(), set()
        for n in {len(window) for window in windows}:
            for i in range(len(own) - n + 1):
                if tuple(own[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(own[i : i + n])]
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(found))
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))
    assert contamination(none, benchmark).count() == 0
    assert contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_chat_windows_round_trip(spark):
    # Made-up turns full of control strings.
    odd = ["\\### Assistant: </turn> ok", "<|end|>\\|", None, "<\\|text|>", "a < | b"]
    turns = [(1, k, "assistant" if k % 2 else "user", text) for k, text in enumerate(odd)]
    turns += [(2, 0, "system", "be brief")] + [(2, k, "user" if k % 2 else "assistant", f"w{k} " * (k % 9 * 9 + 1)) for k in range(1, 90)]
    turns += [(None, None, None, None)]
    windows = chat_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), budget=200, history=60)
    stored = windows.collect()
    assert all(row.text.startswith("<|turn|>system") for row in stored if row.conv_id == 2)
    assert max(row.window for row in stored) > 5
    for row in read_chat_windows(windows).collect():
        own = [turn for turn in turns if turn[0] == row.conv_id]
        assert [tuple(turn) for turn in row.turns] == [(role or "", text or "") for _, _, role, text in own]
        assert row.targets == "".join(text or "" for _, _, role, text in own if role == "assistant")


def test_flow_prefers_fewer_repeats():
    assert min_cost_flow([100, 100, 50], [[0], [0, 1], [1]], [250, 0]) == [{0: 150.0}, {0: 100.0}, {}]
    assert source_targets([10, 1000], [5, 2]) == [30.0, 980.0]


def test_mix_meets_targets(spark):
    rows = [(k, 50 + k % 100, [None if k % 3 == 2 else f"s{k % 3}"]) for k in range(1500)] + [(None, None, None), (-1, 0, ["s0"])]
    docs = spark.createDataFrame(rows, "doc_id long, size long, sources array<string>")
    found = mix_sources(docs).collect()
    assert sorted(map(str, found)) == sorted(map(str, mix_sources(docs.repartition(5)).collect())) and len(found) == len(rows)
    for name in ("s0", "s1", None):
        own = [row for row in found if row.sources == [name]]
        assert abs(sum(row.taken for row in own) - own[0].target) <= 100
        assert all(row.taken <= 3 * row.size for row in own)


def test_models_on_held_out_documents(spark, none):
    docs = spark.read.parquet(os.path.join(DATA_DIR, "sf0.01", "documents.parquet"))
    found = languages(docs).where("held_out").join(docs.where("lang is not null").select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(os.path.join(DATA_DIR, "sf0.01", "labels.parquet"))
    scored = quality_scores(docs, labels).where("held_out").join(labels, "doc_id").toPandas()
    good, bad = scored[scored.quality == 1].score.values, scored[scored.quality == 0].score.values
    assert (good[:, None] > bad).mean() > 0.8
    assert [row.lang_pred for row in languages(none.union(spark.createDataFrame([(1, "12 !", None, None, 1, 2)], SCHEMA))).collect()] == ["und"]
    assert quality_scores(none, labels).count() == 0
