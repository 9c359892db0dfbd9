"""Aligned tokens against a walk over every pair of tokens, with texts that are hard to cut."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from plantlens.llm import token_alignment
from plantlens.llm.token_alignment import align_tokens

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# Made-up texts: special strings, characters without a piece, runs of white space, one very long text.
TEXTS = {
    0: None, 1: "", 2: " ", 3: "a", 4: "Hello world, hello tokens!", 5: "Hello world, hello tokens!", 6: "<|endoftext|> <s> </s> <0x41>",
    7: "naïve café 日本語 \U0001f600\U0001f468‍\U0001f469 é", 8: "▁ looks like a space", 9: "tabs\t\tand\r\n\n  spaces   ", 10: "x" * 3000,
    11: " ".join("".join(random.Random(k).choices("abcdefgh", k=k % 9 + 1)) for k in range(6000)), 12: "nul\x00byte", 13: "1234567 89.10",
    14: "wide\u3000 \u00a0x a \u00a0 b \u2003c  d   e \u0085 f « g » \u2009 it's we'll", 15: "a  b   c \n d\n e \t f \x1f g \x7f h", 16: "e \u0301x ﬁ ½ Å",
}


def brute_force() -> dict[int, tuple]:
    first, second = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    names, found, documents = token_alignment.byte_level_tokens(open(BYTE_LEVEL).read()).names, {}, Counter()
    for k, text in TEXTS.items():
        whole = b" " + (text or "").encode()
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        pieces_a = [names[x] for x in a]
        pieces_b = [bytes([int(second.id_to_piece(x)[3:5], 16)]) if second.is_byte(x) else second.id_to_piece(x).replace("▁", " ").encode() for x in b]
        if not text or b"".join(pieces_a) != whole or b"".join(pieces_b) != whole:
            found[k] = None
            continue
        owner_a, owner_b = ([x for x, piece in enumerate(pieces) for _ in piece] for pieces in (pieces_a, pieces_b))
        links = [(a[x], b[y]) for x, y in sorted(set(zip(owner_a, owner_b)))]
        cuts = [p + 1 for p in range(len(whole)) if p + 1 == len(whole) or owner_a[p] != owner_a[p + 1] and owner_b[p] != owner_b[p + 1]]
        groups = [
            "|".join(",".join(str(ids[x]) for x in sorted(set(owner[start:end]))) for ids, owner in ((a, owner_a), (b, owner_b)))
            for start, end in zip([0, *cuts], cuts)
        ]
        found[k] = (len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest())
        documents.update(set(links))
    most: dict[int, int] = {}
    for (a, _), n in documents.items():
        most[a] = max(most.get(a, 0), n)
    return {
        k: (0, 0, 0, 0, 0, 0, "") if x is None
        else (*x[:3], len(x[3]), sum(documents[pair] == most[pair[0]] for pair in x[3]), sum(documents[pair] for pair in x[3]), x[4])
        for k, x in found.items()
    }


@pytest.mark.parametrize("common", [token_alignment.COMMON_PAIRS, 10])
def test_alignment_matches_brute_force(spark, common, monkeypatch):
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", common)
    docs = spark.createDataFrame([(k, text, 1, None) for k, text in TEXTS.items()], "doc_id long, text string, row int, pair string")
    found = align_tokens(docs.repartition(3), BYTE_LEVEL, PIECES)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert {row[0]: tuple(row[1:]) for row in found.collect()} == brute_force()


def test_repeated_rows_count_as_documents_and_no_rows_are_fine(spark):
    docs = spark.createDataFrame([(None, "one text")] * 3, "doc_id long, text string")
    rows = align_tokens(docs, BYTE_LEVEL, PIECES).collect()
    assert len(rows) == 3 and all(row["count_sum"] == 3 * row["n_links"] for row in rows)
    assert align_tokens(docs.where(F.lit(False)), BYTE_LEVEL, PIECES).collect() == []
