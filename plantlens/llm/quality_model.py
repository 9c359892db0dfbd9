"""Quality scores from learned subword embeddings.

Every word and every run of four bytes is hashed to a row of an embedding
table. A document is the average of its rows, and a softmax over the two
labels follows. Table and softmax are learned together by stochastic gradient
descent in numpy on a bounded sample. For scoring, each row is reduced to its
part in the difference of the two outputs, so a text costs one lookup per word
and byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlens.llm.samples import held_out, sample_texts
from plantlens.llm.tables import map_batches
from plantlens.llm.text_arrays import Texts, find_words, hash_words, runs

BUCKETS = 1 << 16
DIMENSIONS = 8

#: Labelled documents of each quality that the model is fitted on, at most.
SAMPLE_PER_LABEL = 1500


def _features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of all words and byte runs, and the text each belongs to.

    Words use the first half of the table, byte runs the second.
    """
    words = find_words(texts)
    word_rows = hash_words(texts.data, words) >> np.uint64(64 - 15)
    data = texts.data.astype(np.uint32)
    n = max(len(data) - 3, 0)
    grams = sum((data[k : k + n] << np.uint32(8 * k) for k in range(4)), np.zeros(n, np.uint32))
    gram_rows = (grams * np.uint32(2654435761)) >> np.uint32(32 - 15)
    owners = np.searchsorted(texts.offsets, np.arange(n), side="right") - 1
    whole = np.arange(n) + 4 <= texts.offsets[owners + 1] if n else np.zeros(0, bool)
    rows = np.concatenate([word_rows.astype(np.int64), BUCKETS // 2 + gram_rows[whole].astype(np.int64)])
    return rows, np.concatenate([words.owners(), owners[whole]])


def _sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as its distinct table rows and their share of all its features."""
    for batch in batches:
        labels = batch.column("label").to_pylist()
        for start, _, texts in runs(batch.column("text")):
            found, owners = _features(texts)
            keys, counts = np.unique(owners * BUCKETS + found, return_counts=True)
            bounds = np.searchsorted(keys, np.arange(len(texts) + 1) * BUCKETS)
            rows = [
                {"label": labels[start + k], "rows": (keys[a:b] % BUCKETS).tolist(), "shares": (counts[a:b] / max(counts[a:b].sum(), 1)).tolist()}
                for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]))
            ]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("label", pa.int32()), ("rows", pa.list_(pa.int32())), ("shares", pa.list_(pa.float32()))]))


def fit_embeddings(rows: list[np.ndarray], shares: list[np.ndarray], labels: np.ndarray, epochs: int = 12, rate: float = 2.0) -> tuple[np.ndarray, float]:
    """Each table row's part in the score, and the score of a text without features.

    Labels weigh the same in total, however rare one is. Without examples of
    both labels there is nothing to tell apart, and every score is 0.
    """
    if len(set(labels.tolist())) < 2:
        return np.zeros(BUCKETS, np.float32), 0.0
    rng = np.random.default_rng(3)
    table = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output, bias = rng.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)
    scale = np.full((BUCKETS, 1), 1e-6, np.float32)
    weights = len(labels) / (2 * np.bincount(labels, minlength=2))
    for epoch in range(epochs):
        pace = rate * (1 - epoch / epochs)
        order = rng.permutation(len(labels))
        for start in range(0, len(order), 32):
            part = order[start : start + 32]
            own, share = np.concatenate([rows[k] for k in part]), np.concatenate([shares[k] for k in part])[:, None]
            owners = np.repeat(np.arange(len(part)), [len(rows[k]) for k in part])
            hidden = np.zeros((len(part), DIMENSIONS), np.float32)
            np.add.at(hidden, owners, table[own] * share)
            logits = hidden @ output + bias
            error = np.exp(logits - logits.max(1, keepdims=True))
            error /= error.sum(1, keepdims=True)
            error[np.arange(len(part)), labels[part]] -= 1
            error *= (weights[labels[part]] / len(part))[:, None]
            step = (error @ output.T)[owners] * share
            np.add.at(scale, own, (step**2).mean(1, keepdims=True))
            np.add.at(table, own, -pace * 0.05 * step / np.sqrt(scale[own]))
            output -= pace * 0.2 * hidden.T @ error
            bias -= pace * 0.2 * error.sum(0)
    return table @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0])


def quality_scores(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> DataFrame:
    """Learn from labelled documents how likely a text is of quality 1, and score every text.

    Reads ``doc_id`` and ``text`` of ``docs`` and ``doc_id`` and ``quality`` (0,
    1 or null) of ``labels``; other columns are ignored. The model is fitted on
    up to ``per_label`` documents of each quality, never held-out ones.
    One row per input row: doc_id, held_out, score (0 to 1) and predicted. A
    null text is an empty one and gets the model's prior.
    """
    known = labels.where(F.col("quality").isin(0, 1))
    examples = sample_texts(docs, known, "quality", per_label).select(F.col("label").cast("int"), "text")
    found = map_batches(examples, _sparse, "label int, rows array<int>, shares array<float>").toArrow()
    found = found.sort_by("label").to_pydict() if found.num_rows else {"label": [], "rows": [], "shares": []}
    order = sorted(range(len(found["label"])), key=lambda k: (found["label"][k], found["rows"][k], found["shares"][k]))
    parts, bias = fit_embeddings(
        [np.array(found["rows"][k], np.int64) for k in order],
        [np.array(found["shares"][k], np.float32) for k in order],
        np.array([found["label"][k] for k in order], np.int64),
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, texts in runs(batch.column("text")):
                rows, owners = _features(texts)
                n = np.bincount(owners, minlength=len(texts))
                scores = 1 / (1 + np.exp(-(np.bincount(owners, parts[rows], len(texts)) / np.maximum(n, 1) + bias)))
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(start, end - start),
                        "held_out": batch.column("held_out").slice(start, end - start),
                        "score": scores,
                        "predicted": (scores >= 0.5).astype(np.int32),
                    }
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", held_out().alias("held_out"), F.col("text").cast("string").alias("text"))
    return map_batches(texts, score, f"doc_id {kind}, held_out boolean, score double, predicted int")
