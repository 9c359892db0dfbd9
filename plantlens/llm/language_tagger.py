"""Languages of the words of a text by a linear-chain conditional random field.

Each word has weights per language from its beginnings and ends of one to
three bytes, all runs of three bytes inside it, and itself as a lexicon entry.
Learned transitions tie neighbouring words together, so a text may switch
language and short or shared words follow their surroundings. Forward-backward
gives every word's probabilities.

A run of texts is one long chain that starts anew at each text. It is cut into
equal pieces whose transfer matrices are multiplied side by side, which makes
the chain as exact as word by word, in as many steps as a piece has words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlens.llm.samples import held_out, sample_texts
from plantlens.llm.tables import give_back, map_batches
from plantlens.llm.text_arrays import LOWER, Texts, Words, draws, find_words, hash_words, mix, runs, texts_of

BUCKETS = 1 << 16

#: Documents of each language that the tagger is fitted on, at most.
SAMPLE_PER_LANGUAGE = 400

#: Words whose features are found at once while fitting.
FIT_WORDS = 1 << 14

UNKNOWN = "und"


def word_features(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of all words, and the word each belongs to."""
    starts, ends = words.starts, words.ends
    salts = draws(8, 6)
    found, owners = [hash_words(data, words) ^ salts[7]], [np.arange(len(starts))]
    for k in range(1, 4):
        long = np.flatnonzero(ends - starts >= k)
        for salt, first in ((salts[k - 1], starts[long]), (salts[k + 2], ends[long] - k)):
            value = sum((data[first + j].astype(np.uint64) << np.uint64(8 * j) for j in range(k)), np.zeros(len(long), np.uint64))
            found.append(value ^ salt)
            owners.append(long)
    n = np.maximum(ends - starts - 2, 0)
    inner = np.repeat(starts - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))
    value = sum((data[inner + j].astype(np.uint64) << np.uint64(8 * j) for j in range(3)), np.zeros(len(inner), np.uint64))
    found.append(value ^ salts[6])
    owners.append(np.repeat(np.arange(len(starts)), n))
    return (mix(np.concatenate(found)) >> np.uint64(48)).astype(np.int64), np.concatenate(owners)


class Tagger:
    """Weights of the field: per feature bucket and language, between languages, and for the first word."""

    def __init__(self, languages: list[str]):
        self.languages, n = languages, len(languages)
        self.weights, self.moves, self.first = np.zeros((BUCKETS, n)), np.eye(n), np.zeros(n)

    def emissions(self, data: np.ndarray, words: Words) -> np.ndarray:
        """Positive factors of each word for each language, computed once per different word."""
        _, first, which = np.unique(hash_words(data, words), return_index=True, return_inverse=True)
        own = Words(words.starts[first], words.ends[first], np.array([0, len(first)]))
        features, owners = word_features(data, own)
        scores = np.stack([np.bincount(owners, self.weights[features, k], len(first)) for k in range(len(self.languages))], 1)
        return np.exp(np.maximum(scores - scores.max(1, keepdims=True), -30))[which]

    def marginals(self, factors: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's language probabilities, given its whole text and given the text up to it.

        ``begins`` marks the first word of each text.
        """
        n, k = factors.shape
        steps = max(1, int(np.sqrt(n)))
        pieces = -(-n // steps)
        pad = pieces * steps - n
        factors = np.concatenate([factors, np.ones((pad, k))]).reshape(pieces, steps, k)
        begins = np.concatenate([begins, np.ones(pad, bool)]).reshape(pieces, steps)
        moves, first = np.exp(self.moves), np.exp(self.first)
        transfer = np.tile(np.eye(k), (pieces, 1, 1))
        for s in range(steps):
            # After a new start the way there no longer matters, only that there is one.
            step = np.where(begins[:, s, None, None], transfer.sum(2, keepdims=True) * first, transfer @ moves)
            transfer = step * factors[:, s, None, :]
            transfer /= transfer.max((1, 2), keepdims=True)
        ahead, back = np.ones((pieces, k)), np.ones((pieces, k))
        for g in range(1, pieces):
            ahead[g] = ahead[g - 1] @ transfer[g - 1]
            ahead[g] /= ahead[g].sum()
            back[-g - 1] = transfer[-g] @ back[-g]
            back[-g - 1] /= back[-g - 1].sum()
        forward, after = np.empty_like(factors), np.empty_like(factors)
        for s in range(steps):
            ahead = np.where(begins[:, s, None], first, ahead @ moves) * factors[:, s]
            ahead /= ahead.sum(1, keepdims=True)
            forward[:, s] = ahead
        for s in range(steps - 1, -1, -1):
            after[:, s] = back
            held = back * factors[:, s]
            back = np.where(begins[:, s, None], (held @ first)[:, None], held @ moves.T)
            back /= back.sum(1, keepdims=True)
        found = (forward * after).reshape(-1, k)[:n]
        return found / found.sum(1, keepdims=True), forward.reshape(-1, k)[:n]

    def pairs(self, found: np.ndarray, forward: np.ndarray, inner: np.ndarray) -> np.ndarray:
        """Probabilities of the languages of each ``inner`` word and the word before it, from what ``marginals`` returns."""
        # p(a, b) = forward(a) * move(a, b) * p(b) / (what all a lead to b with)
        moves, before = np.exp(self.moves), forward[inner - 1]
        return before[:, :, None] * moves * (found[inner] / (before @ moves))[:, None, :]


def fit_tagger(texts: list[str], labels: list[str], rounds: int = 240, batch: int = 64, rate: float = 0.5) -> Tagger:
    """Fit the field by gradient steps on word sequences that switch between texts of the sample.

    Each sequence joins a stretch of one text to a stretch of another, so the
    transitions see switches as well as runs of one language.
    """
    tagger = Tagger(sorted(set(labels)))
    column = texts_of(pa.array(texts, pa.large_string()))
    data, words = LOWER[column.data], find_words(column)
    usable = np.flatnonzero(words.counts())
    if len(tagger.languages) < 2 or not len(usable):
        return tagger
    # Features of a few words at a time, as small numbers: whole texts have millions.
    parts, counts = [], []
    for start in range(0, len(words.starts), FIT_WORDS):
        some = Words(words.starts[start : start + FIT_WORDS], words.ends[start : start + FIT_WORDS], words.bounds)
        found, owners = word_features(data, some)
        parts.append(found[np.argsort(owners, kind="stable")].astype(np.uint16))
        counts.append(np.bincount(owners, minlength=len(some.starts)))
    features, cuts = np.concatenate(parts), np.concatenate([[0], np.cumsum(np.concatenate(counts))])
    label_of = np.searchsorted(tagger.languages, labels)
    rng, k = np.random.default_rng(5), len(tagger.languages)
    size_w, size_m, size_f = np.full((BUCKETS, k), 1e-3), np.full((k, k), 1e-3), np.full(k, 1e-3)
    for _ in range(rounds):
        chosen = rng.choice(usable, 2 * batch)
        spans = []
        for t in chosen:
            a, b = words.bounds[t], words.bounds[t + 1]
            start = rng.integers(a, b)
            spans.append(np.arange(start, min(b, start + rng.integers(2, 16))))
        places, lengths = np.concatenate(spans), np.array([len(x) for x in spans])
        gold = np.repeat(label_of[chosen], lengths)
        begins = np.zeros(len(places), bool)
        begins[(np.cumsum(lengths) - lengths)[::2]] = True
        n = cuts[places + 1] - cuts[places]
        own = features[np.repeat(cuts[places] - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))]
        word = np.repeat(np.arange(len(places)), n)
        scores = np.stack([np.bincount(word, tagger.weights[own, j], len(places)) for j in range(k)], 1)
        factors = np.exp(np.maximum(scores - scores.max(1, keepdims=True), -30))
        found, forward = tagger.marginals(factors, begins)
        error = found.copy()
        error[np.arange(len(gold)), gold] -= 1
        inner = np.flatnonzero(~begins)
        gradient = tagger.pairs(found, forward, inner).sum(0)
        np.add.at(gradient, (gold[inner - 1], gold[inner]), -1)
        gradient /= len(places)
        opening = error[begins].sum(0) / len(places)
        step = np.zeros((BUCKETS, k))
        for j in range(k):
            step[:, j] = np.bincount(own, error[word, j], BUCKETS) / len(places)
        size_w += step**2
        size_m += gradient**2
        size_f += opening**2
        tagger.weights -= rate * step / np.sqrt(size_w)
        tagger.moves -= 0.1 * gradient / np.sqrt(size_m)
        tagger.first -= 0.1 * opening / np.sqrt(size_f)
    return tagger


def languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """Learn the languages that ``lang`` names and predict the main language of every text.

    Reads ``doc_id``, ``text`` and ``lang``; other columns are ignored. The
    tagger is fitted on the whole texts of up to ``per_language`` documents of each
    language, never held-out ones, and predictions use the text alone. One row
    per input row: doc_id, held_out, lang_pred, score (the language's share of
    the words, weighed by probability) and shares (of every language). A null
    text, one without a letter, and every text if no language could be
    learned, are ``und`` with score 0.
    """
    text = F.col("text").cast("string").alias("text")
    found = sorted((row["label"], row["text"]) for row in sample_texts(docs, docs, "lang", per_language).collect())
    tagger = fit_tagger([text for _, text in found], [label for label, _ in found])
    del found
    give_back()
    names = np.array([*tagger.languages, UNKNOWN], dtype=object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, texts in runs(batch.column("text")):
                yield label_texts(batch.slice(start, end - start), texts)

    def label_texts(batch: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        data, words, k = LOWER[texts.data], find_words(texts), len(tagger.languages)
        shares = np.zeros((len(texts), k))
        if k and len(words.starts):
            begins = np.zeros(len(words.starts), bool)
            begins[words.bounds[:-1][words.counts() > 0]] = True
            found, _ = tagger.marginals(tagger.emissions(data, words), begins)
            for j in range(k):
                shares[:, j] = np.bincount(words.owners(), found[:, j], len(texts)) / np.maximum(words.counts(), 1)
        lettered = np.array(batch.column("lettered").to_pylist(), bool) & (shares.sum(1) > 0 if k else False)
        best = np.where(lettered, shares.argmax(1) if k else 0, k)
        score = np.where(lettered, shares.max(1) if k else 0.0, 0.0)
        return pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "held_out": batch.column("held_out"),
                "lang_pred": pa.array(names[best], pa.string()),
                "score": np.clip(score, 0.0, 1.0),
                "shares": pa.array([list(zip(tagger.languages, row)) for row in shares.tolist()], pa.map_(pa.string(), pa.float64())),
            }
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    texts = docs.select("doc_id", held_out().alias("held_out"), lettered, text)
    return map_batches(texts, predict, f"doc_id {kind}, held_out boolean, lang_pred string, score double, shares map<string,double>")
