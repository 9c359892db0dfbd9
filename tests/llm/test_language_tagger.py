"""The language tagger against sums over all label sequences of short made-up chains."""

from __future__ import annotations

from itertools import product

import numpy as np

from plantlens.llm.language_tagger import Tagger, fit_tagger


def test_word_and_pair_probabilities_match_all_sequences():
    rng, n, k = np.random.default_rng(3), 6, 3
    tagger = Tagger(["xa", "xb", "xc"])
    tagger.moves, tagger.first, factors = rng.normal(size=(k, k)), rng.normal(size=k), rng.uniform(0.1, 1, (n, k))
    begins = np.array([True, False, False, False, True, False])
    words, pairs = np.zeros((n, k)), np.zeros((n, k, k))
    for labels in product(range(k), repeat=n):
        steps = [tagger.first[b] if begins[i] else tagger.moves[labels[i - 1], b] for i, b in enumerate(labels)]
        weight = np.exp(sum(steps)) * np.prod(factors[np.arange(n), labels])
        for i, b in enumerate(labels):
            words[i, b] += weight
            pairs[i, labels[i - 1], b] += weight
    found, forward = tagger.marginals(factors, begins)
    inner = np.flatnonzero(~begins)
    assert np.allclose(found, words / words.sum(1, keepdims=True))
    assert np.allclose(tagger.pairs(found, forward, inner), (pairs / pairs.sum((1, 2), keepdims=True))[inner])


def test_start_weights_follow_the_first_words():
    # Both languages use the same words, so only their frequency tells them apart.
    tagger = fit_tagger(["ab cd ef gh"] * 40, ["xa"] * 30 + ["xb"] * 10, rounds=40)
    assert tagger.first[0] > tagger.first[1]
