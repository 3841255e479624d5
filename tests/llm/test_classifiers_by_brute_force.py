"""Compare both vectorized classifiers with reference implementations that loop over characters, words and windows."""

from math import exp, log1p, sqrt
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import regex
from xxhash import xxh3_64_intdigest

from tallybeam.llm import gru
from tallybeam.llm.language import LanguageModel, generate_codewords, identify_languages
from tallybeam.llm.toxicity import ToxicityModel, score_toxicity
from tallybeam.llm.toxicity_inputs import Embeddings
from tests.frames import collect_sorted_tuples
from tests.llm.corpus import random_text, documents

# The word counts sit around the boundaries at which a text needs an additional window.
TEXTS = [
    None,
    "",
    "?! ",
    "42",
    *(random_text(Random(n), n, "abCéЖ語7,") for n in (1, 31, 32, 32, 33, 56, 57, 150)),
]


def ngram_hashes(word, orders):
    for order in orders:
        for start in range(len(word) + 3 - order):
            ngram_hash = 1
            for character in f" {word} "[start : start + order]:
                ngram_hash = (ngram_hash + ord(character)) * 0xBF58476D1CE4E5B9 % 2**64
            yield ngram_hash


def logistic(value):
    return 1 / (1 + np.exp(-value))


def reference_language_prediction(model, text):
    words = regex.findall(r"\p{L}+", (text or "").lower())
    buckets = [
        ngram_hash >> 47
        for word in words
        for ngram_hash in ngram_hashes(word, (1, 2, 3, 4))
    ]
    if not buckets:
        return "und", 0
    margins = model.weights[buckets].mean(axis=0) * sqrt(
        256 * (1 - exp(-len(buckets) / 256))
    )
    likelihoods = [
        exp(
            -2
            * sum(
                weight * log1p(exp(-bit * margin))
                for bit, weight, margin in zip(codeword, bit_weights, margins)
            )
        )
        for codeword, bit_weights in zip(model.code, model.trust)
    ]
    return model.languages[likelihoods.index(max(likelihoods))], pytest.approx(
        max(likelihoods) / sum(likelihoods), abs=1e-5
    )


def reference_word_embedding(embeddings, word):
    def lookup_embedding(value):
        vocabulary = embeddings.vocabulary.tolist()
        return embeddings.table[
            (
                vocabulary.index(value)
                if value in vocabulary
                else len(vocabulary) + (value >> 50)
            )
        ]

    ngram_vectors = [
        lookup_embedding(ngram_hash) for ngram_hash in ngram_hashes(word, (3, 5, 6, 8))
    ]
    return np.append(
        lookup_embedding(xxh3_64_intdigest(word.encode())),
        sum(ngram_vectors) / (len(ngram_vectors) + 8),
    )


def reference_hidden_states(network, direction, inputs):
    state = np.zeros(len(network["context"]))
    for embedding in inputs:
        input_proj = np.split(
            network[f"{direction}_input"] @ embedding
            + network[f"{direction}_bias"][:, 0],
            3,
        )
        hidden_proj = np.split(network[f"{direction}_state"] @ state, 3)
        reset_gate = logistic(input_proj[1] + hidden_proj[1])
        update_gate = logistic(input_proj[2] + hidden_proj[2])
        state = (1 - update_gate) * state + update_gate * np.tanh(
            input_proj[0] + reset_gate * hidden_proj[0]
        )
        yield state


def reference_logit(network, inputs):
    backward_states = list(reference_hidden_states(network, "backward", inputs[::-1]))[
        ::-1
    ]
    states = [
        np.append(*pair)
        for pair in zip(
            reference_hidden_states(network, "forward", inputs), backward_states
        )
    ]
    attention = [
        exp(network["context"] @ np.tanh(network["attention"] @ state))
        for state in states
    ]
    return (
        network["output"] @ np.average(states, axis=0, weights=attention)
        + network["output_bias"][0]
    )


def reference_toxicity_score(model, text):
    inputs = [
        reference_word_embedding(model.embeddings, word)
        for word in regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
    ]
    if not inputs:
        return 0
    last_start = max(len(inputs) - 32, 0)
    logits = [
        reference_logit(model.network, inputs[start : start + 32])
        for start in [*range(0, last_start, 24), last_start]
    ]
    top_window = int(np.argmax(logits))
    probs = list(map(logistic, logits))
    max_nonadjacent_prob = max(
        (prob for window, prob in enumerate(probs) if abs(window - top_window) > 1),
        default=0,
    )
    return logistic(
        model.calibration
        @ [logits[top_window], max_nonadjacent_prob, np.mean(probs), 1]
    )


def test_language_predictions_match_reference(spark):
    rng = np.random.default_rng(0)
    codewords = generate_codewords(4, rng)
    weights = rng.normal(size=(1 << 17, 7)).astype(np.float32)
    bit_weights = rng.dirichlet(np.ones(7), 4)
    model = LanguageModel(tuple("abcd"), codewords, weights, bit_weights)
    actual = collect_sorted_tuples(
        identify_languages(documents(spark, TEXTS), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [row[1:] for row in actual] == [
        reference_language_prediction(model, text) for text in TEXTS
    ]


def test_toxicity_scores_match_reference(spark):
    rng = np.random.default_rng(0)
    vocabulary = pd.Index(
        np.array([xxh3_64_intdigest(b"a"), *ngram_hashes("abc", [3])], np.uint64)
    )
    embedding_table = rng.normal(size=(len(vocabulary) + (1 << 14), 4)).astype(
        np.float32
    )
    network = {
        name: rng.normal(0, 0.5, array.shape)
        for name, array in gru.init_weights(8, 8, rng).items()
    }
    model = ToxicityModel(
        Embeddings(vocabulary, embedding_table),
        network,
        np.array([1.0, 0.7, 0.4, -0.5]),
    )
    actual = collect_sorted_tuples(
        score_toxicity(documents(spark, TEXTS), model), "doc_id", "score"
    )
    assert [score for _, score in actual] == pytest.approx(
        [reference_toxicity_score(model, text) for text in TEXTS], abs=1e-5
    )
