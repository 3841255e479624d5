"""Language identification using error-correcting output codes.

Each language has a codeword, and each codeword bit has a logistic classifier over hashed character n-grams
(Dietterich and Bakiri, 1995). A text is assigned the codeword that minimises the loss over the classifiers'
margins, with each bit weighted by its training accuracy on that language (loss-weighted decoding;
Escalera, Pujol and Radeva, 2010).

A margin is the mean weight of the text's n-grams, scaled by the square root of the effective n-gram count.
Confidence therefore grows smoothly with length but saturates, and a long text in two languages stays
ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybeam.llm.descent import logit_gradient, sum_by_row
from tallybeam.llm.pieces import Pieces, buckets, hash_char_ngrams
from tallybeam.llm.sampling import sample_passages
from tallybeam.llm.workers import sliced_udf, iter_slices, sanitised_text

UNDETERMINED = "und"

_NGRAM_ORDERS = (1, 2, 3, 4)
_FEATURE_BITS = 17
# Train on short passages because they are the hardest to classify.
_PASSAGE_LENGTH = 32
# A text's n-grams are not independent. Model them as draws with replacement from this many features, where only
# distinct draws add evidence.
_MAX_EFFECTIVE_NGRAMS = 256
# Longer texts are processed in chunks of this many code points.
_PART_LENGTH = 1 << 18
_MAX_EXHAUSTIVE_LANGUAGES = 6
_EPOCHS, _BATCH_SIZE, _RATE = 2, 512, 0.5


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier based on error-correcting output codes.

    ``code`` (the codewords) and ``trust`` (the decoding weights) have one row per language, and ``weights`` has
    one row per feature. All three have one column per bit.
    """

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray, seed: int = 0) -> LanguageModel:
        languages, label_ids = np.unique(labels, return_inverse=True)
        codewords = generate_codewords(len(languages), np.random.default_rng(seed))
        weights = np.zeros((1 << _FEATURE_BITS, codewords.shape[1]), np.float32)
        if len(languages) < 2:
            return cls(tuple(languages), codewords, weights, np.ones_like(codewords))

        _fit_adagrad(weights, texts, codewords[label_ids])
        margins = np.concatenate(
            [_Ngrams(batch).margins(weights) for batch in iter_slices(texts)]
        )
        correct_counts = 1 + sum_by_row(
            label_ids, margins * codewords[label_ids] > 0, len(languages)
        )
        return cls(
            tuple(languages),
            codewords,
            weights,
            correct_counts / correct_counts.sum(axis=1, keepdims=True),
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely ``language``, its probability (``score``) and ``lead`` over the runner-up."""
        sums, ngram_counts = _sum_ngram_weights(texts, self.weights)
        margins = sums * _length_scale_factors(ngram_counts)
        # Pad with two zero columns so a runner-up always exists. One of them represents the undetermined language.
        probabilities = np.zeros((len(texts), len(self.languages) + 2))
        if self.languages:
            bit_losses = (
                np.logaddexp(0, -codeword * margins) * bit_weights
                for codeword, bit_weights in zip(self.code, self.trust)
            )
            losses = [loss.sum(axis=1) for loss in bit_losses]
            # Two codewords differ in about half their bits, so their log odds are twice the difference in mean loss.
            odds = np.exp(2 * (np.min(losses, axis=0) - losses)).T
            probabilities[:, :-2] = (
                odds / odds.sum(axis=1, keepdims=True) * (ngram_counts > 0)[:, None]
            )
        runner_up, best = np.sort(probabilities, axis=1)[:, -2:].T
        predicted_ids = np.where(
            best > 0, probabilities.argmax(axis=1), len(self.languages)
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(predicted_ids)
        return pa.StructArray.from_arrays(
            [labels, best, best - runner_up], ["language", "score", "lead"]
        )


def generate_codewords(num_languages: int, rng: np.random.Generator) -> np.ndarray:
    """Return one +1/-1 codeword per language.

    Uses an exhaustive code for a small number of languages, and otherwise the best separated of 100 random codes.
    """
    if num_languages < 2:
        return np.ones((num_languages, 1))
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        return (
            2.0
            * (
                np.arange(1, 1 << num_languages - 1)
                >> np.arange(num_languages)[:, None]
                & 1
            )
            - 1
        )
    balanced_code = np.tile(
        np.where(np.arange(num_languages) % 2, 1.0, -1.0)[:, None],
        ceil(10 * log2(num_languages)),
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


class _Ngrams:
    """Hashed character n-gram features for a batch of texts. ``totals`` holds the n-gram count of each text."""

    def __init__(self, texts: pa.Array) -> None:
        self._words = Pieces.words(texts)
        hashes = hash_char_ngrams(self._words.distinct, _NGRAM_ORDERS)
        self._features = hashes.like(buckets(hashes.values, _FEATURE_BITS))
        self.totals = self._words.spread(hashes.lengths).reduce(np.add)

    def margins(self, weights: np.ndarray) -> np.ndarray:
        return self.sums(weights) * _length_scale_factors(self.totals)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        word_sums = (
            self._features.like(column.take(self._features.values)).reduce(np.add)
            for column in weights.T
        )
        return np.stack(
            [self._words.spread(sums).reduce(np.add) for sums in word_sums], axis=1
        )

    def gradient(self, margin_grads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the features present in the batch and the gradient with respect to their weights."""
        word_ids = self._words.numbers
        word_grads = sum_by_row(
            word_ids.values,
            (margin_grads * _length_scale_factors(self.totals))[word_ids.rows],
            len(self._features),
        )
        features, inverse = np.unique(self._features.values, return_inverse=True)
        return features, sum_by_row(
            inverse, word_grads[self._features.rows], len(features)
        )


def _length_scale_factors(ngram_counts: np.ndarray) -> np.ndarray:
    effective_counts = -_MAX_EFFECTIVE_NGRAMS * np.expm1(
        -ngram_counts / _MAX_EFFECTIVE_NGRAMS
    )
    return (np.sqrt(effective_counts) / np.maximum(ngram_counts, 1))[:, None]


def _sum_ngram_weights(
    texts: pa.Array, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the summed n-gram weights and the n-gram count of each text.

    Long texts are split into chunks that overlap by one code point less than the longest n-gram. Subtracting each
    overlap cancels both the double-counted n-grams and the artificial word boundaries introduced by the split, so
    a text can be split at any position.
    """
    is_long = pc.greater(pc.binary_length(texts), _PART_LENGTH)
    overlap = max(_NGRAM_ORDERS) - 1
    short_text_ngrams = _Ngrams(pc.if_else(is_long, "", texts))
    sums = short_text_ngrams.sums(weights).astype(float)
    ngram_counts = short_text_ngrams.totals
    for row in np.flatnonzero(is_long):
        text = texts[row].as_py()
        for start in range(0, len(text), _PART_LENGTH):
            end = start + _PART_LENGTH
            chunk_ngrams = _Ngrams(
                pa.array([text[start : end + overlap], text[end : end + overlap]])
            )
            sums[row] += np.subtract(*chunk_ngrams.sums(weights))
            ngram_counts[row] += np.subtract(*chunk_ngrams.totals)
    return sums, ngram_counts


def _fit_adagrad(weights: np.ndarray, texts: pa.Array, targets: np.ndarray) -> None:
    """Minimise the logistic loss of all bit classifiers with AdaGrad, updating ``weights`` in place."""
    squared_grad_sums = np.full_like(weights, 1e-2)
    for start in [*range(0, len(texts), _BATCH_SIZE)] * _EPOCHS:
        batch = _Ngrams(texts.slice(start, _BATCH_SIZE))
        batch_targets = targets[start : start + _BATCH_SIZE]
        features, gradient = batch.gradient(
            logit_gradient(batch.margins(weights), batch_targets > 0)
        )
        squared_grad_sums[features] += gradient**2
        weights[features] -= _RATE * gradient / np.sqrt(squared_grad_sums[features])


def train_language_model(
    documents: DataFrame, max_passages: int = 40_000, seed: int = 0
) -> LanguageModel:
    """Train a model on the rows that have both ``text`` and ``lang``.

    Samples at most ``max_passages`` passages of 32 code points, split evenly across languages.
    """
    sample = sample_passages(
        documents.select("text", F.col("lang").alias("label")),
        max_passages,
        _PASSAGE_LENGTH,
    )
    return LanguageModel.fit(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), seed
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_lead: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` columns, based only on each row's full ``text``.

    A text is ambiguous if the top two probabilities differ by less than ``min_lead``. Ties are broken
    alphabetically. Null texts and texts without letters are labelled ``und``, scored 0 and marked ambiguous, as
    are all texts if the model has no languages. Rows are classified independently, and empty input gives empty
    output. A long text, with or without spaces, needs under 100 MB of memory beyond a few copies of the text.
    """
    predict_udf = sliced_udf(
        documents.sparkSession,
        model.predict,
        "struct<language string, score double, lead double>",
    )
    prediction = predict_udf(sanitised_text())
    return documents.withColumns(
        {
            "lang_pred": prediction["language"],
            "score": prediction["score"],
            "ambiguous": prediction["lead"] < min_lead,
        }
    )
