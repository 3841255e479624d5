"""Toxicity scoring with a small recurrent network.

Each text is split into overlapping windows of words. Its score is driven by the most toxic window, so one insult is
not diluted by a long text, and increases if other passages are also toxic. Each word is represented by a word embedding
and the mean embedding of its character n-grams. Both are zero-initialized and trained jointly with the network by
gradient descent.

Labels are per document, but the network is trained on windows. Feature counts over the training sample flag the words
likely to explain a toxic label. A window with flagged words is a toxic example, and the same window with them replaced
is a clean one, so the model does not learn spurious correlations with their context. Hard negative mining adds the
highest-scoring windows of clean documents as further clean examples. The counts are only used to select examples; they
are neither an input nor a part of the model.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.llm import gru
from tallybeam.llm.descent import Adam, logit_gradient, sigmoid, sum_by_row
from tallybeam.llm.minhash import MinHash
from tallybeam.llm.ragged import Ragged
from tallybeam.llm.sampling import sample_texts
from tallybeam.llm.toxicity_inputs import (
    BLANK_NGRAMS,
    Embeddings,
    FeatureLogOdds,
    Words,
    split_window_aligned_chunks,
)
from tallybeam.llm.workers import SLICE_BYTES, sliced_udf, iter_slices, sanitised_text

_EMBEDDING_WIDTH, _HIDDEN = 4, 8
_WINDOWS_PER_PASS = 1024
_FOLDS, _CYCLES, _STEPS_PER_CYCLE = 8, 16, 24
# Number of clean documents mined for hard negatives in each cycle.
_DOCUMENTS_PER_CYCLE = 256
# Batch composition: windows from clean documents, toxic windows with flagged words replaced, and unmodified toxic ones.
_WINDOWS_PER_STEP = (48, 24, 24)
_WINDOW_LABELS = (0, 0, 1)
_RATE, _DECAY, _EMBEDDING_RATE = 0.015, 0.3, 0.3
# Gradients far below the square root of this, such as those of rare non-toxic words, barely change an embedding.
_ADAGRAD_INITIAL_ACCUMULATOR = 1e-5
_CALIBRATION_STEPS = 300
_CALIBRATION_RATE = 0.1
_CALIBRATION_PENALTY = 0.2
# Without allowing for label noise, the network would memorize the non-toxic words of mislabelled documents.
_LABEL_NOISE_RATE = 0.02
# Fraction of words represented only by their character n-grams in training, so that unseen forms are recognised too.
_WORD_DROPOUT = 0.5
# The suffix of an unseen form dilutes its mean n-gram embedding, so training scales that mean by a factor of this to 1.
_MIN_DILUTION = 0.5
# A text's rare words would look predictive of its label if its near-duplicates were counted too.
_DEDUP_MINHASH = MinHash(shingle_words=2, bands=16, bins_per_band=4)


def _drop_near_duplicate_texts(texts: pa.Array) -> pa.Array:
    sketches = (
        _DEDUP_MINHASH.sketch(batch).field("buckets").values
        for batch in iter_slices(texts)
    )
    is_duplicate = pd.Index(
        pa.chunked_array(sketches, pa.int64()).to_numpy()
    ).duplicated()
    return texts.filter(~is_duplicate.reshape(-1, _DEDUP_MINHASH.bands).any(axis=1))


def _build_contrastive_examples(
    clean: pa.Array, toxic: pa.Array, rng: np.random.Generator
) -> tuple[list[str], list[str]]:
    """Return the windows that contain flagged words, as negatives (words replaced) and positives (unmodified).

    Words are flagged using out-of-fold counts, so a text's own label does not leak into them.
    """
    folds = [(clean[fold::_FOLDS], toxic[fold::_FOLDS]) for fold in range(_FOLDS)]
    counterfactuals, positives = [], []
    for log_odds, (_, texts) in zip(FeatureLogOdds.count(folds)[1], folds):
        for words in map(Words, iter_slices(texts)):
            is_flagged = log_odds.blames(words)
            flagged_windows = words.holding(is_flagged)
            counterfactuals += words.spelled_out(
                flagged_windows, words.replacing(is_flagged, rng)
            ).to_pylist()
            positives += words.spelled_out(flagged_windows).to_pylist()
    return [
        _copy_word_suffixes(*pair, rng)
        for pair in zip(counterfactuals, positives)
        if pair[0] != pair[1]
    ], positives


def _copy_word_suffixes(
    counterfactual: str, original: str, rng: np.random.Generator
) -> str:
    """Copy a random suffix of each flagged word to its replacement, so the model learns a suffix alone is not toxic."""
    words = []
    for replacement, word in zip(counterfactual.split(), original.split()):
        split_index = 0 if replacement == word else rng.integers(len(word)) + 1
        spliced = replacement[:split_index] + word[split_index:]
        words.append(replacement if spliced == word else spliced)
    return " ".join(words)


@dataclass(frozen=True)
class ToxicityModel:
    embeddings: Embeddings
    network: gru.Weights
    calibration: np.ndarray

    @classmethod
    def fit(cls, clean: pa.Array, toxic: pa.Array, seed: int = 0) -> ToxicityModel:
        rng = np.random.default_rng(seed)
        clean, toxic = _drop_near_duplicate_texts(clean), _drop_near_duplicate_texts(
            toxic
        )
        counterfactuals, positives = _build_contrastive_examples(clean, toxic, rng)
        embeddings = Embeddings.blank(
            pa.array(positives, pa.string()), _EMBEDDING_WIDTH
        )
        network = gru.init_weights(2 * _EMBEDDING_WIDTH, _HIDDEN, rng)
        model = cls(embeddings, network, calibration=np.array([1.0, 0.0, 0.0, 0.0]))

        optimiser = Adam(model.network, _RATE, _CYCLES * _STEPS_PER_CYCLE, _DECAY)
        hard_negatives = []
        squared_grad_sums = np.full(len(embeddings.table), _ADAGRAD_INITIAL_ACCUMULATOR)
        for _ in range(_CYCLES):
            # Every window of a clean document is clean, so hard negatives from earlier cycles remain valid.
            hard_negatives += model._worst_windows(
                clean.take(rng.permutation(len(clean))[:_DOCUMENTS_PER_CYCLE])
            )
            pools = hard_negatives, counterfactuals or hard_negatives, positives
            for _ in range(_STEPS_PER_CYCLE if all(pools) else 0):
                pool_quotas = zip(pools, _WINDOWS_PER_STEP)
                minibatch = [
                    pool[index]
                    for pool, count in pool_quotas
                    for index in rng.integers(len(pool), size=count)
                ]
                model._learn(minibatch, optimiser, squared_grad_sums, rng)

        features = [
            [row for batch in iter_slices(texts) for row in model._findings(batch)[1]]
            for texts in (clean, toxic)
        ]
        if positives and all(features):
            model._calibrate(*features)
        return model

    def score(self, texts: pa.Array) -> pa.Array:
        has_words, features = self._findings(texts)
        scores = np.zeros(len(texts))
        scores[has_words] = sigmoid((features * self.calibration).sum(axis=1))
        return pa.array(scores)

    def _findings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the texts that contain words, and the calibration features of those texts.

        The features are the logit of the most toxic window, the highest probability among the windows not adjacent
        to it, the mean probability over all windows, and a constant for the intercept.
        """
        logits = self._logits_by_text(texts)
        has_words = logits.lengths > 0
        top_windows = _select_most_toxic_windows(logits)
        is_nonadjacent = (
            abs(
                np.arange(len(logits.values))
                - np.repeat(top_windows, logits.lengths[has_words])
            )
            > 1
        )
        probs = sigmoid(logits.values)
        max_nonadjacent = logits.like(probs * is_nonadjacent).reduce(np.maximum)
        mean_probs = logits.like(probs).mean()
        features = [
            logits.values[top_windows],
            max_nonadjacent[has_words],
            mean_probs[has_words],
            np.ones(len(top_windows)),
        ]
        return has_words, np.column_stack(features)

    def _logits_by_text(self, texts: pa.Array) -> Ragged:
        """Return each text's window logits. Texts longer than a slice are split into chunks with the same windows."""
        is_long = pc.greater(pc.binary_length(texts), SLICE_BYTES)
        logits = list(self._window_logits(Words(pc.if_else(is_long, "", texts))))
        for row in np.flatnonzero(is_long):
            chunks = split_window_aligned_chunks(texts[row].as_py())
            logits[row] = np.concatenate(
                [self._window_logits(Words(chunk)).values for chunk in chunks]
            )
        return Ragged.of_lengths(
            np.concatenate(logits, dtype=float), list(map(len, logits))
        )

    def _calibrate(self, clean: list[np.ndarray], toxic: list[np.ndarray]) -> None:
        """Calibrate scores to probabilities by document-level logistic regression with non-negative feature weights."""
        features = np.array(clean + toxic)
        labels = np.repeat([0, 1], [len(clean), len(toxic)])
        weights = self.calibration
        initial_weights = self.calibration.copy()
        optimiser = Adam({"weights": weights}, _CALIBRATION_RATE, _CALIBRATION_STEPS)
        for _ in range(_CALIBRATION_STEPS):
            logit_grads = logit_gradient(features @ weights, labels, _LABEL_NOISE_RATE)
            optimiser.step(
                {
                    "weights": logit_grads @ features
                    + _CALIBRATION_PENALTY * (weights - initial_weights)
                }
            )
            weights[:-1] = np.maximum(weights[:-1], 0)

    def _window_logits(self, words: Words) -> Ragged:
        inputs = self.embeddings.of(words)
        n_windows = len(words.starts.values)
        logits = np.zeros(n_windows, np.float32)
        for start in range(0, n_windows, _WINDOWS_PER_PASS):
            # Pad the last batch, since the rounding of a matrix product may depend on its shape.
            window_indices = np.minimum(
                start + np.arange(_WINDOWS_PER_PASS), n_windows - 1
            )
            word_ids, mask = words.windows(window_indices)
            logits[window_indices] = gru.compute_logits(
                self.network, inputs.take(word_ids, axis=0), mask
            )
        return words.starts.like(logits)

    def _worst_windows(self, texts: pa.Array) -> Iterator[str]:
        for words in map(Words, iter_slices(texts)):
            yield from words.spelled_out(
                _select_most_toxic_windows(self._window_logits(words))
            ).to_pylist()

    def _learn(
        self,
        windows: Sequence[str],
        optimiser: Adam,
        squares: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Run one training step. Embeddings use AdaGrad, with ``squares`` accumulating each row's squared gradients."""
        words = Words(pa.array(windows))
        labels = np.repeat(_WINDOW_LABELS, _WINDOWS_PER_STEP)
        word_ids, mask = words.windows(words.starts.firsts)
        inputs = self.embeddings.of(words)[word_ids]
        input_scale = np.ones_like(inputs)
        input_scale[..., :_EMBEDDING_WIDTH] = (
            rng.random((*word_ids.shape, 1)) >= _WORD_DROPOUT
        )
        input_scale[..., _EMBEDDING_WIDTH:] = rng.uniform(
            _MIN_DILUTION, 1, (*word_ids.shape, 1)
        )
        network_grads, input_grads = gru.compute_gradients(
            self.network, inputs * input_scale, mask, labels, _LABEL_NOISE_RATE
        )
        optimiser.step(network_grads)

        word_grads, ngram_mean_grads = np.hsplit(
            sum_by_row(
                word_ids[mask], (input_grads * input_scale)[mask], len(words.hashes)
            ),
            2,
        )
        ngram_grads = (
            ngram_mean_grads / (words.ngrams.lengths[:, None] + BLANK_NGRAMS)
        )[words.ngrams.rows]
        embedding_indices = self.embeddings.rows(
            np.append(words.hashes, words.ngrams.values)
        )
        rows, inverse_indices = np.unique(embedding_indices, return_inverse=True)
        row_grads = sum_by_row(
            inverse_indices, np.concatenate([word_grads, ngram_grads]), len(rows)
        )
        squares[rows] += np.square(row_grads).mean(axis=1)
        self.embeddings.table[rows] -= (
            _EMBEDDING_RATE * row_grads / np.sqrt(squares[rows, None])
        )


def _select_most_toxic_windows(logits: Ragged) -> np.ndarray:
    """Return the index of the window with the highest logit for each text that contains words."""
    return np.lexsort((-logits.values, logits.rows))[logits.firsts]


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 3000,
    max_bytes: int = 12 << 20,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on the texts whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    The sample is capped at ``max_documents`` whole texts and ``max_bytes`` per class. Null ids and labels are
    ignored, a document with conflicting labels is treated as toxic, and near-duplicates count once. If either
    class has no examples, the model stays untrained and no text scores as toxic.
    """
    doc_labels = labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    clean, toxic = (
        sample_texts(
            documents,
            doc_labels.where(F.col("toxic") == label),
            max_documents,
            max_bytes,
        )
        for label in (0, 1)
    )
    return ToxicityModel.fit(clean, toxic, seed)


def toxicity_score(spark: SparkSession, model: ToxicityModel) -> Column:
    """Return a column with the probability that ``text`` is toxic, computed over all its windows.

    A text that is null or has no words scores 0. A long text uses under 100 MB of memory on top of a few copies
    of itself, plus ten times the size of its longest word.
    """
    return sliced_udf(spark, model.score, "double")(sanitised_text())


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column computed by ``toxicity_score``, replacing any existing column of that name.

    Each row is scored independently, including duplicates, and empty input returns no rows.
    """
    return documents.withColumn("score", toxicity_score(documents.sparkSession, model))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return documents.where(toxicity_score(documents.sparkSession, model) < threshold)
