"""Toxicity network inputs: overlapping windows of word embeddings, and selection of training windows."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallybeam.llm.pieces import Pieces, buckets, hash_char_ngrams, hash_texts
from tallybeam.llm.ragged import Ragged
from tallybeam.llm.workers import iter_slices

WINDOW_WORDS, WINDOW_STRIDE = 32, 24

_NGRAM_ORDERS = (3, 5, 6, 8)
# Counting materializes every n-gram of every text, so it uses smaller slices than scoring does.
_COUNTED_BYTES = 1 << 19
# Log-odds are smoothed with a prior of this many average documents per feature, then reduced by
# this many standard errors to remove features that correlate with the label by chance.
_PRIOR_DOCUMENTS, _DOUBT = 4, 1.5
# A toxic label is attributed to words that score at least this fraction of the text's highest word score.
_ATTRIBUTION_FRACTION = 0.5
# A text whose highest word score is below this threshold is probably mislabelled and yields no examples.
_MIN_EVIDENCE = 1.5
_OOV_HASH_BITS = 14
# The mean of a word's n-grams includes this many zeros, so one spurious n-gram cannot dominate a very short word.
BLANK_NGRAMS = 8
# Chunk size, in code points, for processing long texts and the n-grams of overlong words.
_PART_LENGTH = 1 << 18
_SEPARATOR = re.compile(r"[\W_]")


class Words:
    """Tokenized texts, with hashes of each distinct word and, unless it ``is_overlong``, its n-grams."""

    def __init__(self, texts: pa.Array) -> None:
        self.pieces = Pieces.words(texts, with_numbers=True)
        self.hashes = hash_texts(self.pieces.distinct)
        self.is_overlong = pc.greater(
            pc.binary_length(self.pieces.distinct), _PART_LENGTH
        )
        self.ngrams = hash_char_ngrams(
            pc.if_else(self.is_overlong, "", self.pieces.distinct), _NGRAM_ORDERS
        )

        # The last window is aligned to the end of the text, so only texts shorter than one window need padding.
        word_ids = self.pieces.numbers
        last_starts = np.maximum(word_ids.lengths - WINDOW_WORDS, 0)
        window_idx = Ragged.ranges(
            0, np.where(word_ids.lengths > 0, 1 - (-last_starts // WINDOW_STRIDE), 0)
        )
        text_idx = window_idx.rows
        self.starts = window_idx.like(
            word_ids.offsets[text_idx]
            + np.minimum(window_idx.values * WINDOW_STRIDE, last_starts[text_idx])
        )
        self._ends = word_ids.offsets[text_idx + 1]

    def windows(
        self, selection: slice | np.ndarray, values: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return word ids (or per-word ``values``) and a validity mask, both indexed by step and window."""
        positions = self.starts.values[selection] + np.arange(WINDOW_WORDS)[:, None]
        values = self.pieces.numbers.values if values is None else values
        return values.take(positions, mode="clip"), positions < self._ends[selection]

    def holding(self, is_marked: np.ndarray) -> np.ndarray:
        """Return the indices of windows that contain a marked word."""
        marks, is_valid = self.windows(slice(None), is_marked)
        return np.flatnonzero((marks & is_valid).any(axis=0))

    def replacing(self, is_marked: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Return all word ids, replacing each marked word with a random unmarked one from the same text, if any."""
        word_ids = self.pieces.numbers
        unmarked = self.pieces.numbers.where(~is_marked)
        positions = np.flatnonzero(is_marked & (unmarked.lengths[word_ids.rows] > 0))
        text_idx = word_ids.rows[positions]
        replaced = word_ids.values.copy()
        replaced[positions] = unmarked.values[
            unmarked.offsets[text_idx] + rng.integers(unmarked.lengths[text_idx])
        ]
        return replaced

    def spelled_out(
        self, selection: np.ndarray, word_ids: np.ndarray | None = None
    ) -> pa.Array:
        """Decode the selected windows to text, using ``word_ids`` in place of the original words if given."""
        word_ids, is_valid = self.windows(selection, word_ids)
        return self.joined(
            Ragged.of_lengths(word_ids.T[is_valid.T], is_valid.sum(axis=0))
        )

    def joined(self, word_ids: Ragged) -> pa.Array:
        """Decode each row of word ids to a space-separated string."""
        rows = word_ids.to_lists()
        return pc.binary_join(
            pa.ListArray.from_arrays(
                rows.offsets, self.pieces.distinct.take(rows.values)
            ),
            " ",
        )

    def occurrences(self) -> pd.DataFrame:
        """Return the document frequency (``texts``) and word-form count (``forms``) per word and n-gram hash.

        Each distinct word in a text counts as one form, so a stem is counted once per inflection, while
        repeating a word adds nothing.
        """
        codes, features = pd.factorize(
            np.concatenate([self.ngrams.values, self.hashes])
        )
        text_idx, word_ids = _distinct_pairs(
            self.pieces.numbers.rows, self.pieces.numbers.values
        )
        ngrams = self.ngrams.like(codes).take(word_ids)
        word_codes = codes[len(self.ngrams.values) + word_ids]
        _, deduped_ngrams = _distinct_pairs(
            np.repeat(text_idx, ngrams.lengths), ngrams.values
        )
        ngram_codes = {"texts": deduped_ngrams, "forms": ngrams.values}
        return pd.DataFrame(
            {
                name: np.bincount(np.append(values, word_codes))
                for name, values in ngram_codes.items()
            },
            features,
        )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(left << 32 | right)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def split_window_aligned_chunks(text: str) -> Iterator[pa.Array]:
    """Split a long text into chunks that produce exactly the same windows, in the same order."""
    buffer, start = [], 0
    while start < len(text):
        separator = _SEPARATOR.search(text, start + _PART_LENGTH)
        end = separator.end() if separator else len(text)
        tokens = Pieces.words(pa.array([text[start:end]]), with_numbers=True)
        buffer += tokens.distinct.take(tokens.numbers.values).to_pylist()
        # Always keep a full window in the buffer, since the last window is aligned to the end of the text.
        if (
            consumed := max(len(buffer) - WINDOW_WORDS, 0)
            // WINDOW_STRIDE
            * WINDOW_STRIDE
        ):
            yield pa.array(
                [" ".join(buffer[: consumed + WINDOW_WORDS - WINDOW_STRIDE])]
            )
        buffer, start = buffer[consumed:], end
    yield pa.array([" ".join(buffer)])


@dataclass(frozen=True)
class Embeddings:
    """An embedding ``table`` with one row per ``vocabulary`` word or n-gram. Unknown features share hash buckets."""

    vocabulary: pd.Index
    table: np.ndarray

    @classmethod
    def blank(cls, texts: pa.Array, width: int) -> Embeddings:
        """Create zero-initialized embeddings whose vocabulary is the features found in more than one text."""
        vocabulary = _find_recurring_features(texts)
        return cls(
            vocabulary,
            np.zeros((len(vocabulary) + (1 << _OOV_HASH_BITS), width), np.float32),
        )

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        vocab_idx = self.vocabulary.get_indexer(hashes)
        return np.where(
            vocab_idx >= 0,
            vocab_idx,
            len(self.vocabulary) + buckets(hashes, _OOV_HASH_BITS),
        )

    def of(self, words: Words) -> np.ndarray:
        """Return each distinct word's embedding concatenated with its mean n-gram embedding."""
        means = self._look_up(words.ngrams).reduce(np.add)
        means /= words.ngrams.lengths[:, None] + BLANK_NGRAMS
        for word_id in np.flatnonzero(words.is_overlong):
            means[word_id] = self._mean_in_parts(words.pieces.distinct[word_id].as_py())
        return np.column_stack(
            [self.table.take(self.rows(words.hashes), axis=0), means]
        )

    def _look_up(self, hashes: Ragged) -> Ragged:
        return hashes.like(self.table.take(self.rows(hashes.values), axis=0))

    def _mean_in_parts(self, word: str) -> np.ndarray:
        """Compute the mean n-gram embedding in overlapping chunks, subtracting overlaps to avoid double counting."""
        total = 0.0
        count = BLANK_NGRAMS
        overlap = max(_NGRAM_ORDERS) - 1
        for start in range(0, len(word), _PART_LENGTH):
            end = start + _PART_LENGTH
            ngrams = hash_char_ngrams(
                pa.array([word[start : end + overlap], word[end : end + overlap]]),
                _NGRAM_ORDERS,
            )
            total += np.subtract(*self._look_up(ngrams).reduce(np.add), dtype=float)
            count += np.subtract(*ngrams.lengths)
        return total / count


@dataclass(frozen=True)
class FeatureLogOdds:
    """The ``log_odds`` of ``features`` associated with toxicity, with a trailing 0 for all other features."""

    features: pd.Index
    log_odds: np.ndarray

    @classmethod
    def count(
        cls, folds: Sequence[Sequence[pa.Array]]
    ) -> tuple[FeatureLogOdds, list[FeatureLogOdds]]:
        """Estimate log-odds from folds of clean and toxic texts, returning overall and out-of-fold estimates.

        An initial estimate attributes each toxic label to specific words. Each feature's log-odds are then scaled
        by its attribution rate, so harmless words gain nothing from co-occurring with insults.
        """
        clean, toxic = zip(*folds)
        features = _find_recurring_features(pa.concat_arrays(toxic))
        class_counts = np.array([list(map(len, fold)) for fold in folds])
        (_, clean_forms), (doc_freq, toxic_forms) = _count_features_by_fold(
            features, clean
        ), _count_features_by_fold(features, toxic)

        def estimate_log_odds(
            attributed_freq: np.ndarray, held_out_fold: int | None = None
        ) -> FeatureLogOdds:
            fold_mask = (np.arange(len(folds)) != held_out_fold)[:, None]
            fold_counts = (
                class_counts,
                clean_forms,
                toxic_forms,
                doc_freq,
                attributed_freq,
            )
            log_odds = _log_odds(
                *(counts.sum(axis=0, where=fold_mask) for counts in fold_counts)
            )
            return cls(
                features[log_odds > 0],
                np.append(log_odds[log_odds > 0], 0).astype(np.float32),
            )

        initial_estimate = estimate_log_odds(doc_freq)
        attributed_freq, _ = _count_features_by_fold(
            features, [initial_estimate._blamed_words(texts) for texts in toxic]
        )
        return estimate_log_odds(attributed_freq), [
            estimate_log_odds(attributed_freq, fold) for fold in range(len(folds))
        ]

    def of(self, words: Words) -> np.ndarray:
        """Return each distinct word's log-odds and the max and mean log-odds of its n-grams, all non-negative."""
        log_odds = self.log_odds.take(
            self.features.get_indexer(
                np.concatenate([words.hashes, words.ngrams.values])
            )
        )
        ngram_scores = words.ngrams.like(log_odds[len(words.hashes) :])
        return np.column_stack(
            [
                log_odds[: len(words.hashes)],
                ngram_scores.reduce(np.maximum),
                ngram_scores.mean(),
            ]
        )

    def blames(self, words: Words) -> np.ndarray:
        """Return a mask of the words in toxic texts that are likely to explain the label."""
        scores = words.pieces.spread(self.of(words).sum(axis=1))
        max_scores = scores.reduce(np.maximum)[scores.rows]
        return (max_scores >= _MIN_EVIDENCE) & (
            scores.values >= _ATTRIBUTION_FRACTION * max_scores
        )

    def _blamed_words(self, texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.string())]
        for words in map(Words, iter_slices(texts, _COUNTED_BYTES)):
            scores = words.pieces.spread(self.of(words).max(axis=1))
            is_attributed = (
                scores.values
                >= _ATTRIBUTION_FRACTION * scores.reduce(np.maximum)[scores.rows]
            )
            chunks.append(words.joined(words.pieces.numbers.where(is_attributed)))
        return pa.concat_arrays(chunks)


def _find_recurring_features(texts: pa.Array) -> pd.Index:
    """Return the hashes of words and n-grams that occur in more than one text."""
    doc_freq = pd.Series([], pd.Index([], np.uint64), float)
    for chunk in iter_slices(texts, _COUNTED_BYTES):
        doc_freq = doc_freq.add(
            Words(chunk).occurrences()["texts"].sort_index(), fill_value=0
        )
    return doc_freq.index[doc_freq > 1]


def _count_features_by_fold(
    features: pd.Index, folds: Sequence[pa.Array]
) -> np.ndarray:
    """Return document frequencies and word-form counts, each indexed by fold and feature."""
    counts = np.zeros((2, len(folds), len(features)), np.int32)
    for fold, texts in enumerate(folds):
        for chunk in iter_slices(texts, _COUNTED_BYTES):
            counts[:, fold] += (
                Words(chunk).occurrences().reindex(features, fill_value=0).to_numpy().T
            )
    return counts


def _log_odds(
    class_counts: np.ndarray,
    clean_forms: np.ndarray,
    toxic_forms: np.ndarray,
    doc_freq: np.ndarray,
    attributed_freq: np.ndarray,
) -> np.ndarray:
    """Compute a lower bound on each feature's smoothed log-odds, scaled by its attribution rate.

    ``class_counts`` holds the total numbers of clean and toxic texts. ``doc_freq`` and ``attributed_freq`` count
    toxic texts per feature.
    """
    class_counts = np.maximum(class_counts, 1)
    doc_freq = np.maximum(doc_freq, 1)
    clean, toxic = (
        np.stack([clean_forms, toxic_forms]) / class_counts[:, None]
        + _PRIOR_DOCUMENTS / class_counts.sum()
    )
    lower_bound = np.log(toxic / clean) - _DOUBT / np.sqrt(doc_freq)
    return np.where(doc_freq > 1, lower_bound * attributed_freq / doc_freq, 0)
