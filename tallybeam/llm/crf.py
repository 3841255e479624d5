"""A linear-chain conditional random field for BIO (begin, inside, outside) tagging (Lafferty et al., 2001).

Sequences are the rows of a ``Ragged`` and are processed as a batch, one time step at a time. Each sequence is
implicitly padded with an ``OUTSIDE`` token at both ends.
"""

from __future__ import annotations

import numpy as np

from tallybeam.llm.descent import Adam, sum_by_row
from tallybeam.llm.ragged import Ragged

OUTSIDE, BEGIN, INSIDE = range(3)
NUM_TAGS = 3

_LEARNING_RATE = 0.2


def _steps(sequences: Ragged) -> list[np.ndarray]:
    """Return the flat token indices for each time step after the first, skipping sequences that have ended."""
    order = np.argsort(-sequences.lengths, kind="stable")
    starts = sequences.offsets[order]
    lengths = sequences.lengths[order]
    steps = np.arange(1, lengths.max(initial=0))
    return [
        starts[:count] + step
        for step, count in zip(steps, np.searchsorted(-lengths, -steps))
    ]


def _last_token_indices(sequences: Ragged) -> np.ndarray:
    return sequences.offsets[1:][sequences.lengths > 0] - 1


def ambiguous_token_mask(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens whose best tag might not be ``OUTSIDE``.

    It is false where the ``OUTSIDE`` emission margin exceeds any possible transition gain, so every best path
    tags that token ``OUTSIDE``.
    """
    max_entry_gain = (transitions - transitions[:, [OUTSIDE]]).max(axis=0)
    max_exit_gain = (transitions - transitions[[OUTSIDE]]).max(axis=1)
    outside, begin, inside = emissions.T
    max_gain = max_entry_gain + max_exit_gain
    return (begin + max_gain[BEGIN] >= outside) | (inside + max_gain[INSIDE] >= outside)


def viterbi(emissions: Ragged, transitions: np.ndarray) -> np.ndarray:
    """Return each token's tag on the most likely path. ``emissions`` has one score per token and tag.

    Only spans selected by ``ambiguous_token_mask`` are decoded, which gives the same tags as a full decode.
    """
    ambiguous_indices = np.flatnonzero(
        ambiguous_token_mask(emissions.values, transitions)
    )
    span_starts = np.flatnonzero(
        (np.diff(ambiguous_indices, prepend=-2) > 1)
        | np.isin(ambiguous_indices, emissions.firsts)
    )
    spans = Ragged(
        emissions.values[ambiguous_indices].astype(float),
        np.append(span_starts, len(ambiguous_indices)),
    )

    scores, steps = spans.values, _steps(spans)
    backpointers = np.zeros(scores.shape, np.int8)
    scores[spans.firsts] += transitions[OUTSIDE]
    for indices in steps:
        path_scores = scores[indices - 1, :, None] + transitions
        scores[indices] += path_scores.max(axis=1)
        backpointers[indices] = path_scores.argmax(axis=1)
    decoded = (scores + transitions[:, OUTSIDE]).argmax(axis=1)
    for indices in reversed(steps):
        decoded[indices - 1] = backpointers[indices, decoded[indices]]

    tags = np.full(len(emissions.values), OUTSIDE, np.int8)
    tags[ambiguous_indices] = decoded
    return tags


def compute_marginals(
    emissions: Ragged, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token tag probabilities and expected transition counts with the forward-backward algorithm."""
    exp_emissions = np.exp(emissions.values - emissions.values[:, [OUTSIDE]])
    exp_transitions = np.exp(transitions)
    first_indices = emissions.firsts
    last_indices = _last_token_indices(emissions)
    steps = _steps(emissions)

    # ``forward`` is the distribution over the previous token's tag; ``backward`` weights the sequence from here on.
    forward = np.zeros_like(exp_emissions)
    backward = exp_emissions.copy()
    forward[first_indices, OUTSIDE] = 1
    for indices in steps:
        forward[indices] = _normalise_rows(
            forward[indices - 1] @ exp_transitions * exp_emissions[indices - 1]
        )
    backward[last_indices] *= exp_transitions[:, OUTSIDE]
    for indices in reversed(steps):
        backward[indices - 1] *= _normalise_rows(backward[indices] @ exp_transitions.T)

    joint = forward @ exp_transitions * backward
    totals = joint @ np.ones((NUM_TAGS, 1))
    tag_marginals = joint / totals
    transition_counts = (forward / totals).T @ backward * exp_transitions
    transition_counts[:, OUTSIDE] += tag_marginals[last_indices].sum(axis=0)
    return tag_marginals, transition_counts


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / (rows @ np.ones((NUM_TAGS, 1)))


def fit(
    features: Ragged,
    tags: np.ndarray,
    feature_count: int,
    steps: int = 360,
    batch_size: int = 200,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the feature and transition weights to ``tags``. ``features`` has one row of feature indices per token."""
    weights = {
        "features": np.zeros((feature_count, NUM_TAGS)),
        "transitions": np.zeros((NUM_TAGS, NUM_TAGS)),
    }
    optimiser = Adam(weights, _LEARNING_RATE, steps)
    token_indices = features.like(np.arange(len(tags)))
    for step in range(steps):
        batch = token_indices.take(
            (step * batch_size + np.arange(batch_size)) % len(token_indices)
        )
        active_features, targets = (
            features.values[batch.values],
            np.eye(NUM_TAGS)[tags[batch.values]],
        )
        emissions = sum(
            weights["features"].take(column, axis=0) for column in active_features.T
        )
        tag_marginals, grad_transitions = compute_marginals(
            batch.like(emissions), weights["transitions"]
        )

        previous_targets = np.roll(targets, 1, axis=0)
        previous_targets[batch.firsts] = np.eye(NUM_TAGS)[OUTSIDE]
        grad_transitions -= previous_targets.T @ targets
        grad_transitions[:, OUTSIDE] -= targets[_last_token_indices(batch)].sum(axis=0)
        grad_features = sum_by_row(
            active_features.ravel(),
            np.repeat(tag_marginals - targets, active_features.shape[1], axis=0),
            feature_count,
        )
        # The L2 penalty corresponds to a standard normal prior over the whole training set.
        l2_strength = batch_size / len(token_indices)
        gradients = {"features": grad_features, "transitions": grad_transitions}
        optimiser.step(
            {
                name: gradient + l2_strength * weights[name]
                for name, gradient in gradients.items()
            }
        )
    return weights["features"], weights["transitions"]
