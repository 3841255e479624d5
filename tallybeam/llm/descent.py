"""Gradient descent utilities for the small models in this package."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def logit_gradient(
    logits: np.ndarray, labels: np.ndarray, label_noise: float = 0.0
) -> np.ndarray:
    """Return the gradient of binary cross-entropy with respect to the logits, for labels 0 and 1.

    Each label is assumed to be flipped with probability ``label_noise``, which bounds the per-example loss.
    """
    signs = (2 * labels - 1).astype(logits.dtype)
    label_prob = sigmoid(signs * logits)
    scaled_prob = (1 - 2 * label_noise) * label_prob
    return (
        -signs
        * (1 - label_prob)
        * (scaled_prob / (scaled_prob + label_noise) if label_noise else 1)
    )


def sum_by_row(
    row_indices: np.ndarray, gradients: np.ndarray, row_count: int
) -> np.ndarray:
    """Scatter-add gradients by row index to get the gradient of a lookup table."""
    return np.stack(
        [np.bincount(row_indices, column, row_count) for column in gradients.T], axis=1
    )


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with decoupled weight decay. Updates named arrays in place.

    The learning rate decays linearly to zero over ``steps``, so the final batches do not dominate the result.
    """

    def __init__(
        self,
        weights: Mapping[str, np.ndarray],
        rate: float,
        steps: int,
        weight_decay: float = 0.0,
    ) -> None:
        self._weights = weights
        self._rates = np.linspace(rate, 0, steps + 1)
        self._decay = weight_decay
        self._steps = 0
        self._moments = {
            name: (np.zeros_like(array), np.zeros_like(array))
            for name, array in weights.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        rate = float(self._rates[self._steps])
        self._steps += 1
        for name, gradient in gradients.items():
            weights, (first_moment, second_moment) = (
                self._weights[name],
                self._moments[name],
            )
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            direction = (
                first_moment
                / (1 - 0.9**self._steps)
                / (np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-8)
            )
            weights -= rate * (direction + self._decay * weights)
