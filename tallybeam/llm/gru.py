"""Forward and backward passes for a bidirectional GRU with attention pooling.

The GRU follows Cho et al. (2014) and the pooling follows Yang et al. (2016). Internal arrays have shape
(step, feature, window), so each gate of a time step is contiguous in memory.
"""

from __future__ import annotations

import numpy as np

from tallybeam.llm.descent import logit_gradient, sigmoid

Weights = dict[str, np.ndarray]

_DIRECTIONS = {"forward": slice(None), "backward": slice(None, None, -1)}


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    weights = {
        "attention": sample_normal(hidden_size, 2 * hidden_size),
        "context": sample_normal(hidden_size),
        "output": sample_normal(2 * hidden_size),
        "output_bias": np.full(1, -1, np.float32),
    }
    for direction in _DIRECTIONS:
        weights[f"{direction}_input"] = sample_normal(3 * hidden_size, input_size)
        weights[f"{direction}_state"] = sample_normal(3 * hidden_size, hidden_size)
        weights[f"{direction}_bias"] = np.zeros((3 * hidden_size, 1), np.float32)
    return weights


def compute_logits(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return one logit per window. ``inputs`` has shape (step, window, feature), and ``mask`` is false for padding."""
    return _attention_pool(
        weights, _compute_hidden_states(weights, inputs, mask, {}), mask
    )[0]


def compute_gradients(
    weights: Weights,
    inputs: np.ndarray,
    mask: np.ndarray,
    labels: np.ndarray,
    wrong_share: float,
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of the mean loss with respect to the weights and the inputs.

    See ``logit_gradient`` for the loss. ``wrong_share`` is the label noise rate.
    """
    tapes: dict[str, list] = {direction: [] for direction in _DIRECTIONS}
    states = _compute_hidden_states(weights, inputs, mask, tapes)
    logits, keys, attn_weights, pooled = _attention_pool(weights, states, mask)

    grad_logits = logit_gradient(logits, labels, wrong_share) / len(labels)
    grad_pooled = np.outer(weights["output"], grad_logits)
    grad_attn_weights = (states * grad_pooled).sum(axis=1)
    grad_attn_scores = attn_weights * (
        grad_attn_weights - (attn_weights * grad_attn_weights).sum(axis=0)
    )
    grad_keys = (
        weights["context"][:, None] * grad_attn_scores[:, None] * (1 - keys * keys)
    )
    grad_states = (
        attn_weights[:, None] * grad_pooled + weights["attention"].T @ grad_keys
    )
    grad_weights = {
        "output": pooled @ grad_logits,
        "output_bias": grad_logits.sum(keepdims=True),
        "context": (keys * grad_attn_scores[:, None]).sum(axis=(0, 2)),
        "attention": (grad_keys @ states.transpose(0, 2, 1)).sum(axis=0),
    }

    grad_inputs = np.zeros_like(inputs)
    for (direction, order), grad_direction_states in zip(
        _DIRECTIONS.items(), np.split(grad_states, 2, axis=1)
    ):
        grad_input_proj, grad_weights[f"{direction}_state"] = _backprop_through_time(
            weights[f"{direction}_state"],
            tapes[direction],
            grad_direction_states[order],
        )
        grad_weights[f"{direction}_input"] = (grad_input_proj @ inputs[order]).sum(
            axis=0
        )
        grad_weights[f"{direction}_bias"] = grad_input_proj.sum(axis=(0, 2))[:, None]
        grad_inputs[order] += (
            grad_input_proj.transpose(0, 2, 1) @ weights[f"{direction}_input"]
        )
    return grad_weights, grad_inputs


def _deterministic_matmul(matrix: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Multiply with identical rounding for all windows. On some CPUs, ``@`` rounds differently by batch position."""
    return np.einsum("of,...fw->...ow", matrix, np.ascontiguousarray(windows))


def _compute_hidden_states(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, tapes: dict[str, list]
) -> np.ndarray:
    """Return the hidden states of both directions. Directions in ``tapes`` record activations for backpropagation."""
    direction_states = [
        _run_recurrence(
            weights, direction, inputs[order], mask[order], tapes.get(direction)
        )[order]
        for direction, order in _DIRECTIONS.items()
    ]
    return np.concatenate(direction_states, axis=1)


def _run_recurrence(
    weights: Weights,
    direction: str,
    inputs: np.ndarray,
    mask: np.ndarray,
    tape: list | None,
) -> np.ndarray:
    """Return the hidden states for one direction. Padded steps leave the state unchanged."""
    input_weights, state_weights, bias = (
        weights[f"{direction}_{suffix}"] for suffix in ("input", "state", "bias")
    )
    hidden_size = state_weights.shape[1]
    states = np.zeros((len(inputs) + 1, hidden_size, inputs.shape[1]), inputs.dtype)
    for step, (step_inputs, step_mask) in enumerate(zip(inputs, mask)):
        state = states[step]
        input_proj = _deterministic_matmul(input_weights, step_inputs.T) + bias
        state_proj = _deterministic_matmul(state_weights, state)
        gates = sigmoid(input_proj[hidden_size:] + state_proj[hidden_size:])
        reset = gates[:hidden_size]
        update = gates[hidden_size:] * step_mask
        candidate = np.tanh(input_proj[:hidden_size] + reset * state_proj[:hidden_size])
        np.add(state, update * (candidate - state), out=states[step + 1])
        if tape is not None:
            tape.append((state, state_proj[:hidden_size], reset, update, candidate))
    return states[1:]


def _backprop_through_time(
    state_weights: np.ndarray, tape: list, grad_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate through time, returning the gradients of each step's input projection and of the state weights."""
    grad_input_proj = []
    grad_state_weights = np.zeros_like(state_weights)
    grad_carry = 0
    for (state, state_proj, reset, update, candidate), grad_state in zip(
        reversed(tape), grad_states[::-1]
    ):
        grad_state = grad_state + grad_carry
        grad_candidate = grad_state * update * (1 - candidate * candidate)
        grad_gates = [
            grad_candidate * state_proj * reset * (1 - reset),
            grad_state * (candidate - state) * update * (1 - update),
        ]
        grad_state_proj = np.concatenate([grad_candidate * reset, *grad_gates])
        grad_input_proj.append(np.concatenate([grad_candidate, *grad_gates]))
        grad_state_weights += grad_state_proj @ state.T
        grad_carry = grad_state * (1 - update) + state_weights.T @ grad_state_proj
    return np.array(grad_input_proj[::-1]), grad_state_weights


def _attention_pool(
    weights: Weights, states: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the logits, attention keys, per-step attention weights and pooled states."""
    keys = np.tanh(_deterministic_matmul(weights["attention"], states))
    attn_scores = np.where(
        mask, np.einsum("f,sfw->sw", weights["context"], keys), -np.inf
    )
    attn_weights = np.exp(attn_scores - attn_scores.max(axis=0))
    attn_weights /= attn_weights.sum(axis=0)
    pooled = np.einsum("sfw,sw->fw", states, attn_weights)
    return (
        np.einsum("f,fw->w", weights["output"], pooled) + weights["output_bias"],
        keys,
        attn_weights,
        pooled,
    )
