"""Forward and backward passes for a bidirectional GRU with attention pooling.

Each column of ``windows`` is a sequence of indices into a table of input vectors, so each input is
projected onto the gates only once, however often it occurs.
"""

from __future__ import annotations

import numpy as np

from trackside.llm.learning import Parameters, sigmoid

_DIRECTIONS = (slice(None), slice(None, None, -1))


def init_parameters(
    n_inputs: int, n_hidden: int, rng: np.random.Generator
) -> Parameters:
    """Initialise the parameters, indexed by direction and then gate (update, reset, candidate)."""
    shapes = {
        "input": (2, 3, n_inputs, n_hidden),
        "recurrent": (2, 3, n_hidden, n_hidden),
        "readout": (2, n_hidden, 2),
    }
    weights = {
        name: rng.normal(0, shape[-2] ** -0.5, shape) for name, shape in shapes.items()
    }
    biases = {"gate_bias": np.zeros((2, 3, 1, n_hidden)), "bias": np.zeros(1)}
    return {
        name: values.astype(np.float32) for name, values in (weights | biases).items()
    }


def _forward_pass(
    gates: np.ndarray, recurrent: np.ndarray, windows: np.ndarray, cache: list | None
):
    """Return one direction's hidden states, saving activations for backprop in ``cache`` if given."""
    states = np.zeros((len(windows) + 1, windows.shape[1], gates.shape[2]), gates.dtype)
    for step, indices in enumerate(windows):
        input_proj = gates.take(indices, axis=1)
        state = states[step]
        hidden_proj = state @ recurrent
        update, reset = sigmoid(input_proj[:2] + hidden_proj[:2])
        candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
        np.add(state, update * (candidate - state), out=states[step + 1])
        if cache is not None:
            cache.append((state, update, reset, candidate, hidden_proj[2]))
    return states[1:]


def _backward_pass(recurrent: np.ndarray, cache: list, d_states: np.ndarray):
    """Return one direction's gradients for gate inputs (by gate and step) and recurrent weights."""
    d_gates = np.empty((3, *d_states.shape), d_states.dtype)
    d_recurrent = np.zeros_like(recurrent)
    d_state = np.zeros_like(d_states[0])
    for step, (state, update, reset, candidate, hidden_proj) in reversed(
        list(enumerate(cache))
    ):
        d_state = d_state + d_states[step]
        d_candidate = d_state * update * (1 - candidate * candidate)
        d_update = d_state * (candidate - state) * update * (1 - update)
        d_reset = d_candidate * hidden_proj * reset * (1 - reset)
        d_gates[:, step] = d_update, d_reset, d_candidate
        d_hidden_proj = np.stack((d_update, d_reset, d_candidate * reset))
        d_recurrent += state.T @ d_hidden_proj
        d_state = d_state * (1 - update) + (d_hidden_proj @ recurrent.mT).sum(axis=0)
    return d_gates, d_recurrent


def project_inputs(parameters: Parameters, inputs: np.ndarray) -> np.ndarray:
    """Project each input onto the gates of both directions."""
    return inputs @ parameters["input"] + parameters["gate_bias"]


def _forward(parameters: Parameters, gates, windows, mask, caches=(None, None)):
    states = [
        _forward_pass(
            gates[direction],
            parameters["recurrent"][direction],
            windows[order],
            caches[direction],
        )[order]
        for direction, order in enumerate(_DIRECTIONS)
    ]
    readout = (
        states[0] @ parameters["readout"][0] + states[1] @ parameters["readout"][1]
    )
    attention_scores = np.where(mask, readout[..., 0], -np.inf)
    step_logits = readout[..., 1]
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    return (attention * step_logits).sum(axis=0), attention, step_logits, states


def window_logits(
    parameters: Parameters, gates: np.ndarray, windows: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return the log odds of each window. Attention ignores padding, where ``mask`` is false."""
    return _forward(parameters, gates, windows, mask)[0] + parameters["bias"]


def gradients(
    parameters: Parameters, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray
) -> tuple[Parameters, np.ndarray]:
    """Compute the gradients of the mean cross-entropy with respect to the parameters and inputs.

    ``inputs`` has one row per entry of ``mask``, which has shape (steps, windows).
    """
    windows = np.arange(len(inputs)).reshape(mask.shape)
    caches = ([], [])
    gates = project_inputs(parameters, inputs)
    pooled, attention, step_logits, states = _forward(
        parameters, gates, windows, mask, caches
    )
    d_logit = (
        sigmoid(pooled + parameters["bias"]) - labels.astype(pooled.dtype)
    ) / len(labels)
    d_step_logits = d_logit * attention
    d_readout = np.stack(
        (d_step_logits * (step_logits - pooled), d_step_logits), axis=-1
    )
    grads = {name: np.empty_like(values) for name, values in parameters.items()}
    grads["bias"][:], d_inputs = d_logit.sum(), np.zeros_like(inputs)
    for direction, order in enumerate(_DIRECTIONS):
        grads["readout"][direction] = (states[direction].mT @ d_readout).sum(axis=0)
        d_states = (d_readout @ parameters["readout"][direction].T)[order]
        d_gates, grads["recurrent"][direction] = _backward_pass(
            parameters["recurrent"][direction], caches[direction], d_states
        )
        d_gates = d_gates[:, order].reshape(3, len(inputs), -1)
        grads["input"][direction] = inputs.T @ d_gates
        grads["gate_bias"][direction] = d_gates.sum(axis=1, keepdims=True)
        d_inputs += (d_gates @ parameters["input"][direction].mT).sum(axis=0)
    return grads, d_inputs
