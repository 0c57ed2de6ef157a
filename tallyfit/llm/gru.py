"""A small bidirectional GRU (Cho et al. 2014) for per-byte classification.

The network processes batches of byte windows. Arrays have shape (step, direction, unit, window),
so each gate is one contiguous block and both directions are computed in the same operations.
Gates and candidate states use the algebraic sigmoid activation, since tanh would take half of the
runtime on CPUs without wide SIMD units.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Token ID used to pad a window past the end of its text.
PADDING = 256

# At these precisions, dot products fit exactly in the 24-bit significand of a float32.
_STATE_BITS, _WEIGHT_BITS = 10, 13
# Adding and then subtracting this offset rounds a hidden state to _STATE_BITS fractional bits.
_ROUNDING_OFFSET = np.array(1.5 * 2 ** (23 - _STATE_BITS), np.float32)
# Predefined arrays avoid NumPy's conversion of Python scalars on every operation.
_ONE = np.array(1, np.float32)
_HALF = np.array(0.5, np.float32)
_CACHE_LINE_BYTES = 64


class Network(NamedTuple):
    """GRU weights. Each direction has reset, update and candidate rows, in that order."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    to_class: np.ndarray


class _Step(NamedTuple):
    inputs: np.ndarray
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    after: np.ndarray


def init_network(n_classes: int, units: int, rng: np.random.Generator) -> Network:
    """Initialise random weights. Biases are omitted, as the embedding can learn a constant."""

    def init_weights(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(units)).astype(np.float32)

    return Network(
        init_weights(PADDING + 1, units),
        init_weights(2, 3 * units, units),
        init_weights(2, 3 * units, units),
        init_weights(2, n_classes, units),
    )


class BatchPredictor:
    """Runs inference on fixed-shape batches of windows using preallocated buffers.

    The summation order of a matrix product depends on the column and the CPU. Weights and states
    are therefore quantised so every product is exact and identical windows get identical results.
    """

    def __init__(self, network: Network, n_windows: int, n_steps: int) -> None:
        _, n_classes, units = network.to_class.shape
        # Scale inputs to the range of the hidden state so one matmul projects both to the gates.
        scale = np.abs(network.embedding).max()
        self._embedding = (
            network.embedding / scale + _ROUNDING_OFFSET - _ROUNDING_OFFSET
        )
        w_input_gates, w_input = np.split(
            network.from_input * scale, [2 * units], axis=1
        )
        w_hidden_gates, w_hidden = np.split(network.from_state, [2 * units], axis=1)
        w_gates = np.concatenate([w_input_gates, w_hidden_gates], axis=2)
        # Gate values are stored doubled; halving w_hidden compensates for this in the reset gate.
        weights = [w_gates, w_input, w_hidden / 2, network.to_class]
        self._weights = list(map(_quantise_weights, weights))
        self._memory = _allocate_aligned(6, units, 2, n_windows)
        self._logits = _allocate_aligned(n_steps, 2, n_classes, n_windows)

    def __call__(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (position, class, window) for rows of token IDs."""
        w_gates, w_input, w_hidden, w_output = self._weights
        # Elementwise ops use contiguous blocks; matmuls use per-direction views of the same buffer.
        inputs, state, reset, update, input_proj, candidate = self._memory
        gate_inputs, gates, scratch = self._memory.reshape(3, -1, 2, len(windows))
        state.fill(0)
        for tokens, logits in zip(
            _stack_bidirectional(windows.T), self._logits, strict=True
        ):
            inputs[:] = self._embedding.take(tokens, axis=0).transpose(2, 0, 1)
            np.matmul(w_gates, gate_inputs.swapaxes(0, 1), out=gates.swapaxes(0, 1))
            _activate_in_place(gates, spare=scratch)
            gates += _ONE
            np.matmul(w_input, inputs.swapaxes(0, 1), out=input_proj.swapaxes(0, 1))
            np.matmul(w_hidden, state.swapaxes(0, 1), out=candidate.swapaxes(0, 1))
            candidate *= reset
            candidate += input_proj
            _activate_in_place(candidate, spare=input_proj)
            state -= candidate
            state *= update
            state *= _HALF
            state += candidate
            state += _ROUNDING_OFFSET
            state -= _ROUNDING_OFFSET
            np.matmul(w_output, state.swapaxes(0, 1), out=logits)
        return _softmax(self._logits)


def predict_positions(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return per-position class probabilities for a single batch using ``BatchPredictor``."""
    return BatchPredictor(network, *windows.shape)(windows)


def loss_and_gradient(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> tuple[float, Network]:
    """Return the mean cross-entropy over non-padding positions and its gradient via BPTT."""
    steps = list(_forward_pass(network, windows))
    states = np.stack([step.after for step in steps])
    probs = _softmax(network.to_class @ states)
    valid_mask = (windows.T != PADDING)[:, None, :]
    loss_weights = (valid_mask / valid_mask.sum()).astype(probs.dtype)
    one_hot = np.arange(probs.shape[1])[:, None] == labels
    loss = -(loss_weights * one_hot * np.log(probs + 1e-30)).sum()

    d_logits = _stack_bidirectional((probs - one_hot) * loss_weights)
    d_states = network.to_class.mT @ d_logits
    units = states.shape[2]
    d_input_proj = np.empty((len(steps), 2, 3 * units, len(windows)), probs.dtype)
    d_hidden_proj = np.empty_like(d_input_proj)
    d_state = np.zeros_like(states[0])
    for t, step in reversed(list(enumerate(steps))):
        reset = step.gates[:, :units]
        update = step.gates[:, units:]
        d_state += d_states[t]
        d_candidate = d_state * (1 - update) * _activation_derivative(step.candidate)
        d_gates = [
            d_candidate * step.recalled,
            d_state * (step.before - step.candidate),
        ]
        d_gates = (
            np.concatenate(d_gates, axis=1)
            * _activation_derivative(2 * step.gates - 1)
            / 2
        )
        np.concatenate([d_gates, d_candidate], axis=1, out=d_input_proj[t])
        np.concatenate([d_gates, d_candidate * reset], axis=1, out=d_hidden_proj[t])
        d_state = d_state * update + network.from_state.mT @ d_hidden_proj[t]

    tokens = _stack_bidirectional(windows.T).ravel()
    d_inputs = np.moveaxis(network.from_input.mT @ d_input_proj, 2, 0)
    return float(loss), Network(
        np.stack(
            [np.bincount(tokens, grad.ravel(), PADDING + 1) for grad in d_inputs],
            axis=1,
        ),
        (d_input_proj @ np.stack([step.inputs for step in steps])).sum(axis=0),
        (d_hidden_proj[1:] @ states[:-1].mT).sum(axis=0),
        (d_logits @ states.mT).sum(axis=0),
    )


def train(
    windows_by_class: list[np.ndarray],
    units: int,
    n_updates: int,
    seed: int,
    batch_size: int = 64,
) -> Network:
    """Train a network with Adam, sampling classes uniformly for each batch.

    A quarter of the windows are truncated so the model learns short texts and text endings.
    """
    rng = np.random.default_rng(seed)
    network = init_network(len(windows_by_class), units, rng)
    windows = np.concatenate(windows_by_class)
    counts = np.array([len(class_windows) for class_windows in windows_by_class])
    class_offsets = np.cumsum(counts) - counts
    first_moments = [np.zeros_like(weights) for weights in network]
    second_moments = [np.zeros_like(weights) for weights in network]
    for step in range(1, n_updates + 1):
        labels = rng.integers(len(counts), size=batch_size)
        batch = windows[class_offsets[labels] + rng.integers(counts[labels])]
        lengths = rng.integers(1, 4 * batch.shape[1], size=(batch_size, 1))
        batch = np.where(np.arange(batch.shape[1]) < lengths, batch, PADDING)
        _, grads = loss_and_gradient(network, batch, labels)
        clip_factor = 1 / max(1.0, np.sqrt(sum((grad**2).sum() for grad in grads)))
        learning_rate = 0.03 * (1 - (step - 1) / n_updates)
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad * clip_factor - m)
            v += 0.01 * ((grad * clip_factor) ** 2 - v)
            denominator = np.sqrt(v / (1 - 0.99**step)) + 1e-8
            weights -= learning_rate * m / (1 - 0.9**step) / denominator
    return network


def _quantise_weights(weights: np.ndarray) -> np.ndarray:
    """Quantise to a power-of-two step, so ``2 ** _WEIGHT_BITS`` steps cover any row's L1 norm."""
    step_size = 2.0 ** (
        int(np.frexp(np.abs(weights).sum(axis=2).max())[1]) - _WEIGHT_BITS
    )
    return np.rint(weights / step_size) * step_size


def _allocate_aligned(*shape: int) -> np.ndarray:
    """Allocate a cache-aligned float32 array so SIMD loads do not cross cache lines."""
    buffer = np.empty(4 * math.prod(shape) + _CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(
        shape, np.float32, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES
    )


def _forward_pass(network: Network, windows: np.ndarray) -> Iterator[_Step]:
    """Yield the unquantised activations that backpropagation needs for each time step."""
    units = network.from_state.shape[2]
    state = np.zeros((2, units, len(windows)), network.embedding.dtype)
    for tokens in _stack_bidirectional(windows.T):
        inputs = network.embedding.take(tokens, axis=0)
        input_proj = network.from_input @ inputs.mT
        hidden_proj = network.from_state @ state
        gates = input_proj[:, : 2 * units] + hidden_proj[:, : 2 * units]
        _activate_in_place(gates)
        gates += 1
        gates *= 0.5
        candidate = gates[:, :units] * hidden_proj[:, 2 * units :]
        candidate += input_proj[:, 2 * units :]
        _activate_in_place(candidate)
        next_state = state - candidate
        next_state *= gates[:, units:]
        next_state += candidate
        yield _Step(
            inputs, state, gates, hidden_proj[:, 2 * units :], candidate, next_state
        )
        state = next_state


def _activate_in_place(values: np.ndarray, spare: np.ndarray | None = None) -> None:
    """Apply the algebraic sigmoid ``x / sqrt(1 + x * x)`` in place, mapping values to (-1, 1)."""
    norms = np.square(values, out=spare)
    norms += _ONE
    values /= np.sqrt(norms, out=norms)


def _activation_derivative(activations: np.ndarray) -> np.ndarray:
    """Compute the derivative of the activation function from its output."""
    complement = np.maximum(1 - activations**2, 0)
    return complement * np.sqrt(complement)


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    """Stack a sequence with its reverse, giving leading axes (step, direction)."""
    return np.ascontiguousarray(np.stack([sequence, sequence[::-1]], axis=1))


def _softmax(step_logits: np.ndarray) -> np.ndarray:
    """Sum the forward and backward logits at each position and apply softmax."""
    logits = step_logits[:, 0] + step_logits[::-1, 1]
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits
