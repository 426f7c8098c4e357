"""NumPy implementation of a single-layer LSTM with a linear output, for use inside Spark tasks.

A network is one flat vector holding W (F x 4H), U (H x 4H), b (4H), v (H) and b_out, row-major,
with gate blocks in the order input, forget, candidate, output. Functions are vectorised over a batch
of networks with the same shape, which avoids a slow Python loop over contracts in each task:

- `weights`: (networks, parameters)
- `windows`: (days, networks, features, examples), oldest day first
- outputs and labels: (networks, examples)
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


def _unpack_weights(
    weights: np.ndarray, hidden_units: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split flat weights into one stacked (W, U, b) matrix per network, readout weights v and bias b_out."""
    gate_weights = weights[:, : -hidden_units - 1].reshape(
        len(weights), -1, 4 * hidden_units
    )
    return gate_weights, weights[:, -hidden_units - 1 : -1], weights[:, -1:]


def initial_weights(n_features: int, hidden_units: int, seed: int) -> np.ndarray:
    """Initialise one random network to approximate a mean of moving averages of its first feature.

    Each unit has a different forget rate. Starting from a reasonable forecast rather than pure noise
    needs fewer epochs and keeps training stable for contracts with very few examples.
    """
    gate_weights = np.random.default_rng(seed).uniform(
        -1.5, 1.5, (n_features + hidden_units + 1, 4 * hidden_units)
    ) / np.sqrt(hidden_units)
    retention = np.linspace(0.15, 0.85, hidden_units)
    sign = (-1.0) ** np.arange(hidden_units)
    gate_weights[1:n_features] = gate_weights[-1] = 0
    gate_weights[-1, hidden_units : 2 * hidden_units] = np.log(
        retention / (1 - retention)
    )
    gate_weights[0, 2 * hidden_units : 3 * hidden_units] = sign / 2
    return np.concatenate(
        [gate_weights.ravel(), 8 * sign * (1 - retention) / hidden_units, [0.0]]
    )


def _reshape_per_network(values: np.ndarray) -> np.ndarray:
    """View values of shape (..., networks, examples) as one matrix per network."""
    return values.reshape(-1, *values.shape[-2:]).swapaxes(0, 1)


def _allocate_buffers(
    shapes: list[tuple[int, ...]], dtype: np.dtype
) -> list[np.ndarray]:
    """Allocate arrays as views of one block. The allocator reuses it, but would remap separate arrays each epoch."""
    sizes = [math.prod(shape) for shape in shapes]
    buffers = np.split(np.empty(sum(sizes), dtype), np.cumsum(sizes)[:-1])
    return [
        buffer.reshape(shape) for buffer, shape in zip(buffers, shapes, strict=True)
    ]


def _forward(
    weights: np.ndarray, windows: np.ndarray, hidden_units: int
) -> tuple[np.ndarray, ...]:
    """Return the outputs and each day's inputs (x, h, 1), gate activations, cell states and tanh of the cell states.

    The unit axis precedes the network and example axes, so each gate is contiguous in memory.
    """
    gate_weights, readout, bias = _unpack_weights(weights, hidden_units)
    n_days, n_networks, n_features, n_examples = windows.shape
    leading_dims = [
        (n_days + 1, n_features + hidden_units + 1),
        (n_days, 4, hidden_units),
        (n_days + 1, hidden_units),
        (n_days, hidden_units),
    ]
    inputs, activations, cell, tanh_cell = _allocate_buffers(
        [(*shape, n_networks, n_examples) for shape in leading_dims], weights.dtype
    )
    inputs[:-1, :n_features] = windows.swapaxes(1, 2)
    inputs[:, -1] = 1
    hidden_state = inputs[:, n_features:-1]
    hidden_state[0] = cell[0] = 0
    # sigmoid(z) = tanh(z / 2) / 2 + 1 / 2, so one tanh call computes all four gates and cannot overflow.
    scaled_weights = gate_weights * np.repeat(
        np.array([0.5, 0.5, 1, 0.5], weights.dtype), hidden_units
    )
    weight_matrix = np.ascontiguousarray(scaled_weights.swapaxes(1, 2))
    for day in range(n_days):
        np.matmul(
            weight_matrix,
            _reshape_per_network(inputs[day]),
            out=_reshape_per_network(activations[day]),
        )
        input_gate, forget_gate, candidate, output_gate = np.tanh(
            activations[day], out=activations[day]
        )
        for sigmoid in (activations[day, :2], output_gate):
            sigmoid *= 0.5
            sigmoid += 0.5
        np.multiply(forget_gate, cell[day], out=cell[day + 1])
        cell[day + 1] += input_gate * candidate
        np.multiply(
            output_gate,
            np.tanh(cell[day + 1], out=tanh_cell[day]),
            out=hidden_state[day + 1],
        )
    # Sum the units sequentially so results are bitwise identical regardless of the number of networks.
    return (
        sum(readout.T[..., None] * hidden_state[-1], bias),
        inputs,
        activations,
        cell,
        tanh_cell,
    )


def predict(weights: np.ndarray, windows: np.ndarray, hidden_units: int) -> np.ndarray:
    """Return each network's output after the last day of each window, starting from a zero state."""
    return _forward(weights, windows, hidden_units)[0]


def backpropagate(
    weights: np.ndarray,
    windows: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray | float,
    hidden_units: int,
    huber_delta: float = np.inf,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the errors and the gradient of the sum of squared errors weighted by `sample_weights`.

    A finite `huber_delta` gives the Huber loss instead: errors are clipped to that magnitude in the gradient.
    """
    outputs, inputs, *states = _forward(weights, windows, hidden_units)
    errors = outputs - labels
    d_output = 2 * sample_weights * np.clip(errors, -huber_delta, huber_delta)
    d_gate_weights = np.zeros_like(_unpack_weights(weights, hidden_units)[0])
    for day, d_preactivations in _backward(weights, hidden_units, d_output, *states):
        d_gate_weights += _reshape_per_network(inputs[day]) @ d_preactivations.swapaxes(
            1, 2
        )
    d_readout = (
        _reshape_per_network(inputs[-1, -hidden_units - 1 : -1]) @ d_output[..., None]
    )[..., 0]
    return errors, np.hstack(
        [
            d_gate_weights.reshape(len(weights), -1),
            d_readout,
            d_output.sum(axis=1, keepdims=True),
        ]
    )


def compute_output_gradients(
    weights: np.ndarray, windows: np.ndarray, hidden_units: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the outputs and their Jacobian, which has shape (networks, examples, parameters)."""
    outputs, inputs, *states = _forward(weights, windows, hidden_units)
    d_preactivations_by_day = np.empty(
        (*outputs.shape, len(windows), 4 * hidden_units), weights.dtype
    )
    for day, d_preactivations in _backward(
        weights, hidden_units, np.ones_like(outputs), *states
    ):
        d_preactivations_by_day[:, :, day] = d_preactivations.swapaxes(1, 2)
    inputs_by_example = np.ascontiguousarray(inputs.transpose(2, 3, 1, 0))
    d_gate_weights = (inputs_by_example[..., :-1] @ d_preactivations_by_day).reshape(
        *outputs.shape, -1
    )
    return outputs, np.concatenate(
        [d_gate_weights, inputs_by_example[:, :, -hidden_units - 1 :, -1]], axis=-1
    )


def _backward(
    weights: np.ndarray,
    hidden_units: int,
    d_output: np.ndarray,
    activations: np.ndarray,
    cell: np.ndarray,
    tanh_cell: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (day, gate pre-activation gradients) in reverse order. Each iteration overwrites the yielded array."""
    gate_weights, readout, _ = _unpack_weights(weights, hidden_units)
    d_cell = np.zeros_like(cell[0])
    d_preactivations = np.empty_like(activations[0])
    d_hidden_state = np.multiply(
        readout.T[..., None], d_output, out=np.empty_like(d_cell)
    )
    d_input_gate, d_forget_gate, d_candidate, d_output_gate = d_preactivations
    for day in reversed(range(len(activations))):
        input_gate, forget_gate, candidate, output_gate = activations[day]
        # Backpropagate through hidden_state = output_gate * tanh(cell).
        d_hidden_state *= output_gate
        np.multiply(d_hidden_state, tanh_cell[day], out=d_output_gate)
        d_cell += d_hidden_state - d_output_gate * tanh_cell[day]
        d_output_gate *= 1 - output_gate
        # Backpropagate through cell = forget_gate * previous cell + input_gate * candidate.
        np.multiply(d_cell, input_gate, out=d_candidate)
        np.multiply(d_candidate, candidate, out=d_input_gate)
        d_candidate -= d_input_gate * candidate
        d_input_gate *= 1 - input_gate
        d_cell *= forget_gate
        np.multiply(d_cell, cell[day], out=d_forget_gate)
        d_forget_gate *= 1 - forget_gate
        yield day, _reshape_per_network(d_preactivations)
        # Backpropagate through the recurrent weights to the previous hidden state.
        np.matmul(
            gate_weights[:, -hidden_units - 1 : -1],
            _reshape_per_network(d_preactivations),
            out=_reshape_per_network(d_hidden_state),
        )


@dataclass(frozen=True)
class Adam:
    """Adam optimiser state: weights and moment estimates after `steps` updates (Kingma and Ba, 2015)."""

    weights: np.ndarray
    mean: np.ndarray
    square: np.ndarray
    steps: int = 0

    @classmethod
    def start(cls, weights: np.ndarray) -> "Adam":
        return cls(weights, np.zeros_like(weights), np.zeros_like(weights))

    def step(self, gradient: np.ndarray, learning_rate: float) -> "Adam":
        """Clip each network's gradient norm to 1 and return the state after one bias-corrected update."""
        gradient = gradient / np.maximum(
            1, np.linalg.norm(gradient, axis=-1, keepdims=True)
        )
        steps = self.steps + 1
        first_moment = 0.9 * self.mean + 0.1 * gradient
        second_moment = 0.999 * self.square + 0.001 * gradient * gradient
        update = (first_moment / (1 - 0.9**steps)) / (
            np.sqrt(second_moment / (1 - 0.999**steps)) + 1e-8
        )
        return Adam(
            self.weights - learning_rate * update, first_moment, second_moment, steps
        )
