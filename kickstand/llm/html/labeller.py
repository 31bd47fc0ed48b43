"""A bidirectional LSTM for binary sequence labelling.

Sequences are concatenated into one matrix. Each timestep advances all active sequences in both directions at once,
so no padding or truncation is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from kickstand.llm.batches import lengths_to_offsets

_DIRECTIONS = np.arange(2)[:, None]


class Labeller(NamedTuple):
    """Model weights. Each element is classified from its embedding and its forward and backward hidden states."""

    embedding: np.ndarray
    embedding_bias: np.ndarray
    gates: np.ndarray
    gate_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        input_size: int,
        rng: np.random.Generator,
        embedded: int = 32,
        hidden: int = 16,
    ) -> Labeller:
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(scale=shape[-2] ** -0.5, size=shape)

        gate_bias = np.zeros((2, 1, 4 * hidden))
        # Start with a high forget gate bias so that long-range dependencies contribute from the first training step.
        gate_bias[..., hidden : 2 * hidden] = 2
        gates = init_weights(2, embedded + hidden, 4 * hidden)
        output = init_weights(embedded + 2 * hidden, 1).ravel()
        weights = (
            init_weights(input_size, embedded),
            np.zeros(embedded),
            gates,
            gate_bias,
            output,
            np.zeros(1),
        )
        return cls(*(param.astype(np.float32) for param in weights))

    def logits(self, vectors: np.ndarray, lengths: Sequence[int]) -> np.ndarray:
        return self._read(vectors, lengths) @ self.output + self.output_bias

    def gradient(
        self, vectors: np.ndarray, lengths: Sequence[int], labels: np.ndarray
    ) -> Labeller:
        """Compute the gradient of the mean cross-entropy loss by backpropagation through time."""
        embedded = len(self.embedding_bias)
        hidden = self.gates.shape[2] // 4
        cache: list[tuple] = []
        context = self._read(vectors, lengths, cache)
        d_logits = (_sigmoid(context @ self.output + self.output_bias) - labels) / len(
            labels
        )
        d_embedded, *d_states = np.split(
            np.outer(d_logits, self.output), [embedded, embedded + hidden], axis=1
        )
        d_states = np.stack(d_states)

        d_gates = np.zeros_like(self.gates)
        d_gate_bias = np.zeros_like(self.gate_bias)
        d_next_state, d_next_cell = np.zeros(
            (2, 2, len(lengths), hidden), dtype=context.dtype
        )
        for rows, inputs, gate_values, candidate, prev_cell, tanh_cell in reversed(
            cache
        ):
            n_active = rows.shape[1]
            input_gate = gate_values[..., :hidden]
            forget_gate = gate_values[..., hidden:-hidden]
            output_gate = gate_values[..., -hidden:]
            d_state = d_states[_DIRECTIONS, rows] + d_next_state[:, :n_active]
            d_cell = (
                d_state * output_gate * (1 - tanh_cell**2) + d_next_cell[:, :n_active]
            )
            d_gate_values = np.concatenate(
                [d_cell * candidate, d_cell * prev_cell, d_state * tanh_cell], axis=2
            )
            d_preactivations = np.concatenate(
                [
                    d_gate_values * gate_values * (1 - gate_values),
                    d_cell * input_gate * (1 - candidate**2),
                ],
                axis=2,
            )
            d_gates += inputs.swapaxes(1, 2) @ d_preactivations
            d_gate_bias += d_preactivations.sum(axis=1, keepdims=True)
            d_inputs = d_preactivations @ self.gates.swapaxes(1, 2)
            for direction in range(2):
                d_embedded[rows[direction]] += d_inputs[direction, :, :embedded]
            d_next_state[:, :n_active], d_next_cell[:, :n_active] = (
                d_inputs[..., embedded:],
                d_cell * forget_gate,
            )

        d_embedded *= context[:, :embedded] > 0
        d_output = context.T @ d_logits, d_logits.sum(keepdims=True)
        return Labeller(
            vectors.T @ d_embedded,
            d_embedded.sum(axis=0),
            d_gates,
            d_gate_bias,
            *d_output,
        )

    def _read(
        self,
        vectors: np.ndarray,
        lengths: Sequence[int],
        cache: list[tuple] | None = None,
    ) -> np.ndarray:
        """Return each element's embedding concatenated with its forward and backward hidden states."""
        hidden = self.gates.shape[2] // 4
        embedded = np.maximum(vectors @ self.embedding + self.embedding_bias, 0)
        states = np.zeros((2, len(vectors), hidden), dtype=embedded.dtype)
        state = cell = np.zeros((2, len(lengths), hidden), dtype=embedded.dtype)
        for rows in _timestep_indices(np.asarray(lengths)):
            n_active = rows.shape[1]
            inputs = np.concatenate([embedded[rows], state[:, :n_active]], axis=2)
            prev_cell = cell[:, :n_active]
            preactivations = inputs @ self.gates + self.gate_bias
            gate_values = _sigmoid(preactivations[..., :-hidden])
            candidate = np.tanh(preactivations[..., -hidden:])
            cell = (
                gate_values[..., :hidden] * candidate
                + gate_values[..., hidden:-hidden] * prev_cell
            )
            tanh_cell = np.tanh(cell)
            state = states[_DIRECTIONS, rows] = gate_values[..., -hidden:] * tanh_cell
            if cache is not None:
                cache.append(
                    (rows, inputs, gate_values, candidate, prev_cell, tanh_cell)
                )
        return np.concatenate([embedded, *states], axis=1)


def train(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    epochs: int,
    seed: int,
    batch_size: int = 48,
    lr: float = 0.03,
) -> Labeller:
    """Train on labelled vector sequences using Adam with weight decay and a linearly decaying learning rate."""
    rng = np.random.default_rng(seed)
    model = Labeller.untrained(examples[0][0].shape[1], rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in model] for _ in range(2)
    )
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for step, start in enumerate(range(0, len(order), batch_size), start=1):
        vectors, labels = zip(
            *(examples[index] for index in order[start : start + batch_size]),
            strict=True,
        )
        gradient = model.gradient(
            np.concatenate(vectors), list(map(len, labels)), np.concatenate(labels)
        )
        step_size = lr * (1 - start / len(order))
        for param, grad, m, v in zip(
            model, gradient, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.02 * (grad**2 - v)
            param -= step_size * (
                m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.98**step)) + 1e-7)
                + 0.02 * param
            )
    return model


def _timestep_indices(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the forward and backward row indices for each timestep, longest sequence first."""
    order = np.argsort(-lengths, kind="stable")
    offsets = lengths_to_offsets(lengths)
    first_rows = offsets[:-1][order]
    last_rows = offsets[1:][order] - 1
    for step, n_active in enumerate(
        np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    ):
        yield np.stack([first_rows[:n_active] + step, last_rows[:n_active] - step])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
