"""A bidirectional LSTM in NumPy for binary sequence labelling.

Variable-length sequences are batched without padding: each time step processes only the
sequences that still have items left.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from ordermart.llm.learning import Adam, sigmoid
from ordermart.llm.splitting import bounds_to_row_indices

_ITEMS_PER_LOOKUP = 1024


@dataclass(frozen=True)
class SparseSequences:
    """Sparse inputs in CSR layout. Item ``i`` has one or more entries from ``item_bounds[i]``."""

    columns: np.ndarray
    values: np.ndarray
    item_bounds: np.ndarray
    sequence_bounds: np.ndarray

    def steps(self, backwards: bool) -> Iterator[np.ndarray]:
        """Yield item indices per time step, longest sequence first to keep batch positions fixed."""
        lengths = np.diff(self.sequence_bounds)
        order = np.argsort(-lengths, kind="stable")
        starts = (
            self.sequence_bounds[1:][order] - 1
            if backwards
            else self.sequence_bounds[order]
        )
        batch_sizes = np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=0))
        )
        for step, batch_size in enumerate(batch_sizes):
            yield starts[:batch_size] + (-step if backwards else step)


@dataclass(frozen=True)
class BiLstm:
    """Bidirectional LSTM. Gates are stored per direction as input, forget, output, candidate."""

    embeddings: np.ndarray
    gate_inputs: np.ndarray
    gate_states: np.ndarray
    gate_biases: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, n_features: int, dim: int, rng: np.random.Generator) -> BiLstm:
        def sample(std: float, *shape: int) -> np.ndarray:
            return rng.normal(0, std, shape).astype(np.float32)

        gates = [sample(dim**-0.5, 2, dim, 4 * dim) for _ in range(2)]
        biases = sample(0, 2, 4 * dim)
        biases[:, dim : 2 * dim] = (
            1  # Bias the forget gate to retain cell state initially.
        )
        return cls(
            sample(0.02, n_features, dim),
            *gates,
            biases,
            sample(0.1, 3 * dim),
            sample(0, 1),
        )

    def probabilities(self, inputs: SparseSequences) -> np.ndarray:
        """Return each item's positive-class probability."""
        return sigmoid(self._states(inputs, None) @ self.output + self.output_bias)

    def gradients(self, inputs: SparseSequences, labels: np.ndarray) -> BiLstm:
        """Compute the gradients of the mean logistic loss by backpropagation through time."""
        tapes, dim = ([], []), self.embeddings.shape[1]
        states = self._states(inputs, tapes)
        errors = (sigmoid(states @ self.output + self.output_bias) - labels) / len(
            labels
        )
        grads = BiLstm(*map(np.zeros_like, vars(self).values()))
        grads.output[:], grads.output_bias[:] = errors @ states, errors.sum()
        x = states[:, :dim]
        d_x, *d_hidden = np.split(np.outer(errors, self.output), 3, axis=1)

        for direction, tape in enumerate(tapes):
            d_gates = np.zeros((len(x), 4 * dim), x.dtype)
            d_h_next, d_c_next = np.zeros(
                (2, len(inputs.sequence_bounds), dim), x.dtype
            )
            for (
                items,
                h_prev,
                c_prev,
                i_gate,
                f_gate,
                o_gate,
                candidate,
                tanh_c,
            ) in reversed(tape):
                d_h = d_hidden[direction][items] + d_h_next[: len(items)]
                d_c = d_h * o_gate * (1 - tanh_c**2) + d_c_next[: len(items)]
                d_gates[items] = d_step_gates = np.hstack(
                    [
                        d_c * candidate * i_gate * (1 - i_gate),
                        d_c * c_prev * f_gate * (1 - f_gate),
                        d_h * tanh_c * o_gate * (1 - o_gate),
                        d_c * i_gate * (1 - candidate**2),
                    ]
                )
                grads.gate_states[direction] += h_prev.T @ d_step_gates
                d_h_next[: len(items)] = d_step_gates @ self.gate_states[direction].T
                d_c_next[: len(items)] = d_c * f_gate
            grads.gate_inputs[direction], grads.gate_biases[direction] = (
                x.T @ d_gates,
                d_gates.sum(axis=0),
            )
            d_x += d_gates @ self.gate_inputs[direction].T

        items = bounds_to_row_indices(inputs.item_bounds)
        for unit, d_unit in enumerate((d_x * (x > 0)).T):
            d_entries = inputs.values * d_unit[items]
            grads.embeddings[:, unit] = np.bincount(
                inputs.columns, d_entries, len(self.embeddings)
            )
        return grads

    def fit(
        self,
        batches: Sequence[tuple[SparseSequences, np.ndarray]],
        epochs: int,
        seed: int,
    ) -> None:
        """Train the model in place on batches of inputs and labels."""
        rng = np.random.default_rng(seed)
        optimizer = Adam(list(vars(self).values()), 0.01, epochs * len(batches))
        for _ in range(epochs):
            for batch_index in rng.permutation(len(batches)):
                grads = self.gradients(*batches[batch_index])
                # A small weight decay prevents overfitting to rare words and names.
                grads.embeddings[:] += 2e-5 * self.embeddings
                optimizer.step(list(vars(grads).values()))

    def _states(
        self, inputs: SparseSequences, tapes: tuple[list, list] | None
    ) -> np.ndarray:
        """Return each item's embedding concatenated with its forward and backward hidden states."""
        x = self._embedded(inputs)
        dim = x.shape[1]
        hidden = np.zeros((2, *x.shape), x.dtype)
        for direction in range(2):
            input_projection = (
                x @ self.gate_inputs[direction] + self.gate_biases[direction]
            )
            h = c = np.zeros((len(inputs.sequence_bounds), dim), x.dtype)
            for items in inputs.steps(backwards=bool(direction)):
                h_prev, c_prev = h[: len(items)], c[: len(items)]
                gates = input_projection[items] + h_prev @ self.gate_states[direction]
                i_gate, f_gate, o_gate = (
                    sigmoid(gates[:, :-dim]).reshape(-1, 3, dim).swapaxes(0, 1)
                )
                candidate = np.tanh(gates[:, -dim:])
                c = f_gate * c_prev + i_gate * candidate
                tanh_c = np.tanh(c)
                hidden[direction, items] = h = o_gate * tanh_c
                if tapes:
                    step_cache = (
                        items,
                        h_prev,
                        c_prev,
                        i_gate,
                        f_gate,
                        o_gate,
                        candidate,
                        tanh_c,
                    )
                    tapes[direction].append(step_cache)
        return np.hstack([x, *hidden])

    def _embedded(self, inputs: SparseSequences) -> np.ndarray:
        sums = [self.embeddings[:0]]
        for start in range(0, len(inputs.item_bounds) - 1, _ITEMS_PER_LOOKUP):
            bounds = inputs.item_bounds[start : start + _ITEMS_PER_LOOKUP + 1]
            entries = slice(bounds[0], bounds[-1])
            vectors = (
                self.embeddings[inputs.columns[entries]] * inputs.values[entries, None]
            )
            sums.append(np.add.reduceat(vectors, bounds[:-1] - bounds[0]))
        return np.maximum(np.vstack(sums), 0)
