"""A second-order factorization machine for binary classification (Rendle, ICDM 2010).

Each feature has a linear weight and a short vector of latent factors. The dot product of two
features' factors is their interaction weight, so the model captures pairwise interactions
without a separate parameter for each pair.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from ordermart.llm.learning import Adam, sigmoid


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a factorization machine.

    ``sparsity`` is the L1 penalty on weights and factors; ``factor_decay`` is the L2 penalty on
    factors. L2 alone would leave thousands of tiny factors whose interactions add up in long texts.

    ``dropout`` is the fraction of an example's features masked at each step. Correlated features
    then each learn to predict the label alone, at the cost of overconfident probabilities.
    """

    rank: int = 4
    steps: int = 600
    batch_rows: int = 256
    learning_rate: float = 0.1
    sparsity: float = 1e-4
    factor_decay: float = 2e-3
    dropout: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format, with no duplicate entries."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def transpose(self) -> SparseMatrix:
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def keep(self, idx: np.ndarray) -> SparseMatrix:
        return SparseMatrix(
            self.rows[idx], self.columns[idx], self.values[idx], self.shape
        )

    def __pow__(self, power: int) -> SparseMatrix:
        return SparseMatrix(self.rows, self.columns, self.values**power, self.shape)

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        product = np.empty(
            (self.shape[0], *dense.shape[1:]), np.result_type(self.values, dense)
        )
        for sums, vector in zip(np.atleast_2d(product.T), np.atleast_2d(dense.T)):
            sums[:] = np.bincount(
                self.rows, self.values * vector[self.columns], self.shape[0]
            )
        return product


@dataclass(frozen=True)
class FactorizationMachine:
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, x: np.ndarray | SparseMatrix) -> np.ndarray:
        """Return each row's positive-class probability, in time linear in the feature count."""
        interactions = ((x @ self.factors) ** 2).sum(axis=1) - x**2 @ (
            self.factors**2
        ).sum(axis=1)
        return sigmoid(self.bias + x @ self.weights + interactions / 2)

    def gradients(
        self, x: np.ndarray | SparseMatrix, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the mean logistic loss for the bias, weights and factors."""
        errors = (self.probabilities(x) - labels) / len(labels)
        x_t = x.transpose()
        all_terms = x_t @ (errors[:, None] * (x @ self.factors))
        diagonal_terms = (x_t**2 @ errors)[:, None] * self.factors
        return [errors.sum(keepdims=True), x_t @ errors, all_terms - diagonal_terms]


def fit_factorization_machine(
    get_features: Callable[[np.ndarray], SparseMatrix],
    labels: np.ndarray,
    penalties: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
) -> FactorizationMachine:
    """Fit a model on mini-batches; ``get_features`` maps row indices to their feature matrix.

    ``penalties`` scales the L1 penalty per feature (adaptive lasso). Unless both classes are
    present, the model predicts the smoothed positive rate.
    """
    rng = np.random.default_rng(config.seed)
    n_positives = labels.sum()
    n_features = len(penalties)
    bias = np.log(
        [(n_positives + 1) / (len(labels) - n_positives + 1)], dtype=np.float32
    )
    weights = np.zeros(n_features, np.float32)
    factors = np.zeros((n_features, config.rank), "f4")
    model = FactorizationMachine(bias, weights, factors)
    if not 0 < n_positives < len(labels):
        return model

    factors += rng.normal(0, 0.02, factors.shape)
    optimizer = Adam([bias, weights, factors], config.learning_rate, config.steps)
    for _ in range(config.steps):
        rows = rng.integers(len(labels), size=config.batch_rows)
        x = get_features(rows)
        keep_indices = np.flatnonzero(
            rng.random(len(x.values), np.float32) >= config.dropout
        )
        gradients = model.gradients(
            x.keep(keep_indices), labels[rows].astype(np.float32)
        )
        gradients[2] += config.factor_decay * penalties[:, None] * factors
        _, weight_steps, factor_steps = optimizer.step(gradients)
        for parameter, step_sizes in (
            (weights, weight_steps),
            (factors.T, factor_steps.T),
        ):
            shrinkage = step_sizes * config.sparsity * penalties
            parameter -= np.clip(parameter, -shrinkage, shrinkage)
    return model
