"""Gradient descent utilities shared by the corpus classifiers."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Adam:
    """In-place Adam optimizer whose learning rate decays linearly to zero over ``steps``."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, steps: int
    ):
        self._state = [(p, np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        self._rate = learning_rate
        self._steps = steps
        self._done = 0

    def step(self, gradients: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Apply one update and return the element-wise step sizes for each parameter."""
        learning_rate = self._rate * (1 - self._done / self._steps)
        self._done += 1
        step_sizes = []
        for (parameter, moment1, moment2), gradient in zip(
            self._state, gradients, strict=True
        ):
            moment1 += 0.1 * (gradient - moment1)
            moment2 += 0.01 * (gradient**2 - moment2)
            step_sizes.append(
                learning_rate / (np.sqrt(moment2 / (1 - 0.99**self._done)) + 1e-8)
            )
            parameter -= step_sizes[-1] * moment1 / (1 - 0.9**self._done)
        return step_sizes
