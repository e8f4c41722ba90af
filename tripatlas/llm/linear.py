"""Logistic regression on sparse features with soft labels (probabilities rather than classes)."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tripatlas.llm.label_model import sigmoid

_MAX_ITERATIONS = 300
_HISTORY_SIZE = 10
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Sparse:
    """A sparse matrix in coordinate (COO) format: the ``row``, ``column`` and ``value`` of each non-zero entry."""

    shape: tuple[int, int]
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.row, self.value * vector[self.column], self.shape[0]
        ).astype(float)

    def transposed(self) -> "Sparse":
        return Sparse((self.shape[1], self.shape[0]), self.column, self.row, self.value)

    def beside(self, dense: np.ndarray) -> "Sparse":
        """Return a new matrix with the columns of ``dense`` appended."""
        row, column = np.nonzero(dense)
        return Sparse(
            (self.shape[0], self.shape[1] + dense.shape[1]),
            np.append(self.row, row),
            np.append(self.column, self.shape[1] + column),
            np.append(self.value, dense[row, column]),
        )


def fit_logistic(
    features: Sparse, targets: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Return the weights that minimise cross-entropy plus the L2 penalty ``sum(penalties * weights**2) / 2``."""
    features_transposed = features.transposed()

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features.times(weights)
        loss = (np.logaddexp(0, log_odds) - targets * log_odds).sum() + (
            penalties * weights**2
        ).sum() / 2
        return (
            loss,
            features_transposed.times(sigmoid(log_odds) - targets)
            + penalties * weights,
        )

    return _minimise_lbfgs(objective, np.zeros(features.shape[1]))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex function using L-BFGS with backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    loss, gradient = objective(point)
    for _ in range(_MAX_ITERATIONS):
        if np.abs(gradient).max() < _TOLERANCE:
            break
        step = -_newton_direction(gradient, history)
        while (trial := objective(point + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if step @ (trial[1] - gradient) <= 0:
            break
        history.append((step, trial[1] - gradient))
        point, (loss, gradient) = point + step, trial
    return point


def _newton_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas), strict=True):
        direction += step * (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        )
    return direction
