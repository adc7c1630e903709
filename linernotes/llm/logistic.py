"""Logistic regression on a bounded sample of sparse feature vectors."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 200
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-6


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed(self) -> "SparseRows":
        """Return the transpose."""
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])

    def beside(self, dense: np.ndarray) -> "SparseRows":
        """Return this matrix horizontally stacked with a dense matrix."""
        rows, columns = np.nonzero(dense)
        return SparseRows(
            np.concatenate([self.rows, rows]),
            np.concatenate([self.columns, columns + self.shape[1]]),
            np.concatenate([self.values, dense[rows, columns]]),
            (self.shape[0], self.shape[1] + dense.shape[1]),
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], n_params: int
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with backtracking line search."""
    params = np.zeros(n_params)
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            step = step * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
        for param_delta, grad_delta in history:
            step = step + param_delta * (
                alphas.pop() - grad_delta @ step / (param_delta @ grad_delta)
            )
        if -(gradient @ step) <= _TOLERANCE * max(loss, 1):
            break
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def fit_logistic(
    features: SparseRows, labels: np.ndarray, sample_weights: np.ndarray, ridge: float
) -> np.ndarray:
    """Return the weights that minimise sample-weighted log loss plus an L2 (ridge) penalty."""
    features_t = features.transposed()

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features.times(weights)
        loss = (np.logaddexp(0, logits) - labels * logits) @ sample_weights
        gradient = features_t.times((sigmoid(logits) - labels) * sample_weights)
        return loss + ridge / 2 * (weights @ weights), gradient + ridge * weights

    return _minimise_lbfgs(objective, features.shape[1])
