"""Fit an L1-regularised cumulative-logit model to sparse features using accelerated proximal gradient descent."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

L1_PENALTY = 0.25
MAX_STEPS = 1_500
TOLERANCE = 1e-4
# Minimum gap between thresholds, so that every grade has non-zero probability.
MIN_THRESHOLD_GAP = 1e-3


@dataclass(frozen=True)
class SparseCooMatrix:
    """A sparse matrix in coordinate (COO) format, with ``values`` at ``(rows, columns)``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> Self:
        """Return the transpose."""
        return replace(
            self, rows=self.columns, columns=self.rows, shape=self.shape[::-1]
        )

    def only(self, column_mask: np.ndarray) -> Self:
        """Return a copy with the columns outside ``column_mask`` set to zero."""
        entry_mask = column_mask[self.columns]
        return replace(
            self,
            rows=self.rows[entry_mask],
            columns=self.columns[entry_mask],
            values=self.values[entry_mask],
        )

    def map(self, function: Callable[[np.ndarray], np.ndarray]) -> Self:
        """Return a copy with ``function`` applied to the non-zero values."""
        return replace(self, values=function(self.values))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_cumulative_logit(
    features: SparseCooMatrix,
    grades: np.ndarray,
    penalty: float = L1_PENALTY,
    max_steps: int = MAX_STEPS,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit and return non-negative weights and ascending thresholds, one threshold per grade above 0.

    The objective is the negative log-likelihood plus ``penalty`` times the sum of the weights. Optimisation
    stops when every parameter changes by less than ``TOLERANCE``, or after ``max_steps`` iterations.
    """
    n_features = features.shape[1]
    n_thresholds = int(grades.max(initial=0))
    if n_thresholds == 0:
        return np.zeros(n_features), np.zeros(0)
    # Parameter layout: the weights, the first threshold, then the gaps between consecutive thresholds.
    lower_bounds = np.concatenate(
        [np.zeros(n_features), [-np.inf], np.full(n_thresholds - 1, MIN_THRESHOLD_GAP)]
    )
    l1_gradient = np.concatenate([np.full(n_features, penalty), np.zeros(n_thresholds)])
    # Precondition steps by each parameter's curvature; otherwise the weights of rare words barely update.
    squared_norms = features.map(np.square).transposed().times(np.ones(len(grades)))
    curvature = 1 + np.concatenate(
        [squared_norms, np.full(n_thresholds, np.count_nonzero(grades))]
    )

    current = lookahead = np.concatenate([np.zeros(n_features), np.ones(n_thresholds)])
    step_size, momentum = 1.0, 0
    for _ in range(max_steps):
        loss, gradient = _loss_and_gradient(lookahead, features, grades)
        while True:
            candidate = np.maximum(
                lookahead - step_size * (gradient + l1_gradient) / curvature,
                lower_bounds,
            )
            step = candidate - lookahead
            loss_bound = loss + gradient @ step + curvature @ step**2 / (2 * step_size)
            if _loss_and_gradient(candidate, features, grades)[0] <= loss_bound + 1e-9:
                break
            step_size /= 2
        delta = candidate - current
        current = candidate
        step_size = step_size * 1.1
        if np.abs(delta).max() < TOLERANCE:
            break
        momentum = 0 if (curvature * step) @ delta < 0 else momentum + 1
        lookahead = np.maximum(
            current + delta * momentum / (momentum + 3), lower_bounds
        )
    return current[:n_features], np.cumsum(current[n_features:])


def _loss_and_gradient(
    parameters: np.ndarray, features: SparseCooMatrix, grades: np.ndarray
) -> tuple[float, np.ndarray]:
    weights, gaps = np.split(parameters, [features.shape[1]])
    thresholds = np.concatenate([[-np.inf], np.cumsum(gaps), [np.inf]])
    scores = features.times(weights)
    lower = thresholds[grades] - scores
    upper = thresholds[grades + 1] - scores
    # For numerical stability, use sigmoid(upper) - sigmoid(lower) = sigmoid(upper) * sigmoid(-lower) * width.
    width = -np.expm1(-np.diff(thresholds))[grades]
    loss = np.sum(np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(width))
    grad_lower = sigmoid(lower) + (1 - width) / width
    grad_upper = -sigmoid(-upper) - (1 - width) / width
    grad_thresholds = np.bincount(grades, grad_lower, len(thresholds)) + np.bincount(
        grades + 1, grad_upper, len(thresholds)
    )
    grad_gaps = np.cumsum(grad_thresholds[-2:0:-1])[::-1]
    return loss, np.concatenate(
        [features.transposed().times(-grad_lower - grad_upper), grad_gaps]
    )
