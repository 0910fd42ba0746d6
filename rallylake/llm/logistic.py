"""Logistic regression on unscaled sparse features. Standardising them would let the model overfit to rare words."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_GRADIENT_TOLERANCE = 1e-5
_MAX_ITERATIONS = 200


class SparseMatrix(NamedTuple):
    """A matrix in coordinate (COO) format, with an implicit last column of ones for the intercept."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(self.rows, self.values * weights[self.columns], self.shape[0])
            + weights[-1]
        )

    def column_means(self, row_weights: np.ndarray) -> np.ndarray:
        sums = np.bincount(
            self.columns, self.values * row_weights[self.rows], self.shape[1]
        )
        return np.append(sums, row_weights.sum()) / max(self.shape[0], 1)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_logistic(
    features: SparseMatrix, soft_labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the weights (intercept last) that minimise mean cross-entropy on ``soft_labels`` with an L2 ``penalty``."""

    def loss(weights: np.ndarray) -> float:
        log_odds = features.times(weights)
        return (
            np.mean(np.logaddexp(0, log_odds) - soft_labels * log_odds)
            + penalty / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1] + 1)
    for _ in range(_MAX_ITERATIONS):
        predicted = sigmoid(features.times(weights))
        gradient = features.column_means(predicted - soft_labels) + penalty * weights
        if np.linalg.norm(gradient) < _GRADIENT_TOLERANCE:
            return weights
        step = _newton_step(features, predicted * (1 - predicted), penalty, gradient)
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    raise ArithmeticError(
        f"The logistic regression did not converge in {_MAX_ITERATIONS} steps."
    )


def _newton_step(
    features: SparseMatrix, variances: np.ndarray, penalty: float, gradient: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step by conjugate gradients, until the residual norm is at most 10% of the gradient norm."""
    step = np.zeros_like(gradient)
    residual = gradient
    direction = gradient
    while (residual_norm_sq := residual @ residual) > 0.01 * (gradient @ gradient):
        hessian_product = (
            features.column_means(variances * features.times(direction))
            + penalty * direction
        )
        step_size = residual_norm_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return step
