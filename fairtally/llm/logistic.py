"""Elastic-net logistic regression on a bounded sparse sample, solved with FISTA (Beck and Teboulle, 2009)."""

from typing import NamedTuple

import numpy as np


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: SparseMatrix,
    labels: np.ndarray,
    l1: np.ndarray,
    l2: float,
    n_steps: int = 400,
) -> np.ndarray:
    """Return the weights that minimise the total log loss plus ``l1 * |w| + l2 * w^2 / 2``."""

    def log_loss(logits: np.ndarray) -> float:
        return np.logaddexp(0, logits).sum() - labels @ logits

    # Each weight's step size is inversely proportional to its curvature bound; backtracking line search scales them all.
    abs_features = features._replace(values=abs(features.values))
    curvature = (
        abs_features.transposed_times(abs_features.times(np.ones(features.shape[1])))
        / 4
        + 1e-9
    )
    scale = 1e-3
    weights = lookahead_weights = np.zeros(features.shape[1])
    logits = lookahead_logits = np.zeros(features.shape[0])
    for step in range(n_steps):
        gradient = features.transposed_times(sigmoid(lookahead_logits) - labels)
        scale = max(0.9 * scale, 1e-9)
        while True:
            prox_input = scale * curvature * lookahead_weights - gradient
            new_weights = (
                np.sign(prox_input)
                * np.maximum(abs(prox_input) - l1, 0)
                / (scale * curvature + l2)
            )
            delta = new_weights - lookahead_weights
            new_logits = features.times(new_weights)
            if (
                log_loss(new_logits)
                <= log_loss(lookahead_logits)
                + delta @ (gradient + scale * curvature * delta / 2)
                + 1e-9
            ):
                break
            scale *= 2
        momentum = step / (step + 3)
        weights, lookahead_weights = new_weights, new_weights + momentum * (
            new_weights - weights
        )
        logits, lookahead_logits = new_logits, new_logits + momentum * (
            new_logits - logits
        )
    return weights
