"""Logistic regression on a bounded sample. Targets may be probabilities."""

from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    @classmethod
    def stack(cls, parts: list["SparseRows"]) -> "SparseRows":
        row_offsets = np.cumsum([0, *(part.n_rows for part in parts)])
        return cls(
            np.concatenate(
                [part.rows + offset for part, offset in zip(parts, row_offsets)]
            ),
            np.concatenate([part.columns for part in parts]),
            np.concatenate([part.values for part in parts]),
            int(row_offsets[-1]),
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * logits))


def fit_dense(features: np.ndarray, targets: np.ndarray, penalty: float) -> np.ndarray:
    """Fit weights for a few dense features using damped Newton steps with an L2 `penalty`."""
    weights = np.zeros(features.shape[1])
    for _ in range(200):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - targets) + penalty * weights
        hessian = (features.T * probs * (1 - probs)) @ features + penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
    return weights


def fit_sparse(
    features: SparseRows,
    targets: np.ndarray,
    n_features: int,
    penalty: float,
    n_steps: int,
) -> np.ndarray:
    """Fit weights for many sparse features using Nesterov gradient descent with an L2 `penalty`."""
    step_size = 1 / (0.25 * np.square(features.values).sum() + penalty)
    weights = lookahead = np.zeros(n_features)
    for step in range(n_steps):
        residuals = sigmoid(features.dot(lookahead)) - targets
        gradient = np.bincount(
            features.columns, features.values * residuals[features.rows], n_features
        )
        prev_weights = weights
        weights = lookahead - step_size * (gradient + penalty * lookahead)
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights
