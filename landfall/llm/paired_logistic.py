"""Sparse logistic regression with a penalty on score differences between paired examples."""

from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """A sparse matrix with `n_rows` rows in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.n_rows)

    def transposed_times(self, vector: np.ndarray, n_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector."""
        return np.bincount(self.columns, self.values * vector[self.rows], n_columns)

    def curvature(self, scales: np.ndarray) -> np.ndarray:
        """Return a diagonal upper bound on the Gram matrix, tightest where `scales` is largest."""
        abs_matrix = self._replace(values=np.abs(self.values))
        return (
            abs_matrix.transposed_times(abs_matrix.times(scales), len(scales)) / scales
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    examples: SparseRows,
    labels: np.ndarray,
    differences: SparseRows,
    pair_penalty: float,
    l1_penalties: np.ndarray,
    iterations: int = 1000,
) -> tuple[np.ndarray, float]:
    """Fit the weights and intercept using accelerated proximal gradient descent.

    The objective is the summed log loss, plus `pair_penalty` times half the squared logit of each
    row of `differences`, plus an L1 term weighted by `l1_penalties`, which must all be positive.
    """
    n_features = len(l1_penalties)
    n_examples = examples.n_rows
    n_params = n_features + 1
    examples = SparseRows(
        np.concatenate([examples.rows, np.arange(n_examples)]),
        np.concatenate([examples.columns, np.full(n_examples, n_features)]),
        np.concatenate([examples.values, np.ones(n_examples)]),
        n_examples,
    )
    # Weakly regularized weights move furthest from zero, so they get the largest step sizes.
    scales = np.append(1 / l1_penalties, 1)
    step_sizes = 1 / (
        examples.curvature(scales) / 4
        + pair_penalty * differences.curvature(scales)
        + 1e-3
    )
    shrinkage = step_sizes * np.append(l1_penalties, 0)

    weights = lookahead = np.zeros(n_params)
    for iteration in range(iterations):
        loss_grad = examples.transposed_times(
            sigmoid(examples.times(lookahead)) - labels, n_params
        )
        pair_grad = differences.transposed_times(differences.times(lookahead), n_params)
        updated = lookahead - step_sizes * (loss_grad + pair_penalty * pair_grad)
        prev_weights = weights
        weights = updated - updated.clip(-shrinkage, shrinkage)
        lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
    return weights[:-1], float(weights[-1])
