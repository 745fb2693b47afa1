"""A linear positive-unlabelled (PU) classifier trained with the non-negative risk estimator (Kiryo et al., 2017)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class SparseMatrix(NamedTuple):
    """A sparse matrix with ``n_rows`` rows, in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    def transposed_times(self, vector: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], n_columns)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def risk_gradients(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the sigmoid-loss risk with respect to the positive and unlabelled margins.

    Unlabelled examples are positive with probability ``prior``, so the negative-class risk is estimated as the loss of
    labelling them all negative, minus ``prior`` times the loss of labelling the positives negative. The true risk is
    non-negative, so a negative estimate means the model has overfitted the positives. In that case, the returned
    gradients push the estimate back up instead.
    """
    p, u = sigmoid(positive), sigmoid(unlabelled)
    positive_grad = prior * p * (1 - p) / len(p)
    unlabelled_grad = u * (1 - u) / len(u)
    if u.mean() < prior * p.mean():
        return positive_grad, -unlabelled_grad
    return -2 * positive_grad, unlabelled_grad


def fit(
    positive: SparseMatrix,
    unlabelled: SparseMatrix,
    prior: float,
    l2_penalties: np.ndarray,
    n_steps: int = 600,
    learning_rate: float = 30.0,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias by gradient descent, minimising the risk plus ``l2_penalties * weights**2 / 2``.

    Weights are constrained to be non-negative, so a feature can only be evidence for the positive class. Features that
    are rare among the positives get a higher learning rate. Otherwise the decreasing bias would saturate the sigmoid
    for their examples before their weights had grown.
    """
    support = np.bincount(positive.columns, minlength=len(l2_penalties)).clip(1)
    step_sizes = learning_rate * np.sqrt(support.max(initial=1) / support)
    weights = np.zeros(len(l2_penalties))
    bias = float(np.log(prior / (1 - prior)))
    for _ in range(n_steps):
        margins = positive.times(weights) + bias, unlabelled.times(weights) + bias
        positive_grad, unlabelled_grad = risk_gradients(*margins, prior)
        gradient = positive.transposed_times(positive_grad, len(weights))
        gradient = gradient + unlabelled.transposed_times(unlabelled_grad, len(weights))
        weights = np.maximum(weights - step_sizes * gradient, 0) / (
            1 + step_sizes * l2_penalties
        )
        bias -= 0.1 * learning_rate * (positive_grad.sum() + unlabelled_grad.sum())
    return weights, bias
