"""Small linear models fitted with numpy on bounded samples."""

from __future__ import annotations

import numpy as np


def fit_logistic(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, labels: np.ndarray, width: int,
                 ridge: float = 1e-3, steps: int = 300) -> np.ndarray:
    """Weights of a logistic model, the intercept last.

    Features are given as (row, column, value) triples with columns below
    ``width``; both classes count the same.  Accelerated gradient steps with a size
    from the largest row norm need no tuning."""
    n = len(labels)
    weights = np.zeros(width + 1)
    if n == 0 or labels.min() == labels.max():
        weights[-1] = 0.0 if n == 0 else 8.0 * (2 * labels[0] - 1)
        return weights
    share = np.where(labels == 1, 0.5 / (labels == 1).sum(), 0.5 / (labels == 0).sum())
    norm = np.bincount(rows, values**2, n) + 1
    step = 4.0 / (norm.max() + 4 * ridge)
    ahead, momentum = weights.copy(), 1.0
    for _ in range(steps):
        score = np.bincount(rows, values * ahead[columns], n) + ahead[-1]
        error = share * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels)
        slope = np.append(np.bincount(columns, values * error[rows], width), error.sum())
        slope[:-1] += ridge * ahead[:-1]
        new = ahead - step * slope
        later = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / later * (new - weights)
        weights, momentum = new, later
    return weights


def sigmoid(score):
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))
