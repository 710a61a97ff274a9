"""Small fits on the driver, for models whose training rows are bounded."""

from __future__ import annotations

import numpy as np


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights, then intercept, of a logistic regression, by Newton's method.

    Without rows of both classes the weights are zero and the intercept gives
    the smoothed share of ones.
    """
    if not len(y) or y.min() == y.max():
        ones = y.sum() if len(y) else 0
        return np.append(np.zeros(x.shape[1]), np.log((ones + 1) / (len(y) - ones + 1)))
    mean, scale = x.mean(0), x.std(0) + 1e-12
    z = np.column_stack([(x - mean) / scale, np.ones(len(y))])
    ridge = penalty * len(y) * np.diag(np.append(np.ones(x.shape[1]), 0))
    weights = np.zeros(z.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ weights, -40, 40)))
        step = np.linalg.solve((z * (p * (1 - p) + 1e-9)[:, None]).T @ z + ridge,
                               z.T @ (p - y) + ridge @ weights)
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    slopes = weights[:-1] / scale
    return np.append(slopes, weights[-1] - slopes @ mean)
