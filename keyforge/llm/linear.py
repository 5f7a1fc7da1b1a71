"""Linear support vector machines trained in numpy."""

from __future__ import annotations

import numpy as np


def train_svm(features: np.ndarray, positive: np.ndarray, rounds: int = 150, penalty: float = 1e-4) -> np.ndarray:
    """Weights of a linear SVM, the bias last.

    ``features`` has one row per example, ``positive`` marks the examples of
    the positive class.  Minimises the squared hinge loss, both classes
    weighing the same in total, by Adam over all examples.
    """
    rows = np.concatenate([features, np.ones((len(features), 1), features.dtype)], axis=1)
    sign = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    weights = np.zeros(rows.shape[1], np.float32)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        slack = np.maximum(0, 1 - sign * (rows @ weights))
        slope = penalty * weights - 2 * ((share * sign * slack) @ rows)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights
