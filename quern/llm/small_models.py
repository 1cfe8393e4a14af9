"""Logistic regression for bounded training samples with few features."""

from __future__ import annotations

import numpy as np

MAX_STEPS = 100


def sigmoid(logit: np.ndarray | float) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0.0, -logit))


def fit_logistic(
    x: np.ndarray, y: np.ndarray, prior: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit logistic regression weights to 0/1 labels with an L2 ``penalty`` centred on ``prior``."""

    def loss(weights: np.ndarray) -> float:
        log_loss = np.logaddexp(0.0, x @ weights).sum() - y @ x @ weights
        return log_loss + penalty / 2 * np.square(weights - prior).sum()

    weights = prior.astype(float)
    for _ in range(MAX_STEPS):
        p = sigmoid(x @ weights)
        hessian = (x.T * p * (1 - p)) @ x + penalty * np.eye(len(prior))
        step = np.linalg.solve(hessian, x.T @ (y - p) - penalty * (weights - prior))
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return weights
