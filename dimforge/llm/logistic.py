"""Logistic regression by Newton's method, for models with few inputs."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights, the intercept last. Without rows of both labels, only the intercept is fitted."""
    rows = np.hstack([x, np.ones((len(x), 1))])
    weights = np.zeros(rows.shape[1])
    if len(set(y.tolist())) < 2:
        weights[-1] = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
        return weights
    penalty = np.diag([ridge] * x.shape[1] + [1e-6])
    for _ in range(steps):
        p = sigmoid(rows @ weights)
        gradient = rows.T @ (p - y) + penalty @ weights
        step = np.linalg.solve((rows * (p * (1 - p) + 1e-9)[:, None]).T @ rows + penalty, gradient)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def predict(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return sigmoid(x @ weights[:-1] + weights[-1])
