"""A small logistic regression for calibrating scores."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 30) -> tuple[np.ndarray, float]:
    """Weights and bias by Newton's method with a ridge penalty; with fewer than two classes, only the bias tells."""
    if not len(y):
        return np.zeros(x.shape[1]), 0.0
    if y.min() == y.max():
        return np.zeros(x.shape[1]), float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    design = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag([ridge] * x.shape[1] + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(steps):
        p = sigmoid(design @ weights)
        slope = design.T @ (p - y) + penalty @ weights
        curve = (design * (p * (1 - p) + 1e-9)[:, None]).T @ design + penalty
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
    return weights[:-1], float(weights[-1])
