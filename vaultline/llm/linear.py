"""Logistic regression on a bounded sample, for the text classifiers."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(x: np.ndarray, y: np.ndarray, l1: float = 0.0, l2: float = 0.0,
                 steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and intercept that minimise the mean log loss plus ``l1`` and ``l2`` penalties on the weights.

    Accelerated proximal gradient steps; ``l1`` sets weights to exactly zero.
    Without rows everything is zero.
    """
    n, width = x.shape
    if not n:
        return np.zeros(width), 0.0
    x = np.column_stack([x, np.ones(n)]).astype(np.float32)
    spread = np.ones(width + 1, np.float32)
    for _ in range(20):
        spread = x.T @ (x @ spread)
        top = np.linalg.norm(spread)
        spread /= top
    rate = 1 / (0.25 * 1.05 * float(top) / n + l2)
    penalised = np.append(np.ones(width), 0.0)
    w = ahead = np.zeros(width + 1)
    momentum = 1.0
    for _ in range(steps):
        slope = x.T @ (sigmoid(x @ ahead.astype(np.float32)) - y).astype(np.float32) / n + l2 * penalised * ahead
        new = ahead - rate * slope
        new = np.sign(new) * np.maximum(np.abs(new) - rate * l1 * penalised, 0)
        grown = (1 + (1 + 4 * momentum ** 2) ** 0.5) / 2
        ahead, w, momentum = new + (momentum - 1) / grown * (new - w), new, grown
    return w[:-1], float(w[-1])
