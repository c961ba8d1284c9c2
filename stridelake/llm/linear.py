"""Logistic regression on a bounded training sample."""

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_dense(
    features: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float = 1.0,
    max_iter: int = 40,
) -> tuple[float, np.ndarray]:
    """Fit the bias and weights for a few dense features by Newton's method on standardised values."""
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.05)
    design = np.column_stack([np.ones(len(features)), (features - mean) / scale])
    weights = np.zeros(design.shape[1])
    for _ in range(max_iter):
        predicted = sigmoid(design @ weights)
        gradient = design.T @ (predicted - labels) + l2_penalty * weights
        hessian = (
            design.T * (predicted * (1 - predicted))
        ) @ design + l2_penalty * np.eye(len(gradient))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0] - weights[1:] @ (mean / scale)), weights[1:] / scale
