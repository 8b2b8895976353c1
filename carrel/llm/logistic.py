"""Logistic regression for small feature matrices, such as a bounded sample or counts pre-aggregated in Spark."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_NEWTON_STEPS = 100


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


def probability(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, ridge: float
) -> tuple[np.ndarray, float]:
    """Fit weights and an intercept by damped Newton steps. Targets are in [0, 1]; ``counts`` are frequency weights.

    The L2 penalty also applies to the intercept, so the fit is finite for a single class and all zeros for empty input.
    """
    design = np.column_stack([features, np.ones(len(targets))])

    def compute_loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            counts @ (np.logaddexp(0, logits) - targets * logits)
            + ridge * weights @ weights / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(design @ weights)
        gradient = design.T @ (counts * (predicted - targets)) + ridge * weights
        hessian = (
            design.T * (counts * predicted * (1 - predicted))
        ) @ design + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights[:-1], float(weights[-1])
