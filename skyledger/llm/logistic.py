"""Logistic regression on a bounded sample of sparse rows, with Platt scaling to calibrate its margins."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Example(NamedTuple):
    slots: np.ndarray
    values: np.ndarray
    label: float


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * margins))


def fit_logistic(
    examples: Sequence[Example], n_features: int, *, epochs: int = 6, decay: float = 0.1
) -> np.ndarray:
    """Fit weights by stochastic gradient descent, applying a weight decay of `decay` before each epoch.

    The intercept is fitted jointly but not returned, because calibration refits it.
    """
    weights, intercept = np.zeros(n_features), 0.0
    mean_squared_norm = np.mean(
        [example.values @ example.values for example in examples] or [1.0]
    )
    for learning_rate in np.linspace(0.5, 0, epochs, endpoint=False) ** 2:
        weights *= 1 - decay
        for indices, values, label in examples:
            step = learning_rate * (
                label - sigmoid(weights[indices] @ values + intercept)
            )
            weights[indices] += step / mean_squared_norm * values
            intercept += step
    return weights


def fit_calibration(
    margins: np.ndarray, labels: np.ndarray, *, steps: int = 500
) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to probabilities (Platt, 1999).

    Targets are smoothed according to class size, so perfectly separable data still gives finite values. Each step
    uses an upper bound on the curvature of the loss, so it cannot overshoot.
    """
    n_positive = labels.sum()
    targets = np.where(
        labels > 0,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    mean_margin = margins.mean() if len(margins) else 0.0
    design_matrix = np.column_stack([margins - mean_margin, np.ones(len(margins))])
    update_matrix = 4 * np.linalg.pinv(design_matrix)
    coefficients = np.zeros(2)
    for _ in range(steps):
        coefficients += update_matrix @ (
            targets - sigmoid(design_matrix @ coefficients)
        )
    return float(coefficients[0]), float(
        coefficients[1] - coefficients[0] * mean_margin
    )
