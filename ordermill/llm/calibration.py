"""Probability calibration with temperature scaling and Platt scaling.

Both methods use label smoothing (Platt, "Probabilistic outputs for support vector machines",
1999), which keeps the fitted parameters finite on perfectly separable data.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_TEMPERATURES = np.geomspace(0.05, 20, 121)
_NEWTON_STEPS, _RIDGE = 30, 1e-3


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to class probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(logits / 2)) / 2


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy on held-out ``logits``, or 1 if empty."""
    num_samples, num_classes = logits.shape
    if not num_samples:
        return 1.0
    targets = (np.eye(num_classes)[labels] * num_samples + 1) / (
        num_samples + num_classes
    )
    losses = [
        -(targets * np.log(softmax(logits / t) + 1e-300)).sum() for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


@dataclass(frozen=True)
class PlattScale:
    """A monotonically non-decreasing logistic mapping from scores to probabilities."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, scores: np.ndarray, is_positive: np.ndarray) -> PlattScale:
        """Fit by Newton's method, falling back to a constant if the slope is not positive."""
        num_positive = is_positive.sum()
        num_negative = (~is_positive).sum()
        targets = np.where(
            is_positive, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
        )
        inputs = np.column_stack([scores, np.ones(len(scores))])
        coefs = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            fitted = sigmoid(inputs @ coefs)
            hessian = (inputs.T * fitted * (1 - fitted)) @ inputs + _RIDGE * np.eye(2)
            coefs -= np.linalg.solve(
                hessian, inputs.T @ (fitted - targets) + _RIDGE * coefs
            )
        if coefs[0] <= 0:
            return cls(0.0, float(np.log(targets.mean() / (1 - targets.mean()))))
        return cls(*coefs.tolist())

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return the calibrated positive class probability for each score."""
        return sigmoid(self.slope * scores + self.intercept)
