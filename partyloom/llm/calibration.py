"""Probability calibration for raw model scores."""

from dataclasses import dataclass

import numpy as np


def sigmoid(logit: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logit / 2)


@dataclass(frozen=True)
class Logistic:
    """Platt scaling of a single score. See Platt, "Probabilistic Outputs for Support Vector Machines" (1999)."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, evidence: np.ndarray, is_positive: np.ndarray) -> "Logistic":
        """Fit by maximum likelihood. Labels are smoothed so that a solution exists even for separable classes."""
        n_positive = is_positive.sum()
        n_negative = (~is_positive).sum()
        target = np.where(
            is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        inputs = np.stack([evidence, np.ones(len(evidence))], axis=1)
        weights = np.zeros(2)

        def loss(candidate_weights: np.ndarray) -> float:
            logit = inputs @ candidate_weights
            return (np.logaddexp(0, logit) - target * logit).sum()

        for _ in range(100):
            probs = sigmoid(inputs @ weights)
            hessian = inputs.T @ (
                inputs * (probs * (1 - probs))[:, None]
            ) + 1e-6 * np.eye(2)
            step = np.linalg.solve(hessian, inputs.T @ (target - probs))
            current_loss = loss(weights)
            while loss(weights + step) > current_loss:
                step /= 2
            weights += step
            if np.abs(step).max() < 1e-8:
                break
        return cls(*weights.tolist())

    def __call__(self, evidence: np.ndarray | float) -> np.ndarray:
        return sigmoid(self.slope * evidence + self.intercept)


def threshold_for_precision(
    confidence: np.ndarray, is_correct: np.ndarray, precision: float
) -> float:
    """Return the lowest confidence threshold, at least 0.5, at which accepted predictions reach ``precision``."""
    for threshold in np.linspace(0.5, 1, 500, endpoint=False).tolist():
        accepted = is_correct[confidence >= threshold]
        if accepted.sum() >= precision * len(accepted):
            return threshold
    return 1.0
