"""Loss functions for boosting. Each provides an initial margin, negative gradients and Hessians."""

from __future__ import annotations

import math

import numpy as np


class LogisticLoss:
    """Binary log loss, where the margin is the log-odds of the positive class."""

    @staticmethod
    def best_constant(positives: float, negatives: float) -> float:
        """Return the prior log-odds, adding 0.5 to each class count to keep the result finite."""
        return math.log((positives + 0.5) / (negatives + 0.5))

    @staticmethod
    def gradients(labels: np.ndarray, margins: np.ndarray) -> np.ndarray:
        """Return the negative gradient and the Hessian for each row."""
        probabilities = (1 + np.tanh(margins / 2)) / 2
        return np.stack([labels - probabilities, probabilities * (1 - probabilities)])


class SquaredLoss:
    """Squared error loss, where the margin is the expected value of the label."""

    @staticmethod
    def best_constant(positives: float, negatives: float) -> float:
        return positives / (positives + negatives)

    @staticmethod
    def gradients(labels: np.ndarray, margins: np.ndarray) -> np.ndarray:
        """Return the negative gradient and the Hessian for each row."""
        return np.stack([labels - margins, np.ones_like(margins)])


Loss = type[LogisticLoss] | type[SquaredLoss]
