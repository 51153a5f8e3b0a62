"""Sparse multinomial logistic regression trained with FTRL and calibrated by temperature scaling.

The update is FTRL-Proximal (McMahan et al., "Ad click prediction: a view from the trenches", 2013).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_TEMPERATURES = np.geomspace(0.05, 20, 241)


class Example(NamedTuple):
    """A labeled sparse vector: distinct feature indices, their values and a class index."""

    features: np.ndarray
    values: np.ndarray
    label: int


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularized-leader (FTRL) optimizer with L1 and L2 penalties.

    The per-coordinate learning rate is `alpha / (beta + sqrt(sum of squared gradients))`.
    """

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 2

    def fit(
        self, examples: Sequence[Example], num_features: int, num_classes: int
    ) -> np.ndarray:
        """Fit and return a feature-by-class weight matrix. The L1 penalty zeroes most entries."""
        z = np.zeros((num_features, num_classes), np.float32)
        grad_norm = np.zeros((num_features, num_classes), np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for index in rng.permutation(len(examples)):
                features, values, label = examples[index]
                old_z = z[features]
                old_grad_norm = grad_norm[features]
                weights = self._weights(old_z, old_grad_norm)
                error = softmax(values @ weights)
                error[label] -= 1
                gradient = np.outer(values, error)
                new_grad_norm = np.sqrt(old_grad_norm**2 + gradient**2)
                proximal_term = (new_grad_norm - old_grad_norm) / self.alpha * weights
                z[features], grad_norm[features] = (
                    old_z + gradient - proximal_term,
                    new_grad_norm,
                )
        return self._weights(z, grad_norm)

    def _weights(self, z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + grad_norm) / self.alpha + self.l2)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities that sum to one along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: Sequence[int]) -> float:
    """Return the temperature that minimizes held-out cross-entropy, or 1 if there are no examples.

    Label smoothing allows for one more error than was observed. Without it, a perfectly classified
    sample would push every prediction toward full confidence.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    targets = (
        np.eye(logits.shape[1])[labels] * (1 - smoothing) + smoothing / logits.shape[1]
    )
    losses = [
        np.logaddexp.reduce(logits / temperature, axis=1).sum()
        - (targets * logits).sum() / temperature
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])
