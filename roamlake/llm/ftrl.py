"""Multinomial logistic regression using follow-the-regularised-leader (McMahan et al., 2013) and temperature scaling."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

TEMPERATURES = np.geomspace(0.02, 50, 161)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True), dtype=np.float64)
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class Ftrl(NamedTuple):
    """FTRL optimiser, configured with learning rate parameters and elastic-net penalties.

    The optimiser state has shape (features, 2, classes) and holds adjusted gradient sums and sums of squared gradients.
    """

    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.002
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss.

        A weight is exactly 0 when the magnitude of its adjusted gradient sum is at most ``l1``.
        """
        grad_sums, sq_grad_sums = state[:, 0], state[:, 1]
        denominator = (self.beta + np.sqrt(sq_grad_sums)) / self.alpha + self.l2
        return (np.clip(grad_sums, -self.l1, self.l1) - grad_sums) / denominator

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update the state in place with one sparse example."""
        active_state = state[features]
        weights = self.weights(active_state)
        errors = softmax(values @ weights)
        errors[label] -= 1
        gradient = np.outer(values, errors)
        sq_grad_sums = active_state[:, 1] + gradient**2
        active_state[:, 0] += (
            gradient
            - (np.sqrt(sq_grad_sums) - np.sqrt(active_state[:, 1]))
            / self.alpha
            * weights
        )
        active_state[:, 1] = sq_grad_sums
        state[features] = active_state


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy on held-out examples, or 1 if there are none.

    Targets are smoothed following Platt (1999), so perfectly classified examples do not drive the temperature to 0.
    """
    if not len(labels):
        return 1.0
    num_examples, num_classes = logits.shape
    targets = (num_examples * np.eye(num_classes)[labels] + 1) / (
        num_examples + num_classes
    )

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        return -(
            targets * (scaled - np.logaddexp.reduce(scaled, axis=1, keepdims=True))
        ).sum()

    return float(min(TEMPERATURES, key=loss))
