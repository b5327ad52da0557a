"""Logistic regression trained with FTRL-Proximal (McMahan et al., 2013).

Each coordinate tracks an adjusted gradient sum and a sum of squared gradients. The former gives the
weight in closed form, which is exactly zero while the sum is within the L1 threshold. The latter sets
a per-coordinate learning rate, so rare features still learn quickly after common ones have converged.
"""

from dataclasses import dataclass

import numpy as np

from stardelta.llm.filters.training import logistic


@dataclass(frozen=True)
class FtrlSettings:
    """L1/L2 penalties and the per-coordinate learning rate, ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.01


class Ftrl:
    """FTRL optimiser state. ``lower_bounds`` has one entry per coordinate, giving its minimum weight."""

    def __init__(self, lower_bounds: np.ndarray, settings: FtrlSettings):
        self._floors = lower_bounds
        self._settings = settings
        self._sums = np.zeros(len(lower_bounds))
        self._squares = np.zeros(len(lower_bounds))

    def weights(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the weights that minimise the regularised loss over the examples seen so far."""
        settings = self._settings
        sums = self._sums[indices]
        soft_thresholded = np.copysign(np.maximum(np.abs(sums) - settings.l1, 0), sums)
        denominator = (
            settings.beta + np.sqrt(self._squares[indices])
        ) / settings.alpha + settings.l2
        return np.maximum(-soft_thresholded / denominator, self._floors[indices])

    def learn(
        self, indices: np.ndarray, values: np.ndarray, label: float, offset: float = 0.0
    ) -> None:
        """Update the state from one sparse example. ``indices`` must be unique; ``offset`` is added to the logit."""
        weights = self.weights(indices)
        old_sum_sq = self._squares[indices]
        gradient = (logistic(weights @ values + offset) - label) * values
        new_sum_sq = self._squares[indices] = old_sum_sq + gradient * gradient
        self._sums[indices] += (
            gradient
            - (np.sqrt(new_sum_sq) - np.sqrt(old_sum_sq))
            / self._settings.alpha
            * weights
        )

    def forget_weak(self) -> None:
        """Reset coordinates well below the L1 threshold, so one example's gradients do not accumulate over epochs."""
        reset_mask = np.abs(self._sums) <= self._settings.l1 / 2
        self._sums[reset_mask] = self._squares[reset_mask] = 0
