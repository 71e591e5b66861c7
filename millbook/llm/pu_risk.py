"""Non-negative risk estimator for positive-unlabelled (PU) learning (Kiryo, Niu, du Plessis and Sugiyama, 2017).

Unlabelled data is a mixture of both classes, with positive class prior `prior`. The negative-class risk is
therefore the risk of classifying all unlabelled data as negative, minus `prior` times the same risk on the positives.
A model that overfits the labelled positives drives this estimate below zero, which is impossible for a true risk.
The estimate is clamped at zero so that further overfitting is not rewarded.

With logistic loss and a linear model the total risk is convex, so Newton's method converges in a few passes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Width of the softplus that smooths the clamp at zero, since Newton's method needs a second derivative.
_SMOOTHING_WIDTH = 2e-3
_TOLERANCE = 1e-5


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


class Risk(NamedTuple):
    """A risk or summed loss at given weights, with its gradient (`slope`) and Hessian (`curvature`)."""

    value: float
    slope: np.ndarray
    curvature: np.ndarray

    def flat(self) -> np.ndarray:
        """Flatten into a single vector that can be summed across partitions."""
        return np.concatenate(([self.value], self.slope, self.curvature.ravel()))

    @classmethod
    def from_flat(cls, vector: np.ndarray, n_features: int) -> Risk:
        return cls(
            vector[0],
            vector[1 : n_features + 1],
            vector[n_features + 1 :].reshape(n_features, n_features),
        )


def compute_negative_class_loss(
    features: np.ndarray, sample_weights: np.ndarray, weights: np.ndarray
) -> Risk:
    """Return the sample-weighted sum of logistic losses, treating every row as negative."""
    margins = features @ weights
    probs = sigmoid(margins)
    scaled_features = features * np.sqrt(sample_weights * probs * (1 - probs))[:, None]
    return Risk(
        sample_weights @ np.logaddexp(0, margins),
        (sample_weights * probs) @ features,
        scaled_features.T @ scaled_features,
    )


@dataclass(frozen=True)
class NonNegativeRisk:
    """The L2-regularized non-negative PU objective.

    `losses` makes one pass over the data and returns the mean `compute_negative_class_loss` of the positive rows
    and of the unlabelled rows.

    The last feature is the intercept (constant 1). All other weights are penalized by `penalty` times half their square.
    """

    losses: Callable[[np.ndarray], tuple[Risk, Risk]]
    mean_positive: np.ndarray
    prior: float
    penalty: float

    def at(self, weights: np.ndarray) -> Risk:
        positive_loss, unlabelled_loss = self.losses(weights)
        negative_risk = Risk.from_flat(
            unlabelled_loss.flat() - self.prior * positive_loss.flat(), len(weights)
        )
        clamp_grad = sigmoid(negative_risk.value / _SMOOTHING_WIDTH)
        clamp_hessian = (
            clamp_grad
            * (1 - clamp_grad)
            / _SMOOTHING_WIDTH
            * np.outer(negative_risk.slope, negative_risk.slope)
        )
        l2_coeffs = self.penalty * (np.arange(len(weights)) < len(weights) - 1)
        # A row's positive-class loss equals its negative-class loss minus its margin.
        return Risk(
            self.prior * (positive_loss.value - self.mean_positive @ weights)
            + _SMOOTHING_WIDTH * np.logaddexp(0, negative_risk.value / _SMOOTHING_WIDTH)
            + l2_coeffs @ weights**2 / 2,
            self.prior * (positive_loss.slope - self.mean_positive)
            + clamp_grad * negative_risk.slope
            + l2_coeffs * weights,
            self.prior * positive_loss.curvature
            + clamp_grad * negative_risk.curvature
            + clamp_hessian
            + np.diag(l2_coeffs),
        )

    def minimum(self, max_passes: int) -> np.ndarray:
        """Minimize the risk with damped Newton steps and return the best weights found within `max_passes`.

        The step size is reduced whenever a step fails to lower the risk.
        """
        weights = np.zeros(len(self.mean_positive))
        weights[-1] = np.log(self.prior / (1 - self.prior))
        risk, step_size = self.at(weights), 1.0
        for _ in range(max_passes - 1):
            newton_step = np.linalg.solve(risk.curvature, risk.slope)
            if newton_step @ risk.slope < _TOLERANCE * self.prior:
                break
            candidate_risk = self.at(weights - step_size * newton_step)
            if candidate_risk.value < risk.value:
                weights = weights - step_size * newton_step
                risk = candidate_risk
                step_size = min(2 * step_size, 1.0)
            else:
                step_size /= 3
        return weights
