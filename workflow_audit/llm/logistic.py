"""Logistic regression on a bounded number of sparse rows, with support for soft (probabilistic) labels."""

from __future__ import annotations

from collections import deque

import numpy as np

from workflow_audit.llm.ragged import Ragged

_HISTORY_SIZE = 10
_MAX_STEPS = 80
_TOLERANCE = 1e-4


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


def fit_logistic(
    feature_indices: Ragged,
    feature_values: np.ndarray,
    positive_counts: np.ndarray,
    total_counts: np.ndarray,
    prior: np.ndarray,
    penalty: float,
    offset: float | np.ndarray = 0.0,
) -> np.ndarray:
    """Fit L2-regularized logistic regression with L-BFGS and return the weights, or the prior if there are no rows.

    Args:
        feature_indices, feature_values: The non-zero entries of each row.
        positive_counts, total_counts: The number of positive and total observations that each row represents.
        prior, penalty: The weights to regularize towards, and the strength of the L2 penalty.
        offset: A fixed term added to the log odds, either a scalar or one value per row.
    """

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = offset + np.bincount(
            feature_indices.owners,
            feature_values * weights[feature_indices.values],
            len(feature_indices),
        )
        residuals = total_counts * sigmoid(log_odds) - positive_counts
        deviation = weights - prior
        gradient = (
            np.bincount(
                feature_indices.values,
                feature_values * residuals[feature_indices.owners],
                len(prior),
            )
            + penalty * deviation
        )
        return (
            total_counts @ np.logaddexp(0, log_odds)
            - positive_counts @ log_odds
            + penalty * (deviation @ deviation) / 2,
            gradient,
        )

    weights, history = prior.astype(float), deque(maxlen=_HISTORY_SIZE)
    loss, gradient = loss_and_gradient(weights)
    for _ in range(_MAX_STEPS):
        step = -_apply_inverse_hessian(gradient, history)
        if -gradient @ step <= _TOLERANCE * loss + 1e-12:
            break
        while (trial := loss_and_gradient(weights + step))[
            0
        ] > loss + 1e-4 * gradient @ step:
            step /= 2
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial
    return weights


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
