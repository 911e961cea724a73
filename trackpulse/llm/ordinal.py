"""Cumulative-link regression: P(level > j) = sigmoid(score - threshold j), with one score shared by all levels."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

_MAX_ITERATIONS = 200
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-6


def fit_cumulative_logit(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    levels: np.ndarray,
    prior_scales: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return maximum a posteriori (MAP) weights and ascending thresholds for sparse features in COO format.

    Example ``rows[i]`` has value ``values[i]`` for feature ``columns[i]``. ``levels`` holds each example's ordinal
    label; every level from 0 to the maximum must occur, and the maximum must be at least 1. Weight f has a normal
    prior with standard deviation ``prior_scales[f]``.
    """
    n_features = len(prior_scales)
    n_thresholds = int(levels.max())
    # Precondition by each parameter's approximate standard error to put rare and common features on a similar scale.
    weight_scales = 1 / np.sqrt(
        prior_scales**-2.0 + np.bincount(columns, minlength=n_features) / 50
    )
    threshold_scale = 1 / np.sqrt(1 + len(levels) / 50)

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # The first threshold is unconstrained and the gaps are exponentiated, which keeps the thresholds ordered.
        raw_gaps = params[n_features:] * threshold_scale
        return params[:n_features] * weight_scales, np.concatenate(
            [raw_gaps[:1], np.exp(np.clip(raw_gaps[1:], -30, 30))]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, gaps = unpack_params(params)
        bounds = np.concatenate([[-np.inf], np.cumsum(gaps), [np.inf]])
        scores = np.bincount(rows, weights[columns] * values, len(levels))
        # Avoid cancellation: sigmoid(s - a) - sigmoid(s - b) = sigmoid(s - a) * sigmoid(b - s) * (1 - exp(a - b)).
        lower_loss = np.logaddexp(0, bounds[levels] - scores)
        upper_loss = np.logaddexp(0, scores - bounds[levels + 1])
        width_factor = -np.expm1(-np.diff(bounds))[levels]
        loss = (lower_loss + upper_loss - np.log(width_factor)).sum() + (
            (weights / prior_scales) ** 2
        ).sum() / 2
        lower_grad = -np.expm1(-lower_loss)
        upper_grad = -np.expm1(-upper_loss)
        width_grad = 1 / width_factor - 1
        weight_grad = (
            np.bincount(columns, (upper_grad - lower_grad)[rows] * values, n_features)
            + weights / prior_scales**2
        )
        threshold_grad = (
            np.bincount(levels, lower_grad + width_grad)[1:]
            - np.bincount(levels, upper_grad + width_grad)[:-1]
        )
        raw_gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.concatenate(
            [[1.0], gaps[1:]]
        )
        return loss, np.concatenate(
            [weight_grad * weight_scales, raw_gap_grad * threshold_scale]
        )

    weights, gaps = unpack_params(
        _minimize(objective, np.zeros(n_features + n_thresholds))
    )
    return weights, np.cumsum(gaps)


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize ``objective`` using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_newton_step(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        improvement = loss - trial[0]
        params, (loss, gradient) = params + step, trial
        if improvement <= _TOLERANCE * max(loss, 1.0):
            break
    return params


def _newton_step(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
