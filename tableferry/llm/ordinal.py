"""Ordinal regression with a cumulative logit link (McCullagh, 1980), fitted on sparse examples.

A single weight vector scores each text, and ordered thresholds map the score to a grade:
P(grade >= k) = sigmoid(score - threshold_k).
"""

from collections import deque
from collections.abc import Callable

import numpy as np

_THRESHOLD_PENALTY = 1e-3
_LBFGS_HISTORY_SIZE = 8
_TOLERANCE = 1e-6


def fit_cumulative_link(
    indptr: np.ndarray,
    indices: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    max_steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and increasing thresholds by maximum likelihood, with L2 term ``penalty * ||weights||^2 / 2``.

    Examples are in CSR format: example ``i`` has the feature ``indices`` and ``values`` in ``indptr[i]:indptr[i + 1]``
    and must have at least one. ``labels[i]`` is the zero-based index of its grade.
    """
    n_thresholds = labels.max()
    n_features = indices.max() + 1
    row_lengths = np.diff(indptr)

    def compute_thresholds(params: np.ndarray) -> np.ndarray:
        """Compute the thresholds from the first one and the log gaps, a parameterization that keeps them ordered."""
        return np.cumsum([params[0], *np.exp(params[1:n_thresholds])])

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = np.add.reduceat(params[n_thresholds:][indices] * values, indptr[:-1])
        bounds = np.array([-np.inf, *compute_thresholds(params), np.inf])
        p_at_least, p_above = (
            0.5 + 0.5 * np.tanh((scores - bounds[labels + offset]) / 2)
            for offset in (0, 1)
        )
        likelihood = np.maximum(p_at_least - p_above, 1e-12)
        lower_grad = p_at_least * (1 - p_at_least) / likelihood
        upper_grad = -p_above * (1 - p_above) / likelihood
        threshold_grad = (
            np.bincount(labels, lower_grad)[1:] + np.bincount(labels, upper_grad)[:-1]
        )
        gap_grad = threshold_grad[::-1].cumsum()[::-1] * [
            1,
            *np.exp(params[1:n_thresholds]),
        ]
        weight_grad = np.bincount(
            indices,
            np.repeat(1 - p_at_least - p_above, row_lengths) * -values,
            n_features,
        )
        l2_grad = np.concatenate(
            [
                _THRESHOLD_PENALTY * params[:n_thresholds],
                penalty * params[n_thresholds:],
            ]
        )
        return (
            _dot(l2_grad, params) / 2 - np.log(likelihood).sum(),
            np.concatenate([gap_grad, weight_grad]) + l2_grad,
        )

    fitted_params = _minimize(
        loss_and_grad, np.zeros(n_thresholds + n_features), max_steps
    )
    return fitted_params[n_thresholds:], compute_thresholds(fitted_params)


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product with a deterministic summation order, which multithreaded BLAS does not guarantee."""
    return np.einsum("i,i", left, right)


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Minimize ``objective`` using L-BFGS with a backtracking line search."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, grad = objective(params)
    for _ in range(max_steps):
        direction, alphas = -grad, []
        for param_delta, grad_delta, curvature in reversed(history):
            alphas.append(_dot(param_delta, direction) / curvature)
            direction -= alphas[-1] * grad_delta
        direction *= (
            history[-1][2] / _dot(history[-1][1], history[-1][1])
            if history
            else 1 / (1 + abs(grad).max())
        )
        for (param_delta, grad_delta, curvature), alpha in zip(
            history, reversed(alphas)
        ):
            direction += (alpha - _dot(grad_delta, direction) / curvature) * param_delta
        for _ in range(40):
            new_loss, new_grad = objective(params + direction)
            if new_loss <= loss + 1e-4 * _dot(grad, direction):
                break
            direction /= 2
        if not loss - new_loss > _TOLERANCE * abs(loss):
            break
        if (curvature := _dot(direction, new_grad - grad)) > 0:
            history.append((direction, new_grad - grad, curvature))
        params = params + direction
        loss = new_loss
        grad = new_grad
    return params
