"""Logistic regression on soft labels, for a sparse sample that fits in memory."""

from __future__ import annotations

import numpy as np

_NEWTON_STEPS, _SOLVER_STEPS = 25, 40


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    targets: np.ndarray,
    l2_penalty: np.ndarray,
) -> np.ndarray:
    """Return the weights that minimize regularized cross-entropy, using damped Newton steps.

    ``rows``, ``columns`` and ``values`` give the feature matrix in COO format. ``targets``
    are probabilities, and ``l2_penalty`` is the regularization strength for each weight.
    """

    def matvec(weights: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values * weights[columns], len(targets))

    def rmatvec(vector: np.ndarray, entries: np.ndarray = values) -> np.ndarray:
        return np.bincount(columns, entries * vector[rows], len(l2_penalty))

    def compute_loss(weights: np.ndarray) -> float:
        logits = matvec(weights)
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + l2_penalty @ weights**2 / 2

    weights = np.zeros(len(l2_penalty))
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(matvec(weights))
        curvature = probabilities * (1 - probabilities)
        step = _conjugate_gradients(
            lambda vector: rmatvec(curvature * matvec(vector)) + l2_penalty * vector,
            rmatvec(probabilities - targets) + l2_penalty * weights,
            rmatvec(curvature, values**2) + l2_penalty,
        )
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss and np.abs(step).max() > 1e-6:
            step /= 2
        weights -= step
        if np.abs(step).max() <= 1e-4:
            break
    return weights


def _conjugate_gradients(matvec, rhs: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
    """Approximately solve ``matvec(x) = rhs``, preconditioned by the matrix's diagonal."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = residual / diagonal
    rho = residual @ direction
    for _ in range(_SOLVER_STEPS):
        if rho < 1e-12:
            break
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        rho, previous_rho = residual @ (residual / diagonal), rho
        direction = residual / diagonal + rho / previous_rho * direction
    return solution
