"""Solvers for exact fits. Spark aggregates the rows; only the update steps are solved on the driver."""

from collections.abc import Callable

import numpy as np

TOLERANCE = 1e-11
MAX_STEPS = 200
MAX_PLAIN_STEPS, STEPS_MIXED = 2_000, 10
# Convergence is quadratic: the error remaining after a step is about the square of that step.
STEP_TOLERANCE = 1e-7


def minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]],
    start: np.ndarray,
) -> np.ndarray:
    """Return the weights that minimise a strictly convex loss, using Newton's method with step halving.

    ``loss_fn`` returns the loss, gradient and Hessian.
    """
    weights = start
    best_loss = np.inf
    step = np.zeros_like(start)
    for _ in range(MAX_STEPS):
        loss, gradient, hessian = loss_fn(weights - step)
        if loss > best_loss + TOLERANCE:
            step = step / 2
            continue
        weights = weights - step
        best_loss = loss
        step = np.linalg.solve(hessian, gradient)
        if np.abs(step).max() < STEP_TOLERANCE:
            return weights - step
    raise ArithmeticError(f"no convergence in {MAX_STEPS} steps")


def fit_to_totals(
    observed: np.ndarray,
    expected_fn: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    start: np.ndarray,
) -> np.ndarray:
    """Find the positive maximum-likelihood weights by matching expected totals to the ``observed`` totals.

    ``expected_fn`` returns the expected totals and their Jacobian with respect to the log weights.
    Weights are only identifiable up to scale, so steps are solved by least squares. Steps are damped
    so that the likelihood always increases (Sun and Tran-Dinh, Generalized self-concordant
    functions, 2019).
    """
    weights = start
    for _ in range(MAX_STEPS):
        expected, jacobian = expected_fn(weights)
        if np.all(np.abs(observed - expected) <= TOLERANCE * observed):
            return weights
        scale = np.sqrt(observed)
        scaled_jacobian = jacobian / np.outer(scale, scale)
        scaled_residuals = (observed - expected) / scale
        step = (
            np.linalg.lstsq(scaled_jacobian, scaled_residuals, rcond=1e-13)[0] / scale
        )
        step_range = np.ptp(step)
        weights = weights * np.exp(
            (step - step.mean()) * np.log1p(step_range) / step_range
        )
    raise ArithmeticError(f"no convergence in {MAX_STEPS} steps")


def find_fixed_point(
    step_fn: Callable[[np.ndarray], np.ndarray], start: np.ndarray
) -> np.ndarray:
    """Find the fixed point of a convergent iteration, for models too large to compute a Hessian.

    Anderson acceleration picks the combination of recent iterates that minimises the residual. It
    restarts with an unaccelerated step whenever the residual fails to decrease.
    """
    weights, history = start, []
    for _ in range(MAX_PLAIN_STEPS):
        step = step_fn(weights)
        if np.all(np.abs(step) < TOLERANCE):
            return weights
        if len(history) > 1 and not step @ step < history[-1][1] @ history[-1][1]:
            history = history[-1:]
        else:
            history = [*history[-STEPS_MIXED:], (weights + step, step)]
        iterates, steps = map(np.array, zip(*history))
        coefficients = np.linalg.lstsq(
            np.diff(steps, axis=0).T, steps[-1], rcond=1e-10
        )[0]
        weights = iterates[-1] - coefficients @ np.diff(iterates, axis=0)
    raise ArithmeticError(f"no convergence in {MAX_PLAIN_STEPS} steps")
