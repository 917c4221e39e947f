"""Minimise a batch of smooth convex functions together, sharing each pass over the data."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

# Takes one point per row and returns the value and gradient of each row's function.
Objective = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

_HISTORY_SIZE = 20
# Most problems converge within this many steps; only a few stragglers need more.
_SHARED_STEPS = 20


def minimize_batched(
    objective: Objective,
    x0: np.ndarray,
    tolerance: float = 1e-4,
    max_passes: int = 1_000,
) -> np.ndarray:
    """Run batched L-BFGS with one evaluation per step, halving the step size after a rejected step.

    Stops when the expected relative decrease of every function is at most ``tolerance``, and raises
    ``RuntimeError`` if that takes more than ``max_passes`` steps. After ``_SHARED_STEPS`` steps,
    converged problems are frozen, so the objective can skip them while the rest continue.
    """
    x = x0
    value, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    step_size = np.ones((len(x), 1))
    frozen = np.zeros((len(x), 1), bool)
    for step in range(max_passes):
        direction = _lbfgs_direction(gradient, history)
        converged = frozen | (
            _rowwise_dot(gradient, direction) <= tolerance * value[:, None]
        )
        if converged.all():
            return x
        frozen = converged & (step >= _SHARED_STEPS)
        trial = np.where(frozen, x, x - step_size * direction)
        trial_value, trial_gradient = objective(trial)
        # Record rejected steps too, since they still provide curvature information.
        history.append((trial - x, trial_gradient - gradient))
        accepted = (trial_value <= value)[:, None]
        x = np.where(accepted, trial, x)
        gradient = np.where(accepted, trial_gradient, gradient)
        value = np.minimum(trial_value, value)
        step_size = np.where(accepted, 1.0, step_size / 2)
    raise RuntimeError(f"the solver did not converge in {max_passes} passes")


def _lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Run the two-loop recursion (Nocedal, 1980), skipping pairs that fail the curvature check."""
    direction, corrections = gradient, []
    for s, y in reversed(history):
        curvature = _rowwise_dot(s, y)
        has_curvature = curvature > 1e-8 * _rowwise_dot(s, s)
        rho = np.divide(
            1.0, curvature, out=np.zeros_like(curvature), where=has_curvature
        )
        alpha = rho * _rowwise_dot(s, direction)
        direction = direction - alpha * y
        corrections.append((s, y, rho, alpha))
    for s, y, rho, alpha in reversed(corrections):
        direction = direction + s * (alpha - rho * _rowwise_dot(y, direction))
    return direction


def _rowwise_dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sum(a * b, axis=1, keepdims=True)
