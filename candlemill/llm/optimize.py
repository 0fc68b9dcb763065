"""Limited-memory BFGS (Nocedal, 1980), for the small models that are fitted on a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 10


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimize a smooth ``objective``, which returns its value and gradient, in at most ``max_iter`` iterations."""
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        while True:
            expected_decrease = -np.vdot(gradient, step)
            if not expected_decrease > 1e-7 * max(abs(value), 1.0):
                return x
            new_value, new_gradient = objective(x + step)
            if value - new_value >= 1e-4 * expected_decrease:
                break
            step /= 2
        if np.vdot(step, new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        x = x + step
        value = new_value
        gradient = new_gradient
    return x


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the two-loop recursion over ``history``."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(np.vdot(step, direction) / np.vdot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= np.vdot(step, grad_diff) / np.vdot(grad_diff, grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction += (
            alpha - np.vdot(grad_diff, direction) / np.vdot(step, grad_diff)
        ) * step
    return direction
