"""Numerical solvers for the small models fitted on bounded-size corpus summaries."""

from collections import deque
from collections.abc import Callable

import numpy as np


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int = 200,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimise a smooth function with L-BFGS. ``objective`` returns its value and gradient."""
    x = x0
    value, gradient = objective(x)
    history = deque(maxlen=10)
    for _ in range(max_iter):
        step = _lbfgs_direction(gradient, history)
        for _ in range(40):
            new_value, new_gradient = objective(x + step)
            if new_value <= value + 1e-4 * (gradient @ step):
                break
            step /= 2
        else:
            break
        if step @ (new_gradient - gradient) > 1e-12:
            history.append((step, new_gradient - gradient))
        has_converged = value - new_value <= tolerance * max(1.0, abs(value))
        x = x + step
        value = new_value
        gradient = new_gradient
        if has_converged:
            break
    return x


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append((step @ direction) / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop() - (grad_diff @ direction) / (step @ grad_diff)
        ) * step
    return direction


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the ``x >= 0`` that minimises ``||matrix @ x - target||`` (Lawson-Hanson)."""
    solution = np.zeros(matrix.shape[1])
    tolerance = 1e-9 * max(1.0, np.abs(target).max())
    free = np.zeros(0, np.int64)
    for _ in range(30 * len(target)):
        neg_gradient = (target - matrix[:, free] @ solution[free]) @ matrix
        neg_gradient[free] = 0
        if neg_gradient.max() <= tolerance:
            break
        free = np.append(free, neg_gradient.argmax())
        while True:
            unconstrained = np.linalg.lstsq(matrix[:, free], target)[0]
            negative = np.flatnonzero(unconstrained < 0)
            if not len(negative):
                break
            # Take the largest feasible step towards that fit and fix the blocking variable at 0.
            current = solution[free]
            step_sizes = current[negative] / (
                current[negative] - unconstrained[negative]
            )
            solution[free] = np.maximum(
                current + step_sizes.min() * (unconstrained - current), 0
            )
            blocking = negative[step_sizes.argmin()]
            solution[free[blocking]] = 0
            free = np.delete(free, blocking)
        solution[free] = unconstrained
    return solution
