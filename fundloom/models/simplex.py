"""Simplex-constrained least-squares solver for per-fund index blend weights."""

import numpy as np

_GRADIENT_TOLERANCE = 1e-14


def solve_min_norm_weights(gram: np.ndarray) -> np.ndarray:
    """Return non-negative weights ``w`` that sum to 1 and minimise ``w @ gram @ w``.

    The non-negative minimiser of ``u @ gram @ u + (sum(u) - 1) ** 2`` is proportional to ``w``,
    which reduces the problem to non-negative least squares.
    """
    diagonal = gram.diagonal()
    if diagonal.min() <= 0:
        return np.eye(len(gram))[diagonal.argmin()]
    lhs = gram / diagonal.min() + 1
    # Rescale: one bad closing price can make an index's column norm thousands of times the others'.
    scale = 1 / np.sqrt(lhs.diagonal())
    raw_weights = scale * _solve_nnls(lhs * np.outer(scale, scale), scale)
    return raw_weights / raw_weights.sum()


def _solve_nnls(lhs: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve NNLS from its normal equations using the Lawson-Hanson active-set method."""
    solution = np.zeros(len(rhs))
    for _ in range(10 * len(rhs)):
        free = solution > 0
        neg_gradient = np.where(free, 0, rhs - lhs @ solution)
        if neg_gradient.max() <= _GRADIENT_TOLERANCE:
            break
        free[neg_gradient.argmax()] = True
        while True:
            candidate = np.zeros(len(rhs))
            candidate[free] = np.linalg.lstsq(
                lhs[np.ix_(free, free)], rhs[free], rcond=None
            )[0]
            blocking = np.flatnonzero(candidate < 0)
            if not blocking.size:
                break
            step_sizes = solution[blocking] / (solution[blocking] - candidate[blocking])
            solution = np.maximum(
                solution + step_sizes.min() * (candidate - solution), 0
            )
            free[blocking[step_sizes.argmin()]] = False
        solution = candidate
    return solution
