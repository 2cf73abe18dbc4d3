"""Bayesian ridge regression from a Gram matrix (MacKay 1992; Tipping 2001)."""

import numpy as np

# Shape and rate of the nearly flat gamma priors on the weight and noise precisions.
_PRIOR = 1e-6
_MAX_UPDATES = 300
# Stop iterating once the relative change in the ridge penalty falls below this value.
_CONVERGENCE_TOLERANCE = 1e-4


def _estimate_precision(degrees_of_freedom: float, sum_squares: float) -> float:
    return (max(degrees_of_freedom, 0.0) + 2 * _PRIOR) / (
        max(sum_squares, 0.0) + 2 * _PRIOR
    )


def fit_bayesian_ridge(gram_matrix: np.ndarray, target: int) -> np.ndarray:
    """Regress one column on all others, with both precisions chosen to maximise the evidence.

    ``gram_matrix`` is the sum of ``row.T @ row`` over rows that end in a constant 1. Returns one
    weight per column (0 for the target itself), followed by the intercept.
    """
    row_count = gram_matrix[-1, -1]
    means = gram_matrix[-1, :-1] / row_count
    scatter = gram_matrix[:-1, :-1] - row_count * np.outer(means, means)
    predictors = np.delete(np.arange(len(means)), target)

    eigenvalues, eigenvectors = np.linalg.eigh(scatter[np.ix_(predictors, predictors)])
    eigenvalues = np.maximum(eigenvalues, 0.0)
    rotated_xty = eigenvectors.T @ scatter[predictors, target]
    total_sum_squares = max(scatter[target, target], 0.0)

    # The ridge penalty is the ratio of weight precision to noise precision.
    penalty = total_sum_squares / row_count + np.finfo(float).eps
    rotated_coef = rotated_xty / (eigenvalues + penalty)
    for _ in range(_MAX_UPDATES):
        effective_dof = (eigenvalues / (eigenvalues + penalty)).sum()
        rss = total_sum_squares - rotated_coef @ (
            2 * rotated_xty - eigenvalues * rotated_coef
        )
        noise_precision = _estimate_precision(row_count - effective_dof, rss)
        prev_penalty = penalty
        penalty = (
            _estimate_precision(effective_dof, rotated_coef @ rotated_coef)
            / noise_precision
        )
        rotated_coef = rotated_xty / (eigenvalues + penalty)
        if abs(penalty - prev_penalty) < _CONVERGENCE_TOLERANCE * penalty:
            break

    weights = np.zeros(len(gram_matrix))
    weights[predictors] = eigenvectors @ rotated_coef
    weights[-1] = means[target] - weights[:-1] @ means
    return weights
