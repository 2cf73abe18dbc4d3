"""Brute-force reference implementations of the algorithms, for small arrays."""

import numpy as np


def reference_bayesian_ridge(predictors, target):
    """Fit Bayesian ridge regression directly on the rows and return a prediction function."""
    x_mean = predictors.mean(axis=0)
    y_mean = target.mean()
    x, y = predictors - x_mean, target - y_mean
    noise_precision = 1 / (y.var() + 1e-16)
    weight_precision = 1.0
    gram = x.T @ x
    xty = x.T @ y
    for _ in range(50):
        covariance = np.linalg.inv(
            weight_precision * np.eye(x.shape[1]) + noise_precision * gram
        )
        weights = noise_precision * covariance @ xty
        effective_dof = x.shape[1] - weight_precision * np.trace(covariance)
        weight_precision = (effective_dof + 2e-6) / (weights @ weights + 2e-6)
        noise_precision = (len(y) - effective_dof + 2e-6) / (
            ((y - x @ weights) ** 2).sum() + 2e-6
        )
    return lambda rows: (rows - x_mean) @ weights + y_mean


def impute_row_by_row(train_values, new_values, tolerance=1e-3):
    """Iteratively impute training and new rows together, fitting only on the training rows."""
    combined = np.vstack([train_values, new_values])
    missing = np.isnan(combined)
    is_training = np.arange(len(combined)) < len(train_values)
    imputed = np.where(missing, np.nanmean(train_values, axis=0), combined)
    for _ in range(10):
        previous = imputed.copy()
        for column in np.argsort(missing[is_training].sum(axis=0), kind="stable"):
            predictors = np.delete(imputed, column, axis=1)
            is_missing = missing[:, column]
            observed = is_training & ~is_missing
            predict = reference_bayesian_ridge(
                predictors[observed], imputed[observed, column]
            )
            imputed[is_missing, column] = predict(predictors[is_missing])
        max_change = np.abs(imputed - previous)[is_training].sum(axis=1).max()
        if max_change < tolerance * np.nanmax(np.abs(train_values)):
            break
    return imputed[is_training], imputed[~is_training]


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing every positive with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = scores[labels == 1, None] - scores[labels == 0]
    return (np.sign(margins).mean() + 1) / 2


def average_precision(labels, scores) -> float:
    """Compute average precision, using each positive's score as a threshold."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    return np.mean(
        [labels[scores >= threshold].mean() for threshold in scores[labels == 1]]
    )


def log_loss(labels, scores) -> float:
    """Compute the mean negative log-likelihood of the true labels."""
    likelihoods = np.where(np.asarray(labels) == 1, scores, 1 - np.asarray(scores))
    return -np.log(likelihoods.clip(min=1e-15)).mean()


def newton_logistic_scores(features, labels):
    """Fit L2-regularized logistic regression by Newton's method and return row probabilities."""
    x = np.column_stack([features, np.ones(len(features))])
    beta = np.zeros(x.shape[1])
    penalty = np.diag([*np.ones(x.shape[1] - 1), 0])
    for _ in range(25):
        probabilities = 1 / (1 + np.exp(-x @ beta))
        hessian = (x.T * probabilities * (1 - probabilities)) @ x + penalty
        beta -= np.linalg.solve(
            hessian, x.T @ (probabilities - labels) + penalty @ beta
        )
    return probabilities
