"""Training, evaluation and persistence of classifiers for imbalanced data."""
