"""Named presets for classifiers, search spaces and preprocessing stages."""

import functools

from pyspark.ml.feature import MinMaxScaler, StandardScaler

from secondcart.ml.classifiers import (
    AdaBoost,
    BoostedTrees,
    GaussianNaiveBayes,
    Logistic,
    NeighbourVote,
    NeuralNetwork,
    RandomForest,
)
from secondcart.ml.encoding import FrequencyEncoder, OrderedTargetEncoder
from secondcart.ml.imputation import CategoryImputer, IterativeImputer, MedianImputer
from secondcart.ml.oversampling import Adasyn, Smote
from secondcart.ml.preparation import Unsampled
from secondcart.ml.scaling import QuartileScaler
from secondcart.ml.selection import SearchSpace

# Each classifier family with its default hyperparameters.
CLASSIFIERS = {
    "logistic": Logistic(),
    "boosted_trees": BoostedTrees(),
    "balanced_boosted_trees": Unsampled(
        BoostedTrees(learning_rate=0.05, feature_share=1.0, class_weight="balanced")
    ),
    "random_forest": RandomForest(),
    "naive_bayes": GaussianNaiveBayes(),
    "neighbour_vote": NeighbourVote(),
    "adaboost": AdaBoost(),
    "neural_network": NeuralNetwork(),
}

# Hyperparameter grids for random search.
SEARCH_SPACES = {
    "logistic": SearchSpace(
        Logistic,
        {
            "penalty": ["none", "l1", "l2", "elasticnet"],
            "class_weight": ["balanced", "none"],
        },
    ),
    "boosted_trees": SearchSpace(
        BoostedTrees,
        {
            "learning_rate": [0.01, 0.05, 0.1, 0.2, 0.3],
            "max_depth": [3, 4, 5, 6, 8, 10, 15],
            "min_leaf": [1, 3, 5, 7],
            "min_gain": [0.0, 0.1, 0.2, 0.3, 0.4],
            "feature_share": [0.3, 0.4, 0.5, 0.7],
            "positive_weight": [1, 10, 19, 25, 50, 75, 100, 200, 300, 500, 1000],
        },
    ),
    "balanced_boosted_trees": SearchSpace(
        functools.partial(BoostedTrees, class_weight="balanced", feature_share=1.0),
        {"learning_rate": [0.01, 0.05, 0.1, 0.2, 0.3], "max_depth": [5, 6, 7, 8]},
    ),
    "random_forest": SearchSpace(
        RandomForest,
        {
            "bootstrap": [True, False],
            "max_depth": [10, 20, 30],
            "min_leaf": [1, 2, 4],
            "trees": [100, 200, 500, 1000, 2000],
        },
    ),
    "naive_bayes": SearchSpace(GaussianNaiveBayes),
    "neighbour_vote": SearchSpace(
        NeighbourVote,
        {
            "neighbours": [3, 4, 5, 7, 10, 15],
            "weights": ["uniform", "distance"],
            "metric": ["manhattan", "euclidean"],
        },
    ),
    "adaboost": SearchSpace(
        AdaBoost,
        {
            "stumps": [10, 20, 30, 50, 75, 100, 200],
            "learning_rate": [0.1, 0.5, 1.0, 1.5, 2.0],
        },
    ),
    "neural_network": SearchSpace(
        NeuralNetwork, {"hidden_layers": [(50, 50, 50), (50, 100, 50), (100,)]}
    ),
}

DEFAULT_MODELS = ("logistic", "boosted_trees")

# Available implementations for each field of ``Stages``.
STAGE_CHOICES = {
    "numeric_imputer": {"iterative": IterativeImputer, "median": MedianImputer},
    "scaler": {
        "quartile": QuartileScaler,
        "standard": functools.partial(StandardScaler, withMean=True),
        "min_max": MinMaxScaler,
    },
    "text_imputer": {"constant": CategoryImputer},
    "encoder": {"ordered_target": OrderedTargetEncoder, "frequency": FrequencyEncoder},
    "sampler": {"adasyn": Adasyn, "smote": Smote},
}


def search_space(model: str, **overrides) -> SearchSpace:
    """Return a preset's search space with ``overrides`` merged into its hyperparameter grid."""
    if model not in SEARCH_SPACES:
        raise ValueError(
            f"model must be one of {', '.join(SEARCH_SPACES)}, not {model!r}"
        )
    preset = SEARCH_SPACES[model]
    return SearchSpace(preset.build, {**preset.grid, **overrides})
