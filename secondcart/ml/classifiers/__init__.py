"""Classifiers, each a set of validated hyperparameters with a ``fit`` method.

They train on a materialized table of ``label`` and ``features``, and their models add a
``probability`` vector, so they are interchangeable with MLlib's built-in estimators.
"""

from secondcart.ml.classifiers.adaboost import AdaBoost
from secondcart.ml.classifiers.boosting import BoostedTrees
from secondcart.ml.classifiers.forest import RandomForest
from secondcart.ml.classifiers.logistic import Logistic
from secondcart.ml.classifiers.neighbour_vote import NeighbourVote
from secondcart.ml.classifiers.parametric import GaussianNaiveBayes, NeuralNetwork

__all__ = [
    "AdaBoost",
    "BoostedTrees",
    "GaussianNaiveBayes",
    "Logistic",
    "NeighbourVote",
    "NeuralNetwork",
    "RandomForest",
]
