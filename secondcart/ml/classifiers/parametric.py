"""Parametric classifiers that produce MLlib models."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    NaiveBayesModel,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondcart.limits import NETWORK_PACKED_ROWS
from secondcart.ml.classifiers.common import validate_setting, validate_positive_ints
from secondcart.ml.examples import TrainingExamples, to_labelled_vectors
from secondcart.ml.kernels.network import GROUP_ROWS, loss_and_gradient, pack_groups
from secondcart.ml.lbfgs import minimise
from secondcart.ml.passes import Passes

# Approximate per-row cost of a neural network, relative to a linear model.
_ROW_COST = 2


@dataclass(frozen=True)
class GaussianNaiveBayes:
    """Naive Bayes classifier that models features as independent Gaussians within each class."""

    def fit(self, dataset: DataFrame) -> NaiveBayesModel:
        return NaiveBayes(modelType="gaussian").fit(dataset)


@dataclass(frozen=True)
class NeuralNetwork:
    """Multilayer perceptron with sigmoid activations, trained with L-BFGS to minimise log loss.

    MLlib has lower startup overhead per pass, while NumPy has higher throughput. Large datasets
    are therefore packed for NumPy, using the same initial weights, objective and optimiser steps.
    """

    hidden_layers: tuple[int, ...] = (100,)
    max_iterations: int = 200
    seed: int = 0

    def __post_init__(self):
        layers_valid = all(
            isinstance(units, int) and units >= 1 for units in self.hidden_layers
        )
        validate_setting(self, "hidden_layers", layers_valid, "whole numbers from 1")
        validate_positive_ints(self, "max_iterations")

    def fit(self, dataset: DataFrame) -> MultilayerPerceptronClassificationModel:
        return self.fit_examples(TrainingExamples.of(dataset))

    def fit_examples(
        self, examples: TrainingExamples
    ) -> MultilayerPerceptronClassificationModel:
        """Like :meth:`fit`, on examples whose feature count is available without packing them."""
        dataset = examples.rows
        num_rows = sum(examples.counts)
        layers = [examples.width, *self.hidden_layers, 2]
        if num_rows >= NETWORK_PACKED_ROWS.of(dataset.sparkSession):
            return self._fit_packed(dataset, layers, num_rows)
        return self._estimator(layers, maxIter=self.max_iterations).fit(dataset)

    def _estimator(
        self, layers: list[int], **settings
    ) -> MultilayerPerceptronClassifier:
        return MultilayerPerceptronClassifier(
            layers=layers, blockSize=GROUP_ROWS, seed=self.seed, **settings
        )

    def _fit_packed(
        self, dataset: DataFrame, layers: list[int], num_rows: int
    ) -> MultilayerPerceptronClassificationModel:
        # A zero-iteration fit is the only way to make MLlib initialise weights or load given ones.
        zeros = array_to_vector(F.array_repeat(F.lit(0.0), layers[0])).alias("features")
        dummy_data = dataset.sparkSession.range(0, 1, 1, 1).select(
            F.col("id").alias("label"), zeros
        )
        initial_weights = (
            self._estimator(layers, maxIter=0).fit(dummy_data).weights.toArray()
        )

        blocks = to_labelled_vectors(dataset).mapInArrow(
            pack_groups, "groups long, cells binary"
        )
        try:
            # Cache first for data locality: each task then reads blocks on its own executor.
            blocks.persist().count()
            passes = Passes.of(blocks, num_rows * _ROW_COST)

            def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
                sums = passes.total(loss_and_gradient, layers=layers, weights=weights)
                return sums[1] / sums[0], sums[2:] / sums[0]

            weights = minimise(objective, initial_weights, self.max_iterations)
        finally:
            blocks.unpersist()
        return self._estimator(layers, maxIter=0, initialWeights=weights).fit(
            dummy_data
        )
