"""AdaBoost with decision stumps (Freund and Schapire 1997).

Features are binned once, to one byte each. A row's weight is derived from its bins and the stumps
fitted so far, so it is never stored, and each new stump costs one aggregation over the same table.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondcart.ml.classifiers.common import (
    probability_vector,
    validate_setting,
    validate_positive_ints,
    build_sum_sql,
)
from secondcart.ml.examples import TrainingExamples
from secondcart.ml.kernels.boosting import weights_by_bin
from secondcart.ml.passes import Passes
from secondcart.ml.stages import Stage, declare_param
from secondcart.workspace import scratch_scope

# Weight sums have floating-point error, so errors this close to 0 or 0.5 count as those values.
_ERROR_EPSILON = 1e-12


class Stump(NamedTuple):
    """Casts its ``vote`` for label 1 if ``feature >= threshold`` equals ``rising``, else for 0."""

    feature: int
    threshold: float
    rising: bool
    vote: float


@dataclass(frozen=True)
class AdaBoost:
    """Fits up to ``stumps`` decision stumps, each minimising the weighted error in its round.

    A stump with error ``e`` gets the vote ``learning_rate * ln((1 - e) / e)``, and the weights of
    the rows it misclassifies are multiplied by ``exp(vote)``.
    """

    stumps: int = 50
    learning_rate: float = 1.0
    bins: int = 32

    def __post_init__(self):
        validate_positive_ints(self, "stumps", "bins")
        validate_setting(self, "bins", self.bins <= 255, "at most 255")
        validate_setting(self, "learning_rate", self.learning_rate > 0, "above 0")

    def fit(self, dataset: DataFrame) -> Model:
        with scratch_scope(dataset.sparkSession):
            return self.fit_examples(TrainingExamples.of(dataset))

    def fit_examples(self, examples: TrainingExamples) -> Model:
        """Like :meth:`fit`, but on examples whose binned features can be reused across fits."""
        cuts, blocks = examples.binned(self.bins)
        return AdaBoostModel(
            stumps=self._boost(Passes.of(blocks, sum(examples.counts)), cuts)
        )

    def _boost(self, passes: Passes, cuts: list[list[float]]) -> list[Stump]:
        ensemble: list[Stump] = []
        log_weights = np.zeros((2, len(cuts), self.bins + 1))
        for _ in range(self.stumps):
            sums = passes.total(weights_by_bin, log_weights=log_weights)
            weights = sums.reshape(log_weights.shape)
            feature, split_bin, rising, error = _find_best_split(weights)
            threshold = [-math.inf, *cuts[feature]][split_bin]
            if error >= 0.5 - _ERROR_EPSILON:
                break
            if error <= _ERROR_EPSILON:
                ensemble = [Stump(feature, threshold, rising, 1.0)]
                break
            vote = self.learning_rate * math.log((1 - error) / error)
            ensemble.append(Stump(feature, threshold, rising, vote))

            predicts_positive = (np.arange(self.bins + 1) >= split_bin) == rising
            log_weights[:, feature] += vote * np.array(
                [predicts_positive, ~predicts_positive]
            )
            # Keep the total weight near 1 to avoid overflow.
            log_weights[:, feature] -= math.log(weights[:, feature].sum())
        return ensemble


class AdaBoostModel(Model, Stage):
    """Scores each row by the weighted fraction of stumps that vote for label 1."""

    stumps = declare_param(
        "stumps", "feature, threshold, direction and vote of each stump"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        stumps = [Stump(*fields) for fields in self.getOrDefault(self.stumps)]
        score = F.lit(0.5)
        if stumps:
            vote_exprs = [
                f"IF((_x[{feature}] >= double('{threshold}')) = {rising}, {vote!r}D, 0D)"
                for feature, threshold, rising, vote in stumps
            ]
            total_votes = sum(stump.vote for stump in stumps)
            score = F.least(F.expr(build_sum_sql(vote_exprs)) / total_votes, F.lit(1.0))
        unpacked = dataset.withColumn("_x", vector_to_array("features"))
        return unpacked.withColumn("probability", probability_vector(score)).drop("_x")


def _find_best_split(weights: np.ndarray) -> tuple[int, int, bool, float]:
    """Return the lowest-error split's feature, first upper bin, direction and weighted error."""
    fractions = weights / weights[:, 0].sum()
    negatives_below, positives_below = fractions.cumsum(axis=2) - fractions
    rising_error = (
        positives_below + fractions[0].sum(axis=1, keepdims=True) - negatives_below
    )
    errors = np.stack([1 - rising_error, rising_error], axis=-1)
    # Round to 12 decimals so tie-breaking does not depend on the order in which tasks sum weights.
    feature, split_bin, rising = np.unravel_index(
        errors.round(12).argmin(), errors.shape
    )
    return (
        int(feature),
        int(split_bin),
        bool(rising),
        float(errors[feature, split_bin, rising]),
    )
