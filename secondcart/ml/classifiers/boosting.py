"""Gradient-boosted trees with second-order split gains and leaf values (Chen and Guestrin, 2016).

Features are binned once, to one byte each, and every pass aggregates gradient and Hessian
histograms by node, feature and bin. Growing one tree at a time would cost a pass for each level of
each tree. Instead, consecutive trees are pipelined, each one level behind the previous tree, so a
pass completes one tree and 100 trees of depth 5 take 104 passes rather than 500.

A tree's upper splits therefore use gradients that are stale by a few trees. Its leaf values do
not: they are the Newton step over all rows, given all earlier trees.
"""

import functools
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondcart.ml.classifiers.common import (
    CLASS_WEIGHTS,
    MAX_DEPTH,
    validate_setting,
    validate_positive_ints,
    validate_choice,
)
from secondcart.ml.examples import TrainingExamples
from secondcart.ml.kernels.arrays import sigmoid, to_lists
from secondcart.ml.kernels.boosting import (
    NO_BIN,
    HistogramRequest,
    Tree,
    add_trees,
    derivatives_by_bin,
    predict_log_odds,
    to_bins,
)
from secondcart.ml.passes import Passes
from secondcart.ml.stages import Stage, declare_param
from secondcart.workspace import materialize, scratch_scope

# Maximum histogram cells (16 bytes each) per pass. Remaining nodes are deferred to the next pass.
_CELLS_PER_PASS = 1 << 20

# Materialize the log odds after this many trees to limit how many trees a pass must evaluate.
_TREES_PER_TABLE = 25

# Approximate per-row cost of a pass, relative to a plain sum.
_ROW_COST = 2

_MIN_SPLIT_GAIN = 1e-6


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted tree classifier that minimises log loss, starting from probability 0.5.

    Positive rows are weighted by ``positive_weight``, on top of any balanced class weights.
    ``min_leaf`` is the minimum Hessian sum in each child of a split; a row with probability 0.5
    contributes a quarter of its weight. ``min_gain`` is the minimum reduction in total loss needed
    to split. ``leaf_penalty`` is the L2 weight on half the squared leaf values. ``feature_share``
    is the fraction of features randomly sampled for each tree.
    """

    trees: int = 100
    learning_rate: float = 0.1
    max_depth: int = 5
    min_leaf: float = 1
    min_gain: float = 0.0
    feature_share: float = 0.7
    positive_weight: float = 1.0
    class_weight: str = "none"
    bins: int = 32
    seed: int = 0
    leaf_penalty: float = 1.0

    def __post_init__(self):
        validate_positive_ints(self, "trees", "max_depth", "bins")
        validate_setting(self, "min_leaf", self.min_leaf >= 0, "at least 0")
        validate_setting(
            self, "max_depth", self.max_depth <= MAX_DEPTH, f"at most {MAX_DEPTH}"
        )
        validate_setting(
            self, "bins", 2 <= self.bins < NO_BIN, f"from 2 to {NO_BIN - 1}"
        )
        validate_setting(
            self, "learning_rate", 0 < self.learning_rate <= 1, "above 0 and at most 1"
        )
        validate_setting(self, "min_gain", self.min_gain >= 0, "at least 0")
        validate_setting(
            self, "feature_share", 0 < self.feature_share <= 1, "above 0 and at most 1"
        )
        validate_setting(self, "positive_weight", self.positive_weight > 0, "above 0")
        validate_setting(self, "leaf_penalty", self.leaf_penalty > 0, "above 0")
        validate_choice(self, "class_weight", CLASS_WEIGHTS)

    def fit(self, dataset: DataFrame) -> Model:
        with scratch_scope(dataset.sparkSession):
            return self.fit_examples(TrainingExamples.of(dataset))

    def fit_examples(self, examples: TrainingExamples) -> Model:
        """Like :meth:`fit`, but the binned examples can be reused across fits."""
        weights = examples.label_weights(self.class_weight, self.positive_weight)
        cuts, blocks = examples.binned(self.bins)
        with scratch_scope(blocks.sparkSession):
            trees = self._boost(blocks, sum(examples.counts), len(cuts), weights)
        serialized = [
            [depth, *(array.tolist() for array in arrays)] for depth, *arrays in trees
        ]
        return BoostedTreesModel(cuts=cuts, nodes=serialized)

    def _boost(
        self, blocks: DataFrame, rows: int, width: int, weights: Sequence[float]
    ) -> list[Tree]:
        rng = np.random.default_rng(self.seed)
        subset_size = round(self.feature_share * width) or 1
        pending = deque(
            _GrowingTree(self, np.sort(rng.permutation(width)[:subset_size]))
            for _ in range(self.trees)
        )
        kernel = functools.partial(
            derivatives_by_bin, shape=(width, self.bins + 1), label_weights=weights
        )
        completed: list[Tree] = []
        while pending:
            passes = Passes.of(blocks, rows * _ROW_COST)
            new_trees = []
            while pending and len(new_trees) < _TREES_PER_TABLE:
                probes = self._probes(pending)
                sums = passes.total(kernel, trees=new_trees, probes=probes)
                self._grow(pending, probes, sums.reshape(-1, 2))
                if not pending[0].open:
                    new_trees.append(pending.popleft().tree())
            completed += new_trees
            if pending:
                update_margins = functools.partial(
                    add_trees, trees=new_trees, width=width
                )
                updated = blocks.mapInArrow(
                    update_margins, "label long, bins binary, margins binary"
                )
                blocks = materialize(updated, "training-blocks")
        return completed

    def _probes(self, pending: Sequence["_GrowingTree"]) -> list[HistogramRequest]:
        """Request histograms for open nodes of in-progress trees and one new tree, oldest first."""
        node_budget = max(
            _CELLS_PER_PASS // (len(pending[0].features) * (self.bins + 1)), 1
        )
        probes = []
        for builder in pending:
            probes.append(
                HistogramRequest(
                    builder.tree(), builder.open[:node_budget], builder.features
                )
            )
            node_budget -= len(probes[-1].nodes)
            if not node_budget or builder.open == [0] or len(probes) == self.max_depth:
                break
        return probes

    def _grow(
        self,
        pending: Sequence["_GrowingTree"],
        probes: Sequence[HistogramRequest],
        sums: np.ndarray,
    ) -> None:
        shapes = [
            (len(probe.features), len(probe.nodes), self.bins + 1) for probe in probes
        ]
        offsets = np.cumsum([len(pending[0].nodes), *np.prod(shapes, axis=1)])
        totals, *histograms = np.split(sums, offsets[:-1])
        pending[0].revalue(totals)
        for builder, histogram, shape in zip(pending, histograms, shapes):
            builder.split(histogram.reshape(*shape, 2).swapaxes(0, 1))


@dataclass
class _Node:
    depth: int
    left: int
    value: float = 0.0
    feature: int = 0
    first_right: int = NO_BIN


class _GrowingTree:
    """Builds a tree over ``features``, tracking the ``open`` leaves that may still be split."""

    def __init__(self, settings: BoostedTrees, features: np.ndarray):
        self.settings, self.features = settings, features
        self.nodes = [_Node(depth=0, left=0)]
        self.open = [0]

    def tree(self) -> Tree:
        columns = (
            [getattr(node, name) for node in self.nodes] for name in Tree._fields[1:]
        )
        return Tree(self.nodes[-1].depth, *map(np.array, columns))

    def revalue(self, totals: np.ndarray) -> None:
        """Update each node's value from its gradient and Hessian sums."""
        for node, value in zip(self.nodes, self._values(totals).tolist()):
            node.value = value

    def split(self, histograms: np.ndarray) -> None:
        """Split or close the first open nodes, using histograms by node, feature and bin."""
        settings = self.settings
        num_nodes = len(histograms)
        if not num_nodes:
            return
        left_sums = histograms.cumsum(axis=2)
        parent_sums = left_sums[:, :, -1:]
        right_sums = parent_sums - left_sums
        gains = self._drop(left_sums) + self._drop(right_sums) - self._drop(parent_sums)
        gains[np.minimum(left_sums[..., 1], right_sums[..., 1]) < settings.min_leaf] = 0
        feature_idx, bins = np.unravel_index(
            gains.reshape(num_nodes, -1).argmax(axis=1), gains.shape[1:]
        )
        best = (np.arange(num_nodes), feature_idx, bins)
        values = self._values(
            np.stack([left_sums[best], right_sums[best]], axis=1)
        ).tolist()

        candidates, self.open = self.open[:num_nodes], self.open[num_nodes:]
        for i in np.flatnonzero(gains[best] >= max(settings.min_gain, _MIN_SPLIT_GAIN)):
            node, left = self.nodes[candidates[i]], len(self.nodes)
            node.left, node.feature, node.first_right = (
                left,
                self.features[feature_idx[i]],
                bins[i] + 1,
            )
            self.nodes += [
                _Node(node.depth + 1, left + side, values[i][side]) for side in (0, 1)
            ]
            if node.depth + 1 < settings.max_depth:
                self.open += [left, left + 1]

    def _values(self, sums: np.ndarray) -> np.ndarray:
        step = -sums[..., 0] / (sums[..., 1] + self.settings.leaf_penalty)
        return self.settings.learning_rate * step

    def _drop(self, sums: np.ndarray) -> np.ndarray:
        """Estimate the loss reduction of a full Newton step from gradient and Hessian sums."""
        return sums[..., 0] ** 2 / (2 * (sums[..., 1] + self.settings.leaf_penalty))


class BoostedTreesModel(Model, Stage):
    """Scores a row as the sigmoid of its leaf values summed across trees."""

    cuts = declare_param("cuts", "for each feature, the values at which its bins begin")
    nodes = declare_param("nodes", "the depth and the node arrays of each tree")

    def trees(self) -> list[Tree]:
        """Return the trees in boosting order."""
        serialized = self.getOrDefault(self.nodes)
        return [Tree(depth, *map(np.array, arrays)) for depth, *arrays in serialized]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cuts = self.getOrDefault(self.cuts)
        trees = self.trees()

        @F.arrow_udf("array<double>")
        def predict_batch(vectors: pa.Array) -> pa.Array:
            positive_prob = sigmoid(predict_log_odds(to_bins(vectors, cuts), trees))
            return to_lists(np.column_stack([1 - positive_prob, positive_prob]))

        probability = array_to_vector(predict_batch(vector_to_array("features")))
        return dataset.withColumn("probability", probability)
