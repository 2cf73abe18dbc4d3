"""Random forests (Breiman, 2001), trained on up to 32 bins per feature.

The default MLlib implementation stores two numbers for every row and tree and looks up each pair
once per level. The packed implementation stores one byte per row and feature and grows trees with
the same algorithm, one level per pass. Tasks count their rows by node and bin, the counts are
shuffled by tree, and only the selected splits are collected. Bootstrap samples are regenerated in
each pass and never stored.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondcart.ml.classifiers.common import (
    MAX_DEPTH,
    validate_setting,
    validate_positive_ints,
    validate_choice,
)
from secondcart.ml.examples import label_counts, to_labelled_vectors
from secondcart.ml.kernels.arrays import to_lists, to_matrix
from secondcart.ml.kernels.boosting import pack_bins, to_bins
from secondcart.ml.kernels.forest import (
    BINS,
    SPLIT_DTYPE,
    ForestState,
    TreeLevel,
    find_best_splits,
    count_by_bin,
    predict_probabilities,
)
from secondcart.ml.stages import Stage, declare_param
from secondcart.workspace import materialize, scratch_scope

_FEATURE_SUBSET_STRATEGIES = {"sqrt": math.sqrt, "log2": math.log2, "all": float}

# Each level allocates a slot for every possible node, so deeper levels would be mostly empty.
_MAX_PACKED_DEPTH = 12

# Approximate sample size for computing bin edges, as in MLlib. The histograms still use all rows.
_BIN_EDGE_SAMPLE_ROWS = 10_000


@dataclass(frozen=True)
class RandomForest:
    """Random forest that splits on Gini impurity and averages the leaves' positive rates.

    ``split_features`` sets the number of features per split: ``sqrt``, ``log2`` or ``all``.
    A ``packed`` forest is much faster on large tables, but is limited to depth 12. It draws
    different samples from the same seed, so its scores differ from the default implementation's.
    """

    trees: int = 100
    max_depth: int = 10
    min_leaf: int = 2
    split_features: str = "sqrt"
    bootstrap: bool = True
    seed: int = 0
    packed: bool = False

    def __post_init__(self):
        validate_positive_ints(self, "trees", "max_depth", "min_leaf")
        depth_limit = _MAX_PACKED_DEPTH if self.packed else MAX_DEPTH
        validate_setting(
            self, "max_depth", self.max_depth <= depth_limit, f"at most {depth_limit}"
        )
        validate_choice(self, "split_features", _FEATURE_SUBSET_STRATEGIES)

    def fit(self, dataset: DataFrame) -> Model:
        """Fit a model that adds a ``probability`` column and exposes ``featureImportances``."""
        if self.packed:
            with scratch_scope(dataset.sparkSession):
                return self._fit_packed(dataset)
        return RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf,
            featureSubsetStrategy=self.split_features,
            bootstrap=self.bootstrap,
            cacheNodeIds=True,
            seed=self.seed,
        ).fit(dataset)

    def _fit_packed(self, dataset: DataFrame) -> Model:
        if not (num_rows := sum(label_counts(dataset))):
            raise ValueError("a classifier needs at least one training row")
        sample = to_labelled_vectors(
            dataset.sample(min(_BIN_EDGE_SAMPLE_ROWS / num_rows, 1.0), self.seed)
        )
        cuts = [
            _compute_bin_edges(values)
            for values in to_matrix(sample.toArrow()["vector"]).T
        ]
        pack = functools.partial(pack_bins, cuts=cuts)
        packed = to_labelled_vectors(dataset).mapInArrow(
            pack, "label long, bins binary"
        )
        blocks = packed.withColumn("block", F.monotonically_increasing_id())
        return self._grow(materialize(blocks, "training-bins"), cuts)

    def _grow(self, blocks: DataFrame, cuts: list[list[float]]) -> Model:
        num_features = len(cuts)
        subset_size = max(
            math.ceil(_FEATURE_SUBSET_STRATEGIES[self.split_features](num_features)), 1
        )
        state = ForestState(
            self.trees,
            num_features,
            subset_size,
            self.min_leaf,
            self.bootstrap,
            self.seed,
        )
        is_open = np.ones((self.trees, 1), bool)
        level_splits = []
        while is_open.any() and len(level_splits) < self.max_depth:
            splits = _find_next_splits(
                blocks, state._replace(levels=list(map(_build_level, level_splits)))
            )
            splits["gain"] *= is_open
            is_open = (splits["gain"] > 0).repeat(2, axis=1)
            level_splits.append(splits)
        _prune(level_splits)
        return _build_model(level_splits, cuts)


def _build_level(splits: np.ndarray) -> TreeLevel:
    return TreeLevel(
        splits["feature"].copy(), np.where(splits["gain"], splits["first_right"], BINS)
    )


def _prune(level_splits: list[np.ndarray]) -> None:
    """Prune splits whose children are both leaves with the same majority class, as in MLlib."""
    has_child_split = np.zeros(level_splits[-1].shape, bool)
    for splits in reversed(level_splits):
        majority = splits["shares"] > 0.5
        splits["gain"] *= has_child_split | (majority[..., 0] != majority[..., 1])
        has_child_split = splits["gain"][:, ::2] + splits["gain"][:, 1::2] > 0


def _build_model(level_splits: list[np.ndarray], cuts: list[list[float]]) -> Model:
    probs = level_splits[0]["share"]
    gains = np.zeros((len(level_splits[0]), len(cuts)))
    for splits in level_splits:
        np.add.at(
            gains, (np.arange(len(gains))[:, None], splits["feature"]), splits["gain"]
        )
        child_probs = np.where(
            splits["gain"][..., None], splits["shares"], probs[..., None]
        )
        probs = child_probs.reshape(len(splits), -1)
    return ForestModel(
        cuts=cuts,
        levels=[
            [array.tolist() for array in _build_level(splits)]
            for splits in level_splits
        ],
        shares=probs.tolist(),
        importances=_to_proportions(_to_proportions(gains).sum(axis=0)).tolist(),
    )


def _compute_bin_edges(values: np.ndarray) -> list[float]:
    """Return midpoints between adjacent distinct values, selected by quantile if too many."""
    distinct, counts = np.unique(values, return_counts=True)
    edges = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) > BINS:
        steps = np.arange(1, BINS)
        midranks = counts.cumsum() - counts / 2
        nearest = midranks[1:].searchsorted(steps * len(values) / BINS, side="right")
        # As in MLlib, shift duplicate edges at a frequent value to the following values.
        indices = np.maximum.accumulate(nearest - steps) + steps
        edges = edges[indices[indices < len(edges)]]
    return edges.tolist()


def _find_next_splits(blocks: DataFrame, growth: ForestState) -> np.ndarray:
    """Find the best split for each tree and node of the next level in one pass over the data."""

    def select_splits(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tree = key[0].as_py()
        splits = find_best_splits(batches, tree, growth)
        yield pa.record_batch({"tree": [tree], "splits": [splits.tobytes()]})

    build_histograms = functools.partial(count_by_bin, growth=growth)
    by_tree = blocks.mapInArrow(build_histograms, "tree long, counts binary").groupBy(
        "tree"
    )
    split_rows = sorted(
        by_tree.applyInArrow(select_splits, "tree long, splits binary").collect()
    )
    return np.stack([np.frombuffer(row.splits, SPLIT_DTYPE) for row in split_rows])


def _to_proportions(values: np.ndarray) -> np.ndarray:
    totals = values.sum(axis=-1, keepdims=True)
    return values / np.where(totals, totals, 1)


class ForestModel(Model, Stage):
    """Scores a row by averaging the positive rates of its leaves across trees."""

    cuts = declare_param("cuts", "for each feature, the values at which its bins begin")
    levels = declare_param(
        "levels", "for each level, the feature and first right bin by tree and node"
    )
    shares = declare_param(
        "shares", "the share of label 1 by tree and node below the last level"
    )
    importances = declare_param(
        "importances", "each feature's mean share of a tree's drop in impurity"
    )

    @property
    def featureImportances(self) -> DenseVector:
        """Feature importances in the same format as MLlib's random forest models."""
        return DenseVector(self.getOrDefault(self.importances))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cuts = self.getOrDefault(self.cuts)
        leaf_probs = np.array(self.getOrDefault(self.shares))
        levels = [
            TreeLevel(np.array(feature, np.int32), np.array(first_right, np.uint8))
            for feature, first_right in self.getOrDefault(self.levels)
        ]

        @F.arrow_udf("array<double>")
        def predict_batch(vectors: pa.Array) -> pa.Array:
            positive_prob = predict_probabilities(
                to_bins(vectors, cuts), levels, leaf_probs
            )
            return to_lists(np.column_stack([1 - positive_prob, positive_prob]))

        probability = array_to_vector(predict_batch(vector_to_array("features")))
        return dataset.withColumn("probability", probability)
