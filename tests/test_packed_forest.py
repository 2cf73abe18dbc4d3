"""Tests for random forests trained on packed rows."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from secondcart.ml.classifiers import RandomForest
from secondcart.ml.kernels import forest
from tests.brute_force import pairwise_auc
from tests.test_classifiers import HELD_OUT, TRAIN, make_labeled_df, scores


def test_packed_forest_matches_mllib_without_random_sampling(spark):
    df = make_labeled_df(spark, *TRAIN)
    estimator = RandomForest(
        2, max_depth=4, min_leaf=15, split_features="all", bootstrap=False
    )
    expected = estimator.fit(df)
    actual = replace(estimator, packed=True).fit(df)
    np.testing.assert_allclose(scores(actual, df), scores(expected, df), atol=1e-12)
    np.testing.assert_allclose(
        actual.featureImportances, expected.featureImportances.toArray()
    )


def test_packed_forest_generalizes_and_scores_identically_after_reload(spark, tmp_path):
    model = RandomForest(20, max_depth=5, packed=True).fit(
        make_labeled_df(spark, *TRAIN)
    )
    model.save(str(tmp_path / "forest"))
    test_df = make_labeled_df(spark, *HELD_OUT)
    loaded = type(model).load(str(tmp_path / "forest"))
    original_scores = scores(model, test_df)
    assert pairwise_auc(HELD_OUT[1], original_scores) > 0.85
    np.testing.assert_array_equal(scores(loaded, test_df), original_scores)


def test_bootstrap_samples_differ_per_tree_and_are_independent_of_batching(monkeypatch):
    bins = (np.arange(32_000) % forest.BINS).astype(np.uint8).tobytes()
    blocks = pa.record_batch({"block": [0, 1], "label": [0, 1], "bins": [bins, bins]})
    state = forest.ForestState(
        trees=2, width=1, offered=1, min_leaf=1, bootstrap=True, seed=0
    )

    def compute_bin_counts():
        buffers = pa.Table.from_batches(forest.count_by_bin([blocks], state))[
            "counts"
        ].to_pylist()
        return np.frombuffer(b"".join(buffers), np.int32).reshape(-1, 4, forest.BINS)

    (combined,) = compute_bin_counts()
    assert combined.sum(axis=1) == pytest.approx(32_000, rel=0.02)
    assert len(np.unique(combined, axis=0)) == 4
    monkeypatch.setattr(forest, "_RUN_ROWS", 1)
    first, second = compute_bin_counts()
    np.testing.assert_array_equal(first + second, combined)
