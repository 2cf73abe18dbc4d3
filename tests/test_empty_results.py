"""Tests that reports keep their shape when the order history is too short to label any rows."""

import pytest

from secondcart.features.table import FeatureSettings
from secondcart.jobs.exploration import explore, load_report
from secondcart.plans import inputs
from secondcart.plans.catalog import QUERIES

LONG_HORIZON_SETTINGS = FeatureSettings(horizon_days=10_000)


@pytest.fixture(scope="module")
def no_features(spark, shop_folder):
    return inputs.stored_features(spark, shop_folder, LONG_HORIZON_SETTINGS)


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("approx_feature_quartiles", 20),
        ("feature_roc_auc", 20),
        ("classification_metrics", 3),
        ("probability_metrics", 3),
        ("feature_importance", 10),
        ("category_crosstab", 0),
        ("geographic_distribution", 0),
        ("monthly_feature_drift", 0),
        ("stratified_folds", 0),
        ("preprocess_split", 0),
        ("minority_neighbours", 0),
        ("adasyn_oversample", 0),
        ("monthly_model_quality", 0),
    ],
)
def test_queries_handle_empty_feature_table(
    spark, monkeypatch, no_features, name, rows
):
    for loader_name in ("features", "stored_features"):
        monkeypatch.setattr(inputs, loader_name, lambda *_: no_features)
    assert len(QUERIES[name](spark, "unused").collect()) == rows


def test_exploration_reports_zero_counts(spark, small_shop, tmp_path):
    summary = explore(small_shop, str(tmp_path), LONG_HORIZON_SETTINGS).first()
    assert summary[3:] == (0, 0, 0, 0, 0, 0, None, None)
    row_counts = {"box_stats": 20, "correlation_matrix": 441, "missing_by_column": 28}
    assert {
        name: load_report(spark, str(tmp_path), name).count() for name in row_counts
    } == row_counts
