"""Tests for modelling on a feature table with a synthetic label."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from secondcart.features.columns import (
    LABEL,
    ORDER_ID,
    CUSTOMER_UNIQUE_ID,
    VECTOR_FEATURES,
)
from secondcart.jobs.retraining import retrain
from secondcart.ml.classifiers import Logistic, RandomForest
from secondcart.ml.preparation import Scorer, Stages, TrainingSet, fit_model
from secondcart.modelling import explanation, inputs, scores
from secondcart.plans.inputs import stored_features
from tests.brute_force import newton_logistic_scores
from tests.support import assert_same_rows, to_pandas


@pytest.fixture(scope="module")
def planted(spark, data_root):
    """Return the sample features with a synthetic label derived only from the review score."""
    features_df = stored_features(spark, str(data_root / "sf0.001"))
    return features_df.withColumn(
        LABEL, F.when(F.col("review_score") < 3, 1).otherwise(0)
    )


def test_preprocessing_does_not_leak_test_data(planted):
    split_df = scores.split_features(planted)
    outlier_id = split_df.where("subset = 'test'").first()[ORDER_ID]

    def replace_when(column, condition, value):
        return F.when(condition, value).otherwise(F.col(column))

    is_outlier = F.col(ORDER_ID) == outlier_id
    perturbed_df = split_df.withColumns(
        {
            LABEL: replace_when(LABEL, F.col("subset") == "test", 1),
            "total_price": replace_when("total_price", is_outlier, 1e9),
            "customer_city": replace_when("customer_city", is_outlier, "nowhere"),
        }
    )
    before_df, after_df = (
        inputs.preprocessed_split(df)[0].drop(LABEL) for df in (split_df, perturbed_df)
    )
    assert_same_rows(after_df.where(~is_outlier), before_df.where(~is_outlier))


def test_informative_feature_has_highest_importance(planted):
    importances = to_pandas(
        explanation.feature_importance(planted, forest=RandomForest(20, max_depth=4))
    )
    assert len(importances) == 10 and importances.feature[0] == "review_score"

    coefficients_df = explanation.logistic_coefficients(
        inputs.build_feature_vectors(planted), ["l2"], "none"
    )
    coefficients = to_pandas(coefficients_df, "term").coefficient
    assert set(coefficients.index) == {*VECTOR_FEATURES, "intercept"}
    assert coefficients.drop("intercept").idxmin() == "review_score"


def test_model_generalizes_to_later_months(planted):
    metrics = to_pandas(scores.monthly_model_quality(planted, Logistic(), months=3))
    assert len(metrics) == 3 and metrics.roc_auc.min() > 0.9


def test_logistic_scores_match_newton_solver_on_real_features(spark, data_root):
    features_df = stored_features(spark, str(data_root / "sf0.01"))
    train_df = TrainingSet.prepare(features_df, inputs.ROLES, Stages()).sampled
    scored_df = (
        Logistic()
        .fit(train_df)
        .transform(train_df.withColumn("vector", vector_to_array("features")))
    )
    actual = to_pandas(Scorer().transform(scored_df))
    expected = newton_logistic_scores(np.stack(actual.vector), actual.label.to_numpy())
    assert np.abs(actual.score - expected).max() < 1e-3


def test_feature_contributions_reconstruct_score(planted):
    model = fit_model(planted, inputs.ROLES, Logistic(), Stages(sampler=None))
    actual = to_pandas(
        explanation.score_explanations(
            model, planted.withColumn(CUSTOMER_UNIQUE_ID, F.lit("p"))
        )
    )
    contributions = actual[list(VECTOR_FEATURES)]
    np.testing.assert_allclose(contributions.mean(), 0, atol=1e-9)
    log_odds = actual.base_log_odds + contributions.sum(axis=1)
    np.testing.assert_allclose(actual.score, 1 / (1 + np.exp(-log_odds)))
    assert actual.top_feature.equals(contributions.abs().idxmax(axis=1))
    assert actual.top_feature.mode()[0] == "review_score"


def test_single_class_yields_empty_results_and_zero_importance(planted):
    single_class_df = planted.withColumn(LABEL, F.lit(0))
    assert scores.monthly_model_quality(single_class_df, Logistic()).count() == 0
    assert (
        explanation.logistic_coefficients(
            inputs.build_feature_vectors(single_class_df)
        ).count()
        == 0
    )
    assert (
        to_pandas(explanation.feature_importance(single_class_df)).importance.tolist()
        == [0.0] * 10
    )
