"""End-to-end model tests: fitting, persistence, cross-validation and hyperparameter search."""

import functools
from dataclasses import dataclass, field

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer
from pyspark.sql import functions as F

from secondcart.ml.classifiers import (
    AdaBoost,
    GaussianNaiveBayes,
    Logistic,
    NeighbourVote,
)
from secondcart.ml.examples import label_counts
from secondcart.ml.imputation import IterativeImputerModel
from secondcart.ml.preparation import (
    ColumnRoles,
    SingleLabelError,
    Stages,
    TrainingSet,
    get_classifier,
    fit_model,
)
from secondcart.ml.presets import search_space
from secondcart.ml.splits import get_test_rows, stratified_split, get_train_rows
from secondcart.workspace import materialize
from tests.brute_force import pairwise_auc
from tests.support import to_pandas, create_df

ROLES = ColumnRoles("key", "outcome", ["town", "amount", "count"])


@pytest.fixture(scope="module")
def split(spark):
    """A stratified split with nulls in every feature and a rare outcome driven by amount and town."""
    rng = np.random.default_rng(9)
    rows = []
    for key in range(900):
        town = rng.choice(["north", "south", "east", f"hamlet{key}"])
        amount = rng.normal()
        outcome = 2.5 * amount + 3 * (town == "north") - 4.5 + rng.logistic() > 0
        features = [town, 100 * amount, rng.integers(5)]
        rows.append(
            (key, int(outcome), *(None if rng.random() < 0.05 else x for x in features))
        )
    df = create_df(
        spark, rows, "key long, outcome int, town string, amount double, count int"
    )
    return materialize(
        stratified_split(df, "key", "outcome", folds={"fold": 3}), "split"
    )


@pytest.fixture(scope="module")
def training(split):
    return TrainingSet.prepare(get_train_rows(split), ROLES, Stages())


@pytest.fixture(scope="module")
def models(training):
    classifiers = {
        "linear": Logistic("l1"),
        "stumps": AdaBoost(5),
        "vote": NeighbourVote(5),
    }
    return training.fit_all(classifiers)


def compute_holdout_auc(model, split):
    scored = to_pandas(model.transform(get_test_rows(split)))
    return pairwise_auc(scored.outcome, scored.score)


def test_sampler_applies_only_to_training_rows(split, training, models):
    assert training.real.count() == 630
    assert abs(training.sampled.agg(F.avg("label")).first()[0] - 0.5) < 0.03
    scored = models["linear"].transform(split)
    assert scored.columns == [*split.columns, "score", "prediction"]
    assert scored.where("score BETWEEN 0 AND 1").count() == 900
    assert compute_holdout_auc(models["linear"], split) > 0.85


def test_training_data_has_precomputed_label_counts(training):
    for df in (training.real, training.sampled):
        expected = tuple(
            to_pandas(df.select("label")).label.value_counts().sort_index()
        )
        assert label_counts(df.limit(0)) == expected


def test_training_rows_are_imputed_once(spark, split, monkeypatch):
    rows_imputed = spark.sparkContext.accumulator(0)
    transform = IterativeImputerModel._transform

    def count_rows(batches):
        for batch in batches:
            rows_imputed.add(len(batch))
            yield batch

    def transform_spy(model, df):
        return transform(model, df.mapInArrow(count_rows, df.schema))

    monkeypatch.setattr(IterativeImputerModel, "_transform", transform_spy)
    TrainingSet.prepare(get_train_rows(split), ROLES, Stages(sampler=None))
    assert rows_imputed.value == 630


def test_score_is_independent_of_other_rows(spark, split, models):
    edge_cases = [("elsewhere", None, None), (None, float("nan"), 10**9)]
    edge_case_df = create_df(
        spark, edge_cases * 9, "town string, amount double, count int"
    )
    mixed_df = edge_case_df.unionByName(split.select(edge_case_df.columns)).repartition(
        3
    )
    scores = [
        to_pandas(models["linear"].transform(df)).score
        for df in (edge_case_df, mixed_df)
    ]
    assert scores[0].notna().all() and scores[0].nunique() == 2
    assert scores[1].isin(scores[0]).sum() >= 18


def test_fit_model_accepts_mllib_stages(split):
    stages = Stages(
        numeric_imputer=Imputer(strategy="mean"),
        scaler=StandardScaler(withMean=True),
        encoder=[StringIndexer(handleInvalid="keep"), OneHotEncoder()],
        sampler=None,
    )
    model = fit_model(
        get_train_rows(split), ROLES, LinearSVC(maxIter=10, regParam=0.1), stages
    )
    assert compute_holdout_auc(model, split) > 0.8
    with pytest.raises(ValueError, match="own classifiers"):
        get_classifier(model)


def test_training_requires_both_labels(split):
    with pytest.raises(SingleLabelError, match="only one label"):
        fit_model(split.where("outcome = 0"), ROLES, Logistic())


@dataclass
class RecordingClassifier:
    """A classifier that records the row count per label on each call to ``fit``."""

    seen: list = field(default_factory=list)

    def fit(self, dataset):
        self.seen.append(sorted(map(tuple, dataset.groupBy("label").count().collect())))
        return GaussianNaiveBayes().fit(dataset)


def test_sampled_hyperparameters_are_distinct_and_reproducible():
    space = search_space("boosted_trees")
    candidates = space.draw(50, seed=42)
    assert candidates == space.draw(50, seed=42) != space.draw(50, seed=1)
    assert len({tuple(params.values()) for params in candidates}) == 50
    assert len(search_space("logistic").draw(50, seed=42)) == 8
