"""Train/test splitting, scoring and model evaluation for the feature table."""

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondcart.features.columns import LABEL, ORDER_ID
from secondcart.functions.dates import month_start
from secondcart.ml.metrics import (
    CONFUSION_COLUMNS,
    METRICS,
    PROBABILITY_METRICS,
    classification_metrics,
    rank_models,
    recall_thresholds,
    score_metrics,
)
from secondcart.ml.preparation import (
    Classifier,
    FeatureAssembler,
    SingleLabelError,
    Stages,
    fit_model,
)
from secondcart.ml.splits import (
    SUBSET,
    TEST_FRACTION,
    get_test_rows,
    stratified_split,
    get_train_rows,
)
from secondcart.ml.stages import Stage
from secondcart.modelling.inputs import ROLES
from secondcart.operators.joins import union_all
from secondcart.operators.reshape import small_table

SEARCH_FOLD, CV_FOLD = "search_fold", "cv_fold"
FOLDS = {SEARCH_FOLD: 3, CV_FOLD: 5}

RECALL_TARGETS = (50, 70, 90)

# Approximate fraction of first orders that lead to a repeat purchase.
_BASELINE_REPEAT_RATE = 0.05


def split_features(
    features: DataFrame,
    test_fraction: float = TEST_FRACTION,
    seed: int = 0,
    folds: Mapping[str, int] | None = None,
) -> DataFrame:
    """Assign each row a stratified train/test subset and a fold for each scheme in ``folds``."""
    return stratified_split(features, ORDER_ID, LABEL, test_fraction, seed, folds)


def fit_and_score_split(
    split: DataFrame,
    classifier: Classifier,
    stages: Stages | None = None,
    score_train: bool = True,
) -> DataFrame:
    """Fit on the train rows and return a ``score`` and ``prediction`` for every row of the split.

    If ``score_train`` is false, both are null for train rows.
    """
    model = fit_model(get_train_rows(split), ROLES, classifier, stages)
    if score_train:
        scored = model.transform(split)
    else:
        scored = union_all(
            [model.transform(get_test_rows(split)), get_train_rows(split)]
        )
    return scored.select(ORDER_ID, LABEL, SUBSET, "score", "prediction")


def evaluate_models(
    models: Mapping[str, PipelineModel],
    test_df: DataFrame,
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Return one row per model with its confusion counts and ``metrics`` on labelled ``test_df``."""
    scored = union_all(
        _score_models(group, test_df) for group in _group_by_preprocessing(models)
    )
    return score_metrics(scored, ["model"], LABEL).select(
        "model",
        F.col("row_count").alias("test_rows"),
        F.col("positives").alias("test_positives"),
        *CONFUSION_COLUMNS,
        *metrics,
    )


def _group_by_preprocessing(
    models: Mapping[str, PipelineModel],
) -> list[dict[str, PipelineModel]]:
    """Group models that share fitted preprocessing, even if they were saved and reloaded."""
    groups: dict[str, dict[str, PipelineModel]] = {}
    for name, model in models.items():
        matching_keys = (
            key for key in groups if _has_same_preprocessing(models[key], model)
        )
        groups.setdefault(next(matching_keys, name), {})[name] = model
    return list(groups.values())


def _has_same_preprocessing(left: PipelineModel, right: PipelineModel) -> bool:
    def is_same_stage(a: Transformer, b: Transformer) -> bool:
        # Our stages get a new uid on each fit, whereas MLlib stages reuse their estimator's uid.
        is_copy = isinstance(a, Stage) and a.uid == b.uid
        return a is b or (is_copy and a.extractParamMap() == b.extractParamMap())

    return (
        len(left.stages) == len(right.stages) > 2
        and all(
            isinstance(model.stages[-3], FeatureAssembler) for model in (left, right)
        )
        and all(map(is_same_stage, left.stages[:-2], right.stages[:-2]))
    )


def _score_models(models: Mapping[str, PipelineModel], df: DataFrame) -> DataFrame:
    """Return each row's label and ``score`` per ``model``, running shared preprocessing once."""
    (name, first_model), *other_models = models.items()
    if not other_models:
        return first_model.transform(df).select(
            F.lit(name).alias("model"), LABEL, "score"
        )
    df = (
        PipelineModel(first_model.stages[:-2])
        .transform(df)
        .withColumn("_shared", F.col("features"))
    )
    score_structs = []
    for i, (name, model) in enumerate(models.items()):
        prepared = df.withColumn("features", F.col("_shared")).drop("prediction")
        scored = PipelineModel(model.stages[-2:]).transform(prepared)
        df = scored.withColumnRenamed("score", f"_score{i}")
        score_structs.append(
            F.struct(F.lit(name).alias("model"), F.col(f"_score{i}").alias("score"))
        )
    return df.select(LABEL, F.inline(F.array(*score_structs)))


def evaluate_thresholds(
    validation_df: DataFrame,
    test_df: DataFrame,
    recall_targets: Sequence[int] = RECALL_TARGETS,
) -> DataFrame:
    """Find the threshold for each target recall percentage and evaluate it on ``test_df``.

    Thresholds are chosen using only the out-of-fold ``label`` and ``score`` in ``validation_df``.
    """
    thresholds = recall_thresholds(validation_df, "label", recall_targets)
    rows = [
        (percent, score, positives, tp / positives)
        for percent, (score, tp, positives) in thresholds.items()
    ]
    schema = "target_percent int, threshold double, train_positives long, validation_recall double"
    rules = {str(percent): F.col("score") >= score for percent, score, *_ in rows}
    test_metrics = classification_metrics(test_df, LABEL, rules).selectExpr(
        "int(model) AS target_percent",
        "tp + fp + fn + tn AS test_rows",
        "tp + fn AS test_positives",
        *(*CONFUSION_COLUMNS, "precision", "recall"),
    )
    return small_table(validation_df.sparkSession, rows, schema).join(
        test_metrics, "target_percent"
    )


def baseline_metrics(features: DataFrame) -> DataFrame:
    """Evaluate rule-based baseline classifiers and rank them by balanced accuracy."""
    rules = {
        "voucher": F.col("payment_type") == "voucher",
        "top_review": F.col("review_score") >= 5,
        "never": F.lit(False),
    }
    return rank_models(
        classification_metrics(features, LABEL, rules), "balanced_accuracy"
    )


def baseline_probability_metrics(features: DataFrame) -> DataFrame:
    """Compute average precision and log loss for three heuristic baseline scores."""
    review = F.col("review_score") / 5
    base_rate = F.lit(_BASELINE_REPEAT_RATE)
    rules = {
        "review": F.when(review < 0, 0.0).when(review > 1, 1.0).otherwise(review),
        "payment": 10 / (10 + F.abs("payment_value")),
        "constant": base_rate,
    }
    score_columns = (
        F.coalesce(rule, base_rate).alias(name) for name, rule in rules.items()
    )
    scores = features.select(LABEL, *score_columns)
    model_placeholders = small_table(features.sparkSession, zip(rules), "model string")
    scored = union_all(
        [scores.unpivot(LABEL, list(rules), "model", "score"), model_placeholders]
    )
    metrics = score_metrics(scored, ["model"], LABEL)
    return metrics.select("model", "row_count", "positives", *PROBABILITY_METRICS)


def monthly_model_quality(
    features: DataFrame, classifier: Classifier, months: int = 6
) -> DataFrame:
    """Fit once on all but the latest ``months`` and evaluate the model on each holdout month.

    The result is empty if the training months are missing either class.
    """
    month = F.col("month_start")
    with_month = features.withColumn("month_start", month_start())
    holdout_months = (
        with_month.select(month).distinct().orderBy(month.desc()).limit(months)
    )
    is_holdout = month >= F.lit(holdout_months.agg(F.min(month)).first()[0])
    try:
        model = fit_model(with_month.filter(~is_holdout), ROLES, classifier)
        scored = model.transform(with_month.filter(is_holdout))
    except SingleLabelError:
        scored = with_month.limit(0).withColumn("score", F.lit(0.0))
    metrics = score_metrics(scored, ["month_start"], LABEL)
    return metrics.select(month, "row_count", "positives", "mean_score", *METRICS)
