"""Feature importance and model explanations for repeat purchase prediction."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondcart.concurrency import map_concurrently
from secondcart.features.columns import (
    LABEL,
    NUMERIC_FEATURES,
    ORDER_ID,
    CUSTOMER_UNIQUE_ID,
    VECTOR_FEATURES,
)
from secondcart.ml.classifiers import Logistic, RandomForest
from secondcart.ml.classifiers.logistic import LogisticModel
from secondcart.ml.examples import label_counts, prepare_training_rows
from secondcart.ml.metrics import score_metrics
from secondcart.ml.preparation import SingleLabelError, Stages, TrainingSet
from secondcart.modelling.inputs import ROLES, packed
from secondcart.operators.reshape import (
    unpivot_numeric,
    small_table,
    with_feature_placeholders,
)
from secondcart.workspace import materialize

TOP_FEATURES = 10


def feature_roc_auc(features: DataFrame) -> DataFrame:
    """Compute the ROC AUC of each numeric feature when used alone to score repeat buyers."""
    # Round distances to the metre so that identical routes tie despite floating-point error.
    rounded_df = features.withColumn(
        "customer_seller_dist", F.round("customer_seller_dist", 3)
    )
    unpivoted_df = unpivot_numeric(rounded_df, NUMERIC_FEATURES, keep=[LABEL])
    unpivoted_df = with_feature_placeholders(unpivoted_df, NUMERIC_FEATURES)
    metrics_df = score_metrics(unpivoted_df, ["feature"], LABEL, score="value")
    return metrics_df.select("feature", "positives", "negatives", "roc_auc")


def feature_importance(
    features: DataFrame,
    k: int = TOP_FEATURES,
    forest: RandomForest = RandomForest(max_depth=8, min_leaf=1),
) -> DataFrame:
    """Return the top ``k`` features by random forest importance (decrease in Gini impurity)."""
    try:
        training_set = TrainingSet.prepare(features, ROLES, Stages(sampler=None))
        importances = (
            forest.fit(training_set.sampled).featureImportances.toArray().tolist()
        )
    except SingleLabelError:
        importances = [0.0] * len(VECTOR_FEATURES)
    ranked = sorted(
        zip(VECTOR_FEATURES, importances), key=lambda entry: (-entry[1], entry[0])
    )
    rows = [(rank, *entry) for rank, entry in enumerate(ranked[:k], start=1)]
    schema = "importance_rank int, feature string, importance double"
    return small_table(features.sparkSession, rows, schema)


def logistic_coefficients(
    vectors_df: DataFrame,
    penalties: Sequence[str] = ("l1", "l2", "elasticnet"),
    class_weight: str = "balanced",
) -> DataFrame:
    """Return the fitted coefficients, intercept and objective value for each penalty.

    A positive coefficient raises the odds of a repeat purchase. Single-class input yields no rows.
    """
    estimators = [Logistic(penalty, class_weight) for penalty in penalties]
    packed_df = packed(vectors_df)
    counts = label_counts(packed_df)
    examples = prepare_training_rows(packed_df, counts)

    def fit_coefficients(estimator: Logistic) -> list[tuple]:
        model = estimator.fit(examples)
        objective = estimator.objective(model, examples)
        coefficients = dict(
            zip(VECTOR_FEATURES, model.coefficients.toArray()),
            intercept=model.intercept,
        )
        return [
            (estimator.penalty, term, value, objective)
            for term, value in coefficients.items()
        ]

    spark = vectors_df.sparkSession
    results = map_concurrently(
        spark, fit_coefficients, estimators if all(counts) else []
    )
    schema = "penalty string, term string, coefficient double, objective double"
    return small_table(spark, (row for result in results for row in result), schema)


def score_explanations(model: PipelineModel, buyers_df: DataFrame) -> DataFrame:
    """Return each buyer's ``score`` and one log-odds contribution column per feature.

    Contributions are relative to the feature means of ``buyers_df``, whose log-odds are
    ``base_log_odds``. ``top_feature`` has the largest absolute contribution; ties break by name.
    """
    *preprocessing, classifier, scorer = model.stages
    if not isinstance(classifier, LogisticModel | LogisticRegressionModel):
        raise ValueError(
            "only the scores of a logistic regression are sums of contributions"
        )
    prepared_df = PipelineModel(preprocessing).transform(buyers_df)
    predictions_df = classifier.transform(
        prepared_df.withColumn("vector", vector_to_array("features"))
    )
    selected_df = scorer.transform(predictions_df).select(
        ORDER_ID, CUSTOMER_UNIQUE_ID, "score", "vector"
    )
    scores_df = materialize(selected_df, "scores")

    coefficients = dict(
        zip(VECTOR_FEATURES, classifier.coefficients.toArray(), strict=True)
    )
    values = {
        name: F.col("vector")[index] for index, name in enumerate(VECTOR_FEATURES)
    }
    mean_exprs = (F.avg(value).alias(name) for name, value in values.items())
    means = scores_df.agg(*mean_exprs).fillna(0).first()
    base_log_odds = classifier.intercept + sum(
        coefficients[name] * means[name] for name in values
    )
    contributions = [
        ((values[name] - means[name]) * coefficients[name]).alias(name)
        for name in values
    ]
    sort_keys = (
        F.struct((-F.abs(name)).alias("size"), F.lit(name).alias("name"))
        for name in values
    )
    return scores_df.select(
        ORDER_ID, CUSTOMER_UNIQUE_ID, "score", *contributions
    ).select(
        *(ORDER_ID, CUSTOMER_UNIQUE_ID, "score"),
        F.lit(float(base_log_odds)).alias("base_log_odds"),
        F.least(*sort_keys)["name"].alias("top_feature"),
        *VECTOR_FEATURES,
    )
