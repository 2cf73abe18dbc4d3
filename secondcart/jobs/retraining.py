"""Retrain a saved model on updated source data and promote the new model if it performs better."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondcart.features.columns import LABEL, ORDER_ID
from secondcart.filesystem import join_path
from secondcart.jobs.comparison import (
    ComparisonSettings,
    evaluate_saved_models,
    models_folder,
)
from secondcart.ml.metrics import ALL_METRICS, metric_sign, score_metrics
from secondcart.ml.preparation import get_classifier
from secondcart.ml.splits import SUBSET, get_test_rows
from secondcart.ml.store import load_model, load_models, load_split, save_models
from secondcart.modelling.scores import split_features
from secondcart.operators.changes import CHANGE, compare_versions
from secondcart.sources.outputs import save_csv
from secondcart.workspace import materialize, scratch_scope


def extend_split(
    split_df: DataFrame, features_df: DataFrame, settings: ComparisonSettings
) -> DataFrame:
    """Return the updated feature table with ``change``, ``old_subset`` and ``subset`` columns.

    Existing rows keep their subset even if their values changed, so no model is evaluated on its
    own training data. Inserted rows are split separately.
    """
    old_subsets_df = split_df.select(ORDER_ID, F.col(SUBSET).alias("old_subset"))
    current_df = compare_versions(split_df, features_df, ORDER_ID).filter(
        F.col(CHANGE) != "deleted"
    )
    changes_df = materialize(
        current_df.join(old_subsets_df, ORDER_ID, "left"), "feature-changes"
    )
    is_new = F.col(CHANGE) == "inserted"
    existing_df = changes_df.filter(~is_new).withColumn(SUBSET, F.col("old_subset"))
    new_df = split_features(
        changes_df.filter(is_new), settings.test_share, settings.split_seed
    )
    return materialize(
        existing_df.unionByName(new_df.select(existing_df.columns)), "split"
    )


def retrain(
    features_df: DataFrame,
    folder: str,
    model_name: str,
    settings: ComparisonSettings | None = None,
) -> DataFrame:
    """Refit a model from a training job's folder on ``features_df`` and compare the two versions.

    The new model is ``promoted`` to replace the saved one only if it is strictly better on the test
    set by the configured ranking metric. Writes both models' metrics to ``retrain_results`` and the
    saved model's metrics on its original test set to ``loaded_results``. Returns each row's split
    assignment, ``saved_score`` and ``new_score``.
    """
    settings = settings or ComparisonSettings()
    spark = features_df.sparkSession
    models_path = models_folder(folder)
    metric = settings.search.metric
    with scratch_scope(spark) as persist_result:
        evaluate_saved_models(spark, folder, settings, [model_name])
        saved_model = load_model(spark, models_path, model_name)
        split_df = extend_split(load_split(spark, models_path), features_df, settings)
        new_model = settings.training_set(split_df).fit(get_classifier(saved_model))
        scored_df = _with_score(
            _with_score(split_df, saved_model, "saved"), new_model, "new"
        )
        passthrough_columns = (ORDER_ID, LABEL, CHANGE, "old_subset", SUBSET)
        scored_df = materialize(
            scored_df.select(*passthrough_columns, "saved", "new"), "both-scores"
        )

        test_scores_df = get_test_rows(scored_df).unpivot(
            LABEL, ["saved", "new"], "model", "score"
        )
        metrics_df = score_metrics(test_scores_df, ["model"], LABEL)
        metrics_df = metrics_df.select("model", "row_count", "positives", *ALL_METRICS)
        save_csv(settings.ranked(metrics_df), join_path(folder, "retrain_results"))
        metric_by_model = dict(metrics_df.select("model", metric).dropna().collect())
        promoted = (
            bool(metric_by_model)
            and metric_sign(metric)
            * (metric_by_model["new"] - metric_by_model["saved"])
            > 0
        )
        if promoted:
            models = load_models(spark, models_path) | {model_name: new_model}
            save_models(spark, models, models_path, split_df.drop(CHANGE, "old_subset"))
        result_df = scored_df.toDF(*passthrough_columns, "saved_score", "new_score")
        return persist_result(
            result_df.withColumn("promoted", F.lit(promoted)), "retrained"
        )


def _with_score(df: DataFrame, model: PipelineModel, output_column: str) -> DataFrame:
    return (
        model.transform(df).withColumnRenamed("score", output_column).drop("prediction")
    )
