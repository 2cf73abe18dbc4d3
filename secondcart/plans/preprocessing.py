"""Queries for splits, imputation, scaling, encoding, nearest neighbours and oversampling."""

from pyspark.sql import DataFrame, SparkSession

from secondcart.concurrency import run_concurrently
from secondcart.features.columns import LABEL, NUMERIC_FEATURES, ORDER_ID, TEXT_FEATURES
from secondcart.ml.encoding import OrderedTargetEncoderModel
from secondcart.ml.oversampling import Adasyn, Smote
from secondcart.ml.splits import SUBSET
from secondcart.modelling import inputs as steps
from secondcart.modelling.scores import FOLDS, split_features
from secondcart.plans import inputs
from secondcart.workspace import materialize, scratch_path


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return a 70/30 train/test split, stratified by the repeat-buyer label."""
    split = inputs.split(spark, folder)
    return split.select(ORDER_ID, LABEL, SUBSET, "label_rows", "label_test_rows")


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign training rows to three hyperparameter search folds and five model comparison folds."""
    split = split_features(inputs.stored_features(spark, folder), folds=FOLDS)
    return split.select(ORDER_ID, LABEL, SUBSET, *FOLDS)


def impute_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing categorical values with a dedicated category."""
    return steps.impute_features(inputs.features(spark, folder), steps.TEXT_IMPUTER)


def impute_iterative(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing numeric values by predicting them from the row's other features."""
    features = inputs.stored_features(spark, folder)
    imputer = steps.fit_imputer(features)
    imputer.save(scratch_path(spark, "imputer"))
    return steps.impute_features(features, imputer)


def robust_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Centre each numeric feature on its median and scale it by its interquartile range."""
    features = inputs.stored_features(spark, folder)
    return steps.fit_scaler(features).transform(
        features.select(ORDER_ID, *NUMERIC_FEATURES)
    )


def ordered_target_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Target-encode the categorical features using only the labels of preceding rows."""
    features = steps.TEXT_IMPUTER.transform(inputs.stored_features(spark, folder))
    labelled_df = features.select(ORDER_ID, *TEXT_FEATURES, LABEL)
    return steps.fit_encoder(labelled_df).transform_training(labelled_df)


def holdout_target_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Target-encode recent buyers' categorical features.

    The encoder is fitted on the full feature table, then saved and reloaded.
    """
    sources = inputs.sources(spark, folder)

    def fit_and_reload_encoder() -> OrderedTargetEncoderModel:
        path = scratch_path(spark, "encoder")
        steps.fit_encoder(steps.TEXT_IMPUTER.transform(sources.table())).save(path)
        return OrderedTargetEncoderModel.load(path)

    def materialize_recent_rows() -> DataFrame:
        return materialize(
            sources.recent().select(ORDER_ID, *TEXT_FEATURES), "recent-text"
        )

    encoder, recent_df = run_concurrently(
        spark, fit_and_reload_encoder, materialize_recent_rows
    )
    return encoder.transform(steps.TEXT_IMPUTER.transform(recent_df))


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return a numeric feature matrix of all first orders, with no missing values."""
    return inputs.vectors(spark, folder)


def preprocess_split(spark: SparkSession, folder: str) -> DataFrame:
    """Impute, scale and encode the train and test sets with stages fitted on the training set."""
    preprocessed_df, stages = steps.preprocessed_split(inputs.split(spark, folder))
    stages.save(scratch_path(spark, "preprocessing"))
    return preprocessed_df


def minority_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find each minority-class row's five nearest neighbours, overall and within its class."""
    return steps.minority_neighbours(inputs.vectors(spark, folder))


def approx_minority_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find approximate nearest neighbours of minority-class rows in one pass over nearby cells."""
    return steps.minority_neighbours(inputs.vectors(spark, folder), exact=False)


def adasyn_oversample(spark: SparkSession, folder: str) -> DataFrame:
    """Oversample with ADASYN, adding more synthetic minority rows near the majority class."""
    return steps.oversample_vectors(inputs.vectors(spark, folder), Adasyn(exact=True))


def smote_oversample(spark: SparkSession, folder: str) -> DataFrame:
    """Oversample with SMOTE, adding synthetic minority rows uniformly to balance the classes."""
    return steps.oversample_vectors(inputs.vectors(spark, folder), Smote())
