"""Preprocessing steps from the feature table to model input, exposed as DataFrames for inspection."""

from pyspark.ml import Model, PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondcart.concurrency import map_concurrently, run_concurrently
from secondcart.features.columns import (
    FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    ORDER_ID,
    TEXT_FEATURES,
    VECTOR_FEATURES,
)
from secondcart.ml.encoding import OrderedTargetEncoder, OrderedTargetEncoderModel
from secondcart.ml.imputation import CategoryImputer, IterativeImputer
from secondcart.ml.oversampling import MinorityClass
from secondcart.ml.preparation import Preprocessing, ColumnRoles, Stages
from secondcart.ml.scaling import QuartileScaler
from secondcart.ml.splits import SUBSET, get_test_rows, get_train_rows
from secondcart.ml.stages import ColumnStage
from secondcart.operators.joins import union_all
from secondcart.operators.profile import null_count
from secondcart.workspace import materialize

ROLES = ColumnRoles(id=ORDER_ID, label=LABEL, features=FEATURES)
TEXT_IMPUTER = CategoryImputer(inputCols=TEXT_FEATURES)

_VECTOR_COLUMN_EXPRS = [
    f"vector[{index}] AS `{name}`" for index, name in enumerate(VECTOR_FEATURES)
]


def fit_imputer(features: DataFrame) -> Model:
    """Fit an iterative imputer on the numeric features."""
    return IterativeImputer(inputCols=NUMERIC_FEATURES).fit(features)


def fit_scaler(features: DataFrame) -> Model:
    """Fit a quartile scaler on the numeric features."""
    return QuartileScaler(inputCols=NUMERIC_FEATURES).fit(features)


def fit_encoder(features: DataFrame) -> OrderedTargetEncoderModel:
    """Fit a target encoder on the text features, ordering training rows by order id."""
    encoder = OrderedTargetEncoder(
        inputCols=TEXT_FEATURES, labelCol=LABEL, orderCol=ORDER_ID
    )
    return encoder.fit(features)


def impute_features(features: DataFrame, imputer: ColumnStage) -> DataFrame:
    """Return each row's id, imputed columns and number of imputed values."""
    columns = imputer.getInputCols()
    with_null_counts = features.select(
        ORDER_ID, *columns, null_count(columns).alias("imputed_cells")
    )
    return imputer.transform(with_null_counts)


def build_feature_vectors(features: DataFrame) -> DataFrame:
    """Convert all 27 features to numbers: scaled and median-imputed, or ordered target encoded."""
    text_imputed = TEXT_IMPUTER.transform(features)
    scaler, encoder = run_concurrently(
        features.sparkSession,
        lambda: fit_scaler(features),
        lambda: fit_encoder(text_imputed),
    )
    scaled = scaler.transform(encoder.transform_training(text_imputed))
    return scaled.fillna(0.0, NUMERIC_FEATURES).select(
        ORDER_ID, *VECTOR_FEATURES, LABEL
    )


def packed(vectors: DataFrame) -> DataFrame:
    """Materialize :func:`build_feature_vectors` output as ``id``, ``label`` and ``vector``."""
    assembled = vectors.select(ORDER_ID, LABEL, F.array(*VECTOR_FEATURES))
    return materialize(assembled.toDF("id", "label", "vector"), "vectors")


def preprocessed_split(split: DataFrame) -> tuple[DataFrame, PipelineModel]:
    """Return the preprocessed train and test rows, and the pipeline fitted on train rows only."""
    preprocessing, train = Preprocessing.fit(get_train_rows(split), ROLES, Stages())
    subsets = train, preprocessing.transform(get_test_rows(split))
    combined = union_all(subsets).withColumn("vector", vector_to_array("features"))
    return combined.selectExpr(
        ORDER_ID, SUBSET, *_VECTOR_COLUMN_EXPRS, LABEL
    ), PipelineModel(preprocessing.stages)


def minority_neighbours(
    vectors: DataFrame, k: int = 5, exact: bool = True
) -> DataFrame:
    """Find each minority row's ``k`` nearest neighbours in the ``all`` and ``minority`` scopes."""
    minority = MinorityClass.of(packed(vectors))

    def find_neighbours(scope: str) -> DataFrame:
        return minority.neighbours(k, exact, same_label=scope == "minority").select(
            F.col("id").alias(ORDER_ID),
            F.lit(scope).alias("scope"),
            "neighbour_rank",
            F.col("neighbour_id").alias("neighbour_order_id"),
            "neighbour_label",
            "distance",
        )

    return union_all(
        map_concurrently(vectors.sparkSession, find_neighbours, ["all", "minority"])
    )


def oversample_vectors(vectors: DataFrame, sampler: Transformer) -> DataFrame:
    """Return the original rows plus synthetic rows with their interpolation partner and weight."""
    return sampler.transform(packed(vectors)).selectExpr(
        f"id AS {ORDER_ID}",
        "copy_no",
        "partner_id AS partner_order_id",
        "blend",
        *_VECTOR_COLUMN_EXPRS,
        f"label AS {LABEL}",
    )
