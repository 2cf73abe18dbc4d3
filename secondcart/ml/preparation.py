"""Training pipeline for models that score raw rows: impute, scale, encode, oversample and fit.

A plain ``Pipeline`` applies the same transformations during training and inference. Here two steps
are training-only: an encoder's ``transform_training``, which prevents target leakage, and the
sampler. The result is a standard ``PipelineModel`` that excludes both.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Protocol

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param.shared import HasInputCols
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondcart.concurrency import map_concurrently, run_concurrently
from secondcart.ml import classifiers as own_classifiers
from secondcart.ml.encoding import OrderedTargetEncoder
from secondcart.ml.examples import TrainingExamples, count_labels, with_label_counts
from secondcart.ml.imputation import CategoryImputer, IterativeImputer
from secondcart.ml.metrics import THRESHOLD
from secondcart.ml.oversampling import Adasyn
from secondcart.ml.scaling import AsDoubles, QuartileScaler
from secondcart.ml.stages import Stage, declare_param
from secondcart.operators.profile import split_columns_by_type
from secondcart.workspace import materialize, scratch_scope

AnyStage = Estimator | Transformer
Step = AnyStage | Sequence[AnyStage] | None

_TEMP_COLUMN_PREFIX = "_prepared"


class Classifier(Protocol):
    """Any estimator that fits on ``features`` and ``label`` columns, as MLlib estimators do."""

    def fit(self, dataset: DataFrame) -> Transformer: ...


@dataclass(frozen=True)
class Unsampled:
    """Wraps a classifier so that it trains on the original rows even if oversampling is enabled."""

    classifier: Classifier

    def fit(self, dataset: DataFrame) -> Transformer:
        return self.classifier.fit(dataset)


class SingleLabelError(ValueError):
    """Raised when the training data does not contain both classes."""


@dataclass(frozen=True)
class Stages:
    """The preprocessing steps that run before the classifier. Set a step to ``None`` to skip it.

    The first four accept any ``pyspark.ml`` stage, or a list of stages, with column params unset.
    The first two apply to numeric columns and the next two to all other columns. The sampler is
    any transformer of a DataFrame with ``id``, ``label`` and an array ``vector``. If it defines
    ``added_rows``, only those rows are materialized in addition to the original rows.
    """

    numeric_imputer: Step = field(default_factory=IterativeImputer)
    scaler: Step = field(default_factory=QuartileScaler)
    text_imputer: Step = field(default_factory=CategoryImputer)
    encoder: Step = field(default_factory=OrderedTargetEncoder)
    sampler: Transformer | None = field(default_factory=Adasyn)


@dataclass(frozen=True)
class ColumnRoles:
    """Names of the row id column, the 0/1 label column and the feature columns."""

    id: str
    label: str
    features: Sequence[str]


class FeatureAssembler(Transformer, Stage, HasInputCols):
    """Assembles numeric and vector columns into ``features`` and drops temporary columns."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        schema = dataset.schema
        columns = self.getInputCols()
        if any(schema[name].dataType == VectorUDT() for name in columns):
            assembled_df = VectorAssembler(
                inputCols=columns, outputCol="features"
            ).transform(dataset)
        else:
            values = ", ".join(f"double(`{name}`)" for name in columns)
            assembled_df = dataset.withColumn(
                "features", array_to_vector(F.expr(f"array({values})"))
            )
        return assembled_df.drop(
            *(name for name in schema.names if name.startswith(_TEMP_COLUMN_PREFIX))
        )


class Scorer(Transformer, Stage):
    """Converts a classifier's output to a positive class ``score`` and a 0/1 ``prediction``.

    The score is the predicted probability if available, otherwise the sigmoid of the margin.
    """

    fittedWith = declare_param(
        "fittedWith", "name and settings of the classifier, if it is our own"
    )
    defaults = {"fittedWith": None}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if "probability" in dataset.columns:
            score = vector_to_array("probability")[1]
        else:
            score = 1 / (1 + F.exp(-vector_to_array("rawPrediction")[1]))
        scored_df = dataset.drop("prediction").withColumn("score", score)
        predictions_df = scored_df.withColumn(
            "prediction", (F.col("score") > THRESHOLD).cast("int")
        )
        return predictions_df.drop("features", "rawPrediction", "probability")


@dataclass(frozen=True)
class Preprocessing:
    """Fitted imputers, scaler and encoder, which add a ``features`` vector to raw rows."""

    stages: list[Transformer]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        roles: ColumnRoles,
        stages: Stages,
        row_count: int | None = None,
        keep_raw: bool = True,
    ) -> tuple[Preprocessing, DataFrame]:
        """Fit numeric and text stages concurrently on a materialized table of ``row_count`` rows.

        Also returns the preprocessed training data. If ``keep_raw`` is false, the raw numeric
        features may be dropped from it to avoid materializing them again.
        """
        numeric_cols, text_cols = split_columns_by_type(
            train_df.select(*roles.features)
        )
        numeric_steps = (AsDoubles(), stages.numeric_imputer, stages.scaler)
        text_steps = (stages.text_imputer, stages.encoder)
        shared_params = {
            "labelCol": roles.label,
            "orderCol": roles.id,
            "rowCount": row_count,
        }
        drop_cols = set() if keep_raw else set(numeric_cols) - {roles.id, roles.label}
        numeric_branch, text_branch = run_concurrently(
            train_df.sparkSession,
            lambda: _fit_branch(
                train_df,
                shared_params,
                numeric_cols,
                numeric_steps,
                "numeric",
                drop_cols,
            ),
            lambda: _fit_branch(train_df, shared_params, text_cols, text_steps, "text"),
        )
        assembler = FeatureAssembler(
            inputCols=[*numeric_branch.columns, *text_branch.columns]
        )
        remaining = [
            *text_branch.stages,
            *numeric_branch.stages[numeric_branch.applied :],
            assembler,
        ]
        fitted = cls([*text_branch.stages, *numeric_branch.stages, assembler])
        return fitted, _apply_to_training(remaining, numeric_branch.rows)

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the fitted stages to unseen data."""
        return PipelineModel(self.stages).transform(df)


@dataclass(frozen=True)
class _Branch:
    """Fitted stages, their final output columns, and the data after the first ``applied`` stages."""

    stages: list[Transformer]
    columns: list[str]
    rows: DataFrame
    applied: int


def _apply_to_training(stages: Sequence[Transformer], train_df: DataFrame) -> DataFrame:
    for stage in stages:
        train_df = getattr(stage, "transform_training", stage.transform)(train_df)
    return train_df


def _fit_branch(
    train_df: DataFrame,
    shared_params: Mapping,
    features: list[str],
    steps: Sequence[Step],
    branch: str,
    drop_cols: Collection[str] = (),
) -> _Branch:
    """Fit ``steps`` in order on ``features``, materializing expensive output before the next fit."""
    stage_lists = [
        [step] if isinstance(step, AnyStage) else step or []
        for step in steps
        if features
    ]
    stages, columns = [], features
    for index, stage in enumerate(stage for step in stage_lists for stage in step):
        bound_stages, columns = _bind_stage_columns(
            stage, columns, f"{_TEMP_COLUMN_PREFIX}_{branch}{index}", shared_params
        )
        stages += bound_stages

    fitted, num_applied = [], 0
    for stage in stages:
        if isinstance(stage, Estimator):
            train_df = _apply_to_training(fitted[num_applied:], train_df)
            if any(
                getattr(upstream, "is_costly", False)
                for upstream in fitted[num_applied:]
            ):
                temp_cols = {
                    name
                    for name in train_df.columns
                    if name.startswith(_TEMP_COLUMN_PREFIX)
                }
                unused_cols = temp_cols.union(drop_cols).difference(
                    _get_input_columns(stage)
                )
                train_df = materialize(train_df.drop(*unused_cols), f"{branch}-rows")
            stage, num_applied = stage.fit(train_df), len(fitted)
        fitted.append(stage)
    return _Branch(fitted, columns, train_df, num_applied)


def _get_input_columns(stage: AnyStage) -> list[str]:
    if stage.hasParam("inputCols"):
        return stage.getOrDefault("inputCols")
    return [stage.getOrDefault("inputCol")]


def _bind_stage_columns(
    stage: AnyStage, columns: list[str], prefix: str, shared_params: Mapping
) -> tuple[list[AnyStage], list[str]]:
    """Copy ``stage`` with ``columns`` as input, prepending an assembler if it expects a vector."""
    assemblers, output_cols = [], [prefix]
    if stage.hasParam("outputCols"):
        output_cols = [f"{prefix}:{column.rpartition(':')[2]}" for column in columns]
        params = {"inputCols": columns, "outputCols": output_cols}
    elif stage.hasParam("inputCols"):
        params = {"inputCols": columns, "outputCol": prefix}
    else:
        vector_col = f"{prefix}_input"
        assemblers = [VectorAssembler(inputCols=columns, outputCol=vector_col)]
        params = {"inputCol": vector_col, "outputCol": prefix}
    params |= {
        name: value for name, value in shared_params.items() if stage.hasParam(name)
    }
    bound_stage = stage.copy(
        {stage.getParam(name): value for name, value in params.items()}
    )
    return [*assemblers, bound_stage], output_cols


@dataclass(frozen=True)
class TrainingSet:
    """Preprocessed training data that can be reused to fit multiple classifiers.

    Classifiers with a ``fit_examples`` method share the work of packing the rows.
    """

    preprocessing: Preprocessing
    real_examples: TrainingExamples
    sampled_examples: TrainingExamples

    @property
    def real(self) -> DataFrame:
        """The ``label`` and ``features`` columns before resampling."""
        return self.real_examples.rows

    @property
    def sampled(self) -> DataFrame:
        """The ``label`` and ``features`` columns after resampling."""
        return self.sampled_examples.rows

    @classmethod
    def prepare(
        cls, train_df: DataFrame, roles: ColumnRoles, stages: Stages
    ) -> TrainingSet:
        """Fit and apply ``stages`` on materialized training data, counting its rows only once."""
        label = F.col(roles.label).alias("label")
        counts = count_labels(train_df.select(label))
        if not all(counts):
            raise SingleLabelError(
                f"the training rows hold only one label: {roles.label} needs both 0 and 1"
            )
        input_df = train_df.select(roles.id, roles.label, *roles.features)
        preprocessing, prepared_df = Preprocessing.fit(
            input_df, roles, stages, sum(counts), keep_raw=False
        )
        vector = vector_to_array("features").alias("vector")
        original_df = materialize(
            prepared_df.select(F.col(roles.id).alias("id"), label, vector), "vectors"
        )
        examples = TrainingExamples.stored_in(original_df, counts)
        if stages.sampler is None:
            return cls(preprocessing, examples, examples)

        is_append_only = hasattr(stages.sampler, "added_rows")
        resample = (
            stages.sampler.added_rows if is_append_only else stages.sampler.transform
        )
        with scratch_scope(train_df.sparkSession) as persist_result:
            resampled_df = resample(with_label_counts(original_df, counts))
            sampled_df = persist_result(
                resampled_df.select("label", "vector"), "sampled-vectors"
            )
        if is_append_only:
            sampled_df = examples.vectors.unionByName(sampled_df)
        return cls(
            preprocessing,
            examples,
            TrainingExamples.stored_in(sampled_df, count_labels(sampled_df)),
        )

    def fit_classifier(self, classifier: Classifier) -> Transformer:
        """Fit ``classifier`` and return a model that expects preprocessed input."""
        examples = self.sampled_examples
        if isinstance(classifier, Unsampled):
            classifier = classifier.classifier
            examples = self.real_examples
        if hasattr(classifier, "fit_examples"):
            return classifier.fit_examples(examples)
        return classifier.fit(examples.rows)

    def fit(self, classifier: Classifier) -> PipelineModel:
        """Fit a pipeline model that adds ``score`` and ``prediction`` to raw rows."""
        name = type(classifier).__name__
        is_builtin = getattr(own_classifiers, name, None) is type(classifier)
        scorer = Scorer(fittedWith=[name, asdict(classifier)] if is_builtin else None)
        return PipelineModel(
            [*self.preprocessing.stages, self.fit_classifier(classifier), scorer]
        )

    def fit_all(
        self, classifiers: Mapping[str, Classifier]
    ) -> dict[str, PipelineModel]:
        """Run :meth:`fit` concurrently for each named classifier."""
        models = map_concurrently(
            self.sampled.sparkSession, self.fit, classifiers.values()
        )
        return dict(zip(classifiers, models))


def get_classifier(model: PipelineModel) -> Classifier:
    """Rebuild an unfitted classifier from the hyperparameters of a fitted or loaded model."""
    scorer = model.stages[-1]
    if (metadata := scorer.getOrDefault(scorer.fittedWith)) is None:
        raise ValueError(
            "only models of this library's own classifiers record their settings"
        )
    name, params = metadata
    return getattr(own_classifiers, name)(**params)


def fit_model(
    train_df: DataFrame,
    roles: ColumnRoles,
    classifier: Classifier,
    stages: Stages | None = None,
) -> PipelineModel:
    """Preprocess materialized training data and fit a single classifier on it."""
    return TrainingSet.prepare(train_df, roles, stages or Stages()).fit(classifier)
