"""Queries that train, tune, evaluate and apply the repeat-buyer classifiers."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secondcart.concurrency import run_concurrently
from secondcart.features.columns import LABEL, ORDER_ID, CUSTOMER_UNIQUE_ID
from secondcart.jobs import comparison, retraining, scoring
from secondcart.jobs.comparison import ComparisonSettings
from secondcart.jobs.exploration import EXPLORATION_SETTINGS
from secondcart.ml.classifiers import Logistic
from secondcart.ml.encoding import FrequencyEncoder
from secondcart.ml.imputation import MedianImputer
from secondcart.ml.metrics import PROBABILITY_METRICS, cumulative_gains
from secondcart.ml.oversampling import Smote
from secondcart.ml.preparation import Stages
from secondcart.ml.presets import CLASSIFIERS, DEFAULT_MODELS
from secondcart.ml.selection import TIMES
from secondcart.ml.splits import get_test_rows
from secondcart.ml.store import load_model, save_models
from secondcart.modelling import explanation, scores
from secondcart.operators.changes import CHANGE
from secondcart.plans import inputs
from secondcart.sources.outputs import save_csv, save_table
from secondcart.workspace import materialize, scratch_path

_DEFAULTS = ComparisonSettings()
_MAIN_MODELS = {name: CLASSIFIERS[name] for name in DEFAULT_MODELS}


def _compute_scores(
    spark: SparkSession, folder: str, model: str, score_train: bool = True
) -> DataFrame:
    return scores.fit_and_score_split(
        inputs.split(spark, folder), CLASSIFIERS[model], None, score_train
    )


def _split_with_folds(spark: SparkSession, folder: str) -> DataFrame:
    return _DEFAULTS.split(inputs.stored_features(spark, folder))


def _load_model_and_buyers(
    spark: SparkSession, folder: str
) -> tuple[PipelineModel, DataFrame]:
    """Train, save and reload the scoring model; return it with stored recent-buyer features."""
    sources = inputs.sources(spark, folder).rolled_up()
    models_path = scratch_path(spark, "models")
    _, buyers = run_concurrently(
        spark,
        lambda: scoring.train_final_model(sources.table(), models_path),
        lambda: materialize(sources.recent(), "recent-features"),
    )
    return load_model(spark, models_path, scoring.DEFAULT_MODEL), buyers


def logistic_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all first orders with logistic regression fitted on the oversampled training set."""
    return _compute_scores(spark, folder, "logistic")


def boosted_trees_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all first orders with 100 boosted trees fitted on the oversampled training set."""
    return _compute_scores(spark, folder, "boosted_trees")


def balanced_boosted_trees_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all first orders with boosted trees (balanced class weights, no oversampling)."""
    classifier = CLASSIFIERS["balanced_boosted_trees"]
    return scores.fit_and_score_split(
        inputs.split(spark, folder), classifier, Stages(sampler=None)
    )


def random_forest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all first orders with a random forest fitted on the oversampled training set."""
    return _compute_scores(spark, folder, "random_forest")


def naive_bayes_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all first orders with Gaussian naive Bayes fitted on the oversampled training set."""
    return _compute_scores(spark, folder, "naive_bayes")


def neighbour_vote_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the test set with k-nearest neighbours (k=15) over the oversampled training set."""
    return _compute_scores(spark, folder, "neighbour_vote", score_train=False)


def adaboost_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all first orders with AdaBoost (50 stumps) fitted on the oversampled training set."""
    return _compute_scores(spark, folder, "adaboost")


def neural_network_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all first orders with a feed-forward network fitted on the oversampled training set."""
    return _compute_scores(spark, folder, "neural_network")


def custom_stage_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score first orders with logistic regression and custom preprocessing stages.

    The stages are median imputation, standard scaling, frequency encoding and SMOTE.
    """
    stages = Stages(
        numeric_imputer=MedianImputer(),
        scaler=StandardScaler(withMean=True),
        encoder=FrequencyEncoder(),
        sampler=Smote(),
    )
    return scores.fit_and_score_split(inputs.split(spark, folder), Logistic(), stages)


def random_search(spark: SparkSession, folder: str) -> DataFrame:
    """Tune each main model by random search (five candidates, 3-fold CV) and refit the best."""
    split = _split_with_folds(spark, folder)
    search, training_set = run_concurrently(
        spark, lambda: _DEFAULTS.tune(split), lambda: _DEFAULTS.training_set(split)
    )
    save_models(spark, search.refit(training_set), scratch_path(spark, "tuned-models"))
    column_renames = {"train_score": "train_auc", "validation_score": "validation_auc"}
    return search.as_table(spark).withColumnsRenamed(column_renames)


def cross_validate_models(spark: SparkSession, folder: str) -> DataFrame:
    """Run 5-fold cross-validation on the two main models, reporting mean metrics as fold 0."""
    cv_results = _DEFAULTS.out_of_fold(
        _split_with_folds(spark, folder), _MAIN_MODELS
    ).summary()
    comparison.save_fold_means(cv_results, scratch_path(spark, "validation"), _DEFAULTS)
    return cv_results


def model_leaderboard_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all eight classifier families by cross-validation on a saved split."""
    split = save_table(_split_with_folds(spark, folder), scratch_path(spark, "split"))
    settings = ComparisonSettings(metrics=("roc_auc", *PROBABILITY_METRICS))
    return comparison.leaderboard(
        split, scratch_path(spark, "leaderboard"), settings
    ).drop(*TIMES)


def recall_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Find logistic score thresholds for 50%, 70% and 90% recall and evaluate on the test set."""
    split = _split_with_folds(spark, folder)
    out_of_fold, scored = run_concurrently(
        spark,
        lambda: _DEFAULTS.out_of_fold(split, {"logistic": Logistic()}),
        lambda: scores.fit_and_score_split(split, Logistic(), score_train=False),
    )
    return scores.evaluate_thresholds(out_of_fold.scores, get_test_rows(scored))


def compare_models_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full training job to tune, test and rank the two main models."""
    output_path = scratch_path(spark, "comparison")
    ranking = comparison.compare_models(
        inputs.stored_features(spark, folder), output_path
    )
    comparison.evaluate_saved_models(spark, output_path)
    return ranking.drop("cv_balanced_accuracy")


def retrain_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the scores of a saved and a retrained model after upserting the order exports."""
    output_path = scratch_path(spark, "training")
    model_name = scoring.DEFAULT_MODEL

    def train_initial_model() -> None:
        split = inputs.split(spark, folder)
        model = _DEFAULTS.training_set(split).fit(CLASSIFIERS[model_name])
        save_models(
            spark, {model_name: model}, comparison.models_folder(output_path), split
        )

    _, features = run_concurrently(
        spark, train_initial_model, lambda: inputs.features_after_exports(spark, folder)
    )
    return retraining.retrain(features, output_path, model_name)


def evaluate_saved_models(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the two main models on the test set before and after a save/load round trip."""
    split = inputs.split(spark, folder)
    output_path = scratch_path(spark, "saved-models")
    models = _DEFAULTS.training_set(split).fit_all(_MAIN_MODELS)

    def save_and_evaluate() -> DataFrame:
        save_models(spark, models, comparison.models_folder(output_path), split)
        return comparison.evaluate_saved_models(spark, output_path)

    fitted_metrics, loaded_metrics = run_concurrently(
        spark,
        lambda: scores.evaluate_models(models, get_test_rows(split)),
        save_and_evaluate,
    )

    def with_stage(stage: str, metrics: DataFrame) -> DataFrame:
        return metrics.select(
            "model", F.lit(stage).alias("stage"), *fitted_metrics.columns[1:]
        )

    return with_stage("fitted", fitted_metrics).unionByName(
        with_stage("loaded", loaded_metrics)
    )


def score_recent_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank recent first-time buyers by a saved model's predicted repurchase probability."""
    model, buyers = _load_model_and_buyers(spark, folder)
    return scoring.rank_buyers(model, buyers, scratch_path(spark, "ranked-buyers"))


def score_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-feature contributions to each recent buyer's score."""
    return explanation.score_explanations(*_load_model_and_buyers(spark, folder))


def rescore_job(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the order and review exports and return the changes to recent buyers' stored scores."""
    (model, buyers), output_path = _load_model_and_buyers(spark, folder), scratch_path(
        spark, "scoring"
    )
    scoring.refresh_scores(model, buyers, output_path)
    changes = scoring.rescore(inputs.tables(spark, folder), model, output_path)
    detail_cols = ("order_status", "review_score", "old_score", "score")
    return changes.select(ORDER_ID, CUSTOMER_UNIQUE_ID, CHANGE, *detail_cols)


def targeting_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cumulative gains by score decile for logistic regression on the test set."""
    test_scores = materialize(
        get_test_rows(logistic_scores(spark, folder)), "held-out-scores"
    )
    return cumulative_gains(test_scores, ORDER_ID, LABEL)


def monthly_model_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest logistic regression on each of the latest six months, training on earlier buyers."""
    return scores.monthly_model_quality(
        inputs.stored_features(spark, folder), Logistic()
    )


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Rank three heuristic baselines, with their confusion matrix counts and metrics."""
    ranked = materialize(
        scores.baseline_metrics(inputs.features(spark, folder)), "baselines"
    )
    save_csv(ranked, scratch_path(spark, "baseline-results"))
    return ranked


def probability_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact average precision and log loss for three heuristic baseline scores."""
    return scores.baseline_probability_metrics(inputs.features(spark, folder))


def feature_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC of each numeric feature used as a score."""
    return explanation.feature_roc_auc(inputs.features(spark, folder))


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten features by random forest importance."""
    features = inputs.stored_features(spark, folder, EXPLORATION_SETTINGS)
    return explanation.feature_importance(features)


def logistic_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Return coefficients under L1, L2 and elastic-net penalties, with balanced class weights."""
    return explanation.logistic_coefficients(inputs.vectors(spark, folder))
