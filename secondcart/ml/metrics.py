"""Exact evaluation metrics for binary classifiers. Label 1 is the positive class."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secondcart.functions.numbers import ratio_or_zero
from secondcart.operators.ranking import with_preceding_totals, with_row_number
from secondcart.workspace import materialize

# Scores above this predict label 1.
THRESHOLD = 0.5

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
LABEL_METRICS = ("accuracy", "precision", "recall", "f1", "balanced_accuracy")
PROBABILITY_METRICS = ("average_precision", "log_loss")

# The metrics reported by default, and all supported metrics.
METRICS = (*LABEL_METRICS, "roc_auc")
ALL_METRICS = (*METRICS, *PROBABILITY_METRICS)

_MIN_PROBABILITY = 1e-15


def check_metrics(*names: str) -> None:
    """Raise a ``ValueError`` unless every name is one of ``ALL_METRICS``."""
    if unknown := [name for name in names if name not in ALL_METRICS]:
        raise ValueError(
            f"metrics must be among {', '.join(ALL_METRICS)}, unlike {unknown}"
        )


def metric_sign(metric: str) -> int:
    """Return 1 if higher values of ``metric`` are better, or -1 if lower values are."""
    return -1 if metric == "log_loss" else 1


def with_label_metrics(counts: DataFrame) -> DataFrame:
    """Add ``LABEL_METRICS`` computed from ``CONFUSION_COLUMNS``. Division by zero yields 0."""
    tp, fp, fn, tn = map(F.col, CONFUSION_COLUMNS)
    recall = ratio_or_zero(tp, tp + fn)
    return counts.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": recall,
            "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
            "balanced_accuracy": (recall + ratio_or_zero(tn, tn + fp)) / 2,
        }
    )


def classification_metrics(
    df: DataFrame, label_col: str, predictions: dict[str, Column]
) -> DataFrame:
    """Compute confusion counts and ``LABEL_METRICS`` for several named models in one scan.

    A model predicts 1 where its condition is true, and 0 where it is false or null.
    """
    actual = F.col(label_col) == 1

    def count_outcomes(model: str, condition: Column) -> Column:
        predicted = F.coalesce(condition, F.lit(False))
        cases = (
            predicted & actual,
            predicted & ~actual,
            ~predicted & actual,
            ~predicted & ~actual,
        )
        counts = [
            F.count_if(case).alias(name) for name, case in zip(CONFUSION_COLUMNS, cases)
        ]
        return F.struct(F.lit(model).alias("model"), *counts)

    models = F.array(
        *(count_outcomes(model, condition) for model, condition in predictions.items())
    )
    return with_label_metrics(df.agg(models.alias("models")).select(F.inline("models")))


def score_metrics(
    df: DataFrame, group_keys: Sequence[str], label_col: str, score: str = "score"
) -> DataFrame:
    """Compute label counts, ``mean_score``, confusion counts and ``ALL_METRICS`` per group.

    Rows with a null score are excluded. ``roc_auc`` is the fraction of positive-negative pairs in
    which the positive scores higher, with ties counting as half, and is null if a class is absent.
    ``average_precision`` is the mean precision using each positive's score as the threshold,
    including all tied rows. Both use cumulative counts over the distinct scores, without binning.
    """
    is_scored = F.col(score).isNotNull()
    score_counts = df.groupBy(*group_keys, score).agg(
        F.count_if(is_scored & (F.col(label_col) == 1)).alias("ones"),
        F.count_if(is_scored & (F.col(label_col) == 0)).alias("zeros"),
    )
    positives = F.col("ones")
    negatives = F.col("zeros")
    running_totals = {"ones_above": positives, "rows_above": positives + negatives}
    ranked = with_preceding_totals(
        materialize(score_counts, "score-levels"),
        group_keys,
        [-F.col(score)],
        running_totals,
    )

    def sum_if(count: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    def neg_log(probability: Column) -> Column:
        return -F.log(F.greatest(probability, F.lit(_MIN_PROBABILITY)))

    # Pair counts overflow a long at a few billion rows.
    doubled_concordant = F.sum(
        negatives.cast("decimal(19,0)") * (2 * F.col("ones_above") + positives)
    )
    doubled_pairs = 2.0 * F.sum(positives) * F.sum(negatives)
    row_count = positives + negatives
    predicted = F.col(score) > THRESHOLD
    precision = F.try_divide(
        F.col("ones_above") + positives, F.col("rows_above") + row_count
    )
    loss = positives * neg_log(F.col(score)) + negatives * neg_log(1 - F.col(score))
    return with_label_metrics(
        ranked.groupBy(*group_keys).agg(
            F.sum(row_count).alias("row_count"),
            F.sum(positives).alias("positives"),
            F.sum(negatives).alias("negatives"),
            F.try_divide(F.sum(row_count * F.col(score)), F.sum(row_count)).alias(
                "mean_score"
            ),
            sum_if(positives, predicted).alias("tp"),
            sum_if(negatives, predicted).alias("fp"),
            sum_if(positives, ~predicted).alias("fn"),
            sum_if(negatives, ~predicted).alias("tn"),
            F.try_divide(doubled_concordant.cast("double"), doubled_pairs).alias(
                "roc_auc"
            ),
            F.try_divide(F.sum(positives * precision), F.sum(positives)).alias(
                "average_precision"
            ),
            F.try_divide(F.sum(loss), F.sum(row_count)).alias("log_loss"),
        )
    )


def recall_thresholds(
    scored: DataFrame, label_col: str, percents: Sequence[int]
) -> dict[int, tuple[float, int, int]]:
    """Find the highest inclusive ``score`` threshold that meets each target recall percentage.

    Each percentage maps to (threshold, positives at or above the threshold, total positives).
    """
    if not percents or not all(0 < percent <= 100 for percent in percents):
        raise ValueError(
            f"recall targets must be above 0 and at most 100, unlike {percents}"
        )
    score_counts = (
        scored.filter(F.col(label_col) == 1)
        .groupBy("score")
        .agg(F.count("*").alias("ones"))
    )
    score_counts = materialize(score_counts, "positive-scores")
    if not (positives := score_counts.agg(F.sum("ones")).first()[0]):
        raise ValueError("recall thresholds need at least one positive row")
    ranked = with_preceding_totals(
        score_counts, [], [-F.col("score")], {"above": F.col("ones")}
    )
    tp = F.col("above") + F.col("ones")
    candidate = F.struct("score", tp)
    thresholds = ranked.agg(
        *(F.max(F.when(tp * 100 >= n * positives, candidate)) for n in percents)
    )
    return {
        percent: (*best, positives)
        for percent, best in zip(percents, thresholds.first())
    }


def cumulative_gains(
    scored: DataFrame, id_col: str, label_col: str, num_bands: int = 10
) -> DataFrame:
    """Count positives in equal-sized bands of a materialized table, by descending ``score``.

    ``captured_share`` is the fraction of all positives in this band and higher-scoring ones.
    ``lift`` is its ratio to the fraction expected from a random sample of the same size.
    """
    row_count, positives = scored.agg(
        F.count("*"), F.count_if(F.col(label_col) == 1)
    ).first()
    ranked = with_row_number(scored, [], [-F.col("score"), id_col], "_position")
    band = F.expr(f"int((_position - 1) * {num_bands} div {max(row_count, 1)}) + 1")
    band_stats = ranked.groupBy(band.alias("band")).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col(label_col) == 1).alias("positives"),
        F.min("score").alias("lowest_score"),
        F.max("_position").alias("_reached"),
    )
    cumulative = with_preceding_totals(
        materialize(band_stats, "score-bands"),
        [],
        ["band"],
        {"_earlier": F.col("positives")},
    )
    recall = F.try_divide(F.col("_earlier") + F.col("positives"), F.lit(positives))
    gains = {"captured_share": recall, "lift": recall * row_count / F.col("_reached")}
    return cumulative.withColumns(gains).drop("_reached", "_earlier")


def rank_models(results: DataFrame, metric: str) -> DataFrame:
    """Sort a table with one row per ``model`` by ``metric``, best first, and add ``model_rank``.

    Ties are broken by model name, and nulls sort last.
    """
    sort_key = -metric_sign(metric) * F.col(metric)
    entry = F.struct(
        sort_key.isNull(), sort_key, "model", F.struct("*").alias("result")
    )
    return (
        results.agg(F.sort_array(F.collect_list(entry)).alias("leaderboard"))
        .select(F.posexplode("leaderboard").alias("position", "entry"))
        .select("entry.result.*", (F.col("position") + 1).alias("model_rank"))
    )
