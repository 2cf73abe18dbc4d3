"""Segment-level aggregations: counts, shares and means."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from secondcart.functions.numbers import percent, rounded_mean
from secondcart.operators.ranking import with_row_number
from secondcart.operators.reshape import unpivot_text
from secondcart.workspace import materialize


def share_of_total(df: DataFrame, count_col: str) -> Column:
    """Return an expression, for use on ``df``, that divides ``count_col`` by its grand total."""
    return F.try_divide(F.col(count_col), df.agg(F.sum(count_col)).scalar())


def with_popularity_rank(
    counts: DataFrame,
    keys: Sequence[str],
    count_col: str,
    tiebreaker: str,
    output_col: str,
) -> DataFrame:
    """Add a 1-based rank per group, ordered by ``count_col`` descending, then ``tiebreaker``.

    ``counts`` should already be materialized.
    """
    ranked = with_row_number(counts, keys, [-F.col(count_col), tiebreaker], output_col)
    return ranked.withColumn(output_col, F.col(output_col).cast("int"))


def segment_report(
    df: DataFrame,
    segment_col: str,
    label_col: str,
    mean_cols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute the row count, ``percent`` of segment and rounded means per segment and label.

    Null segments are excluded. ``mean_cols`` maps output names to the columns to average.
    """
    mean_cols = mean_cols or {}
    aggregated = (
        df.groupBy(segment_col, label_col)
        .agg(
            F.count("*").alias("row_count"),
            *(rounded_mean(column).alias(name) for name, column in mean_cols.items()),
        )
        .filter(F.col(segment_col).isNotNull())
    )
    segment_total = F.sum("row_count").over(Window.partitionBy(segment_col))
    segment_percent = percent(F.col("row_count"), segment_total).alias("percent")
    return aggregated.select(
        segment_col, label_col, "row_count", segment_percent, *mean_cols
    )


def means_by_label(df: DataFrame, label_col: str, columns: Sequence[str]) -> DataFrame:
    """Compute the row count and each column's unrounded ``mean_<column>`` per label."""
    mean_exprs = [F.avg(column).alias(f"mean_{column}") for column in columns]
    return df.groupBy(label_col).agg(F.count("*").alias("row_count"), *mean_exprs)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, share and rank of each non-null value per column in a single scan."""
    long_df = (
        unpivot_text(df, columns)
        .toDF("column_name", "value")
        .filter(F.col("value").isNotNull())
    )
    counts = materialize(
        long_df.groupBy("column_name", "value").agg(F.count("*").alias("row_count")),
        "value-counts",
    )
    column_totals = counts.groupBy("column_name").agg(F.sum("row_count").alias("total"))
    share = (F.col("row_count") / F.col("total")).alias("share")
    return (
        with_popularity_rank(
            counts, ["column_name"], "row_count", "value", "value_rank"
        )
        .join(F.broadcast(column_totals), "column_name")
        .select("column_name", "value", "row_count", share, "value_rank")
    )


def top_k_rows(df: DataFrame, sort_col: str, k: int, tiebreaker: str) -> DataFrame:
    """Return the ``k`` rows with the largest non-null ``sort_col``.

    Each task emits only its local top ``k`` rows.
    """
    return (
        df.filter(F.col(sort_col).isNotNull())
        .orderBy(F.desc(sort_col), tiebreaker)
        .limit(k)
    )
