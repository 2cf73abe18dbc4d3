"""Distribution statistics for histograms, box plots and drift charts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from secondcart.functions.numbers import MONEY_TYPE
from secondcart.operators.quantiles import QUARTILES, column_quartiles
from secondcart.operators.reshape import unpivot_numeric, with_feature_placeholders

# Treat values this close to a fence as inside it, so rounding error does not create outliers.
_FENCE_TOLERANCE = 1e-9


def histograms(
    df: DataFrame, columns: Sequence[str], bins: int, weights: Sequence[str] = ()
) -> DataFrame:
    """Compute equal-width histograms for integer or money columns of a materialized DataFrame.

    Returns one row per ``feature`` and ``bin``, including empty bins, with the bin edges, the
    ``row_count`` and the sum of each column in ``weights``. Bins include their lower edge, and the
    last bin includes both. A zero-width range is padded by 0.5 on each side. Binning uses decimal
    arithmetic, so a value exactly on an edge is never rounded into the previous bin.
    """
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    long_df = unpivot_numeric(df, columns, keep=weights).filter(value.isNotNull())
    min_value = F.min(value).cast(MONEY_TYPE)
    max_value = F.max(value).cast(MONEY_TYPE)
    padding = F.when(min_value == max_value, 0.5).otherwise(0).cast(MONEY_TYPE)
    feature_ranges = long_df.groupBy("feature").agg(
        (min_value - padding).alias("low"), (max_value + padding).alias("high")
    )

    bin_index = F.call_function(
        "div", (value.cast(MONEY_TYPE) - low) * bins, high - low
    )
    bin_totals = (
        long_df.join(F.broadcast(feature_ranges), "feature")
        .groupBy(
            "feature", F.least(bin_index + 1, F.lit(bins)).cast("int").alias("bin")
        )
        .agg(
            F.count("*").alias("row_count"),
            *(F.sum(name).alias(name) for name in weights),
        )
    )

    def bin_edge(index: Column) -> Column:
        return low.cast("double") + (high - low).cast("double") * index / bins

    return (
        feature_ranges.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
        .join(F.broadcast(bin_totals), ["feature", "bin"], "left")
        .select(
            "feature",
            "bin",
            bin_edge(F.col("bin") - 1).alias("lower_edge"),
            bin_edge(F.col("bin")).alias("upper_edge"),
            *(
                F.coalesce(name, F.lit(0)).alias(name)
                for name in ("row_count", *weights)
            ),
        )
    )


def box_stats(
    df: DataFrame, columns: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute exact quartiles, whiskers, min, max and outlier counts for each column.

    The fences lie ``iqr_multiplier`` interquartile ranges beyond the quartiles. Whiskers are the
    most extreme values within the fences, and outliers fall outside. ``df`` should be materialized.
    """
    value = F.col("value")
    fence_offset = iqr_multiplier * (F.col("q3") - F.col("q1")) + _FENCE_TOLERANCE
    is_low_outlier = value < F.col("q1") - fence_offset
    is_high_outlier = value > F.col("q3") + fence_offset
    inlier_value = F.when(~is_low_outlier & ~is_high_outlier, value)

    quartiles = F.broadcast(column_quartiles(df, columns))
    long_df = unpivot_numeric(df, columns).join(quartiles, "feature")
    by_feature = with_feature_placeholders(long_df, columns).groupBy("feature")
    return by_feature.agg(
        F.count(value).alias("value_count"),
        F.min(value).alias("min_value"),
        F.min(inlier_value).alias("low_whisker"),
        *(F.max(name).alias(name) for name in QUARTILES),
        F.max(inlier_value).alias("high_whisker"),
        F.max(value).alias("max_value"),
        F.count_if(is_low_outlier).alias("low_outliers"),
        F.count_if(is_high_outlier).alias("high_outliers"),
    )


def compute_drift(df: DataFrame, period: str, columns: Sequence[str]) -> DataFrame:
    """Compute each column's null rate and mean, both per period and overall.

    Overall statistics are pooled from the per-period aggregates, so the input is scanned once.
    """
    period_stats = (
        unpivot_numeric(df, columns, keep=[period])
        .groupBy(period, "feature")
        .agg(
            F.count("*").alias("row_count"),
            F.count("value").alias("value_count"),
            F.avg("value").alias("mean_value"),
            F.var_pop("value").alias("variance"),
        )
    )

    def sum_over_periods(expr: Column) -> Column:
        return F.sum(expr).over(Window.partitionBy("feature"))

    row_count = F.col("row_count")
    value_count = F.col("value_count")
    mean = F.col("mean_value")
    mean_sq_deviation = F.col("variance") + (mean - F.col("overall_mean")) ** 2
    overall_mean = F.try_divide(
        sum_over_periods(value_count * mean), sum_over_periods(value_count)
    )
    overall_variance = F.try_divide(
        sum_over_periods(value_count * mean_sq_deviation), sum_over_periods(value_count)
    )
    return period_stats.withColumn("overall_mean", overall_mean).select(
        period,
        "feature",
        "row_count",
        ((row_count - value_count) / row_count).alias("null_share"),
        "mean_value",
        (sum_over_periods(row_count - value_count) / sum_over_periods(row_count)).alias(
            "overall_null_share"
        ),
        "overall_mean",
        F.sqrt(overall_variance).alias("overall_stddev"),
    )
