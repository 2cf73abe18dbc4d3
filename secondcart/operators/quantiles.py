"""Exact and approximate quantiles for groups of any size.

Small groups are sorted in a single task. Large groups are never collected. Instead, a sketch with
bounded rank error brackets each target rank. Values inside the bracket are counted individually and
those outside in bulk, and the quantile is located from the cumulative counts.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secondcart.limits import QUANTILE_BUFFER_VALUES
from secondcart.operators.joins import join_group_columns
from secondcart.operators.ranking import with_preceding_totals
from secondcart.operators.reshape import unpivot_numeric, with_feature_placeholders
from secondcart.workspace import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_ROUNDING_FUNCTIONS = ("floor", "ceil")

# A bracket extends five times the sketch error on each side. With at least
# _MIN_ROWS_FOR_BRACKETING values, it contains both neighbours of a fractional rank.
_SKETCH_ERROR = 0.001
_BRACKET_MARGIN = 0.005
_MIN_ROWS_FOR_BRACKETING = 1_000

# Maps each output name to a double input column and a quantile probability between 0 and 1.
Quantiles = Mapping[str, tuple[str, float]]


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Quantiles,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute linearly interpolated quantiles of finite values per group of a materialized table.

    Nulls are ignored. ``also`` lists additional aggregates to return. After group sizes are
    counted, the input is scanned once for any small groups and twice for any large ones.
    """
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    is_large = F.col("_rows") > QUANTILE_BUFFER_VALUES.of(df.sparkSession)
    any_large, all_large = group_sizes.agg(
        F.bool_or(is_large), F.bool_and(is_large)
    ).first()
    if not any_large:
        return _small_group_quantiles(df, keys, quantiles, also)
    if all_large:
        return _large_group_quantiles(df, keys, quantiles, also)

    large_keys = materialize(group_sizes.filter(is_large).select(*keys), "large-groups")
    small_groups, large_groups = (
        join_group_columns(df, large_keys, keys, how) for how in ("anti", "semi")
    )
    return _small_group_quantiles(small_groups, keys, quantiles, also).unionByName(
        _large_group_quantiles(large_groups, keys, quantiles, also)
    )


def _large_group_quantiles(
    df: DataFrame, keys: Sequence[str], quantiles: Quantiles, also: Sequence[Column]
) -> DataFrame:
    brackets = F.array(
        *(_quantile_bracket(*spec) for spec in quantiles.values())
    ).alias("_brackets")
    groups = materialize(df.groupBy(*keys).agg(*also, brackets), "brackets")
    values = F.posexplode(F.array(*(column for column, _ in quantiles.values())))
    bracket = F.get("_brackets", F.col("_quantile"))
    value = F.col("_value")
    value_counts = (
        join_group_columns(df, groups.select(*keys, "_brackets"), keys, "inner")
        .select(*keys, "_brackets", values.alias("_quantile", "_value"))
        .filter(value.isNotNull())
        .withColumn(
            "_value", F.least(F.greatest(value, bracket["low"]), bracket["high"])
        )
        .groupBy(*keys, "_quantile", bracket["position"].alias("_position"), "_value")
        .agg(F.count("*").alias("_rows"))
    )
    ranked = with_preceding_totals(
        materialize(value_counts, "value-counts"),
        [*keys, "_quantile"],
        ["_value"],
        {"_before": F.col("_rows")},
    )
    quantile_exprs = (
        _interpolate_from_counts(f"IF(_quantile = {index}, _position, NULL)").alias(
            name
        )
        for index, name in enumerate(quantiles)
    )
    return join_group_columns(
        groups.drop("_brackets"), ranked.groupBy(*keys).agg(*quantile_exprs), keys
    )


def _quantile_bracket(column: str, probability: float) -> Column:
    """Build an aggregate for a quantile's ``position`` and its ``low`` and ``high`` value bounds."""
    probabilities = [
        max(probability - _BRACKET_MARGIN, 0.0),
        min(probability + _BRACKET_MARGIN, 1.0),
    ]
    bounds = F.when(
        F.count(column) >= _MIN_ROWS_FOR_BRACKETING,
        approx_quantile(column, probabilities, _SKETCH_ERROR),
    ).otherwise(F.lit([-math.inf, math.inf]))
    position = probability * (F.count(column) - 1)
    return F.struct(
        position.alias("position"), bounds[0].alias("low"), bounds[1].alias("high")
    )


def _interpolate_from_counts(position: str) -> Column:
    """Build an aggregate interpolating ``_value`` at ``position`` from the ``_before`` counts."""
    lower, upper = (
        f"max(IF(_before <= {func}({position}), _value, NULL))"
        for func in _ROUNDING_FUNCTIONS
    )
    return F.expr(_interpolate_sql(lower, upper, f"max({position}) % 1"))


def _interpolate_array_sql(sorted_array: str, position: str) -> str:
    """Build SQL for the value at a fractional, zero-based position in a sorted array."""
    lower, upper = (
        f"get({sorted_array}, int({func}({position})))" for func in _ROUNDING_FUNCTIONS
    )
    return _interpolate_sql(lower, upper, f"({position}) % 1")


def _interpolate_sql(lower: str, upper: str, fraction: str) -> str:
    interpolated = f"(1 - {fraction}) * {lower} + ({fraction}) * {upper}"
    return f"IF({lower} = {upper}, {lower}, {interpolated})"


def _small_group_quantiles(
    df: DataFrame, keys: Sequence[str], quantiles: Quantiles, also: Sequence[Column]
) -> DataFrame:
    aliases = {column: f"_sorted_{column}" for column, _ in quantiles.values()}
    sorted_arrays = [
        F.sort_array(F.collect_list(column)).alias(name)
        for column, name in aliases.items()
    ]
    quantile_exprs = {
        name: F.expr(
            _interpolate_array_sql(
                aliases[column], f"{probability!r}D * (size({aliases[column]}) - 1)"
            )
        )
        for name, (column, probability) in quantiles.items()
    }
    return (
        df.groupBy(*keys)
        .agg(*also, *sorted_arrays)
        .withColumns(quantile_exprs)
        .drop(*aliases.values())
    )


def column_quartiles(
    df: DataFrame, columns: Sequence[str], rows: int | None = None
) -> DataFrame:
    """Compute the exact ``q1``, ``median`` and ``q3`` of each column of a materialized DataFrame.

    ``rows`` is the row count, if known. Feature columns have many repeated values, so a large table
    is scanned only once to count each value, and the quartiles come from the cumulative counts.
    """
    long_df = unpivot_numeric(df, columns)
    if (df.count() if rows is None else rows) <= QUANTILE_BUFFER_VALUES.of(
        df.sparkSession
    ):
        quantiles = {
            name: ("value", probability) for name, probability in QUARTILES.items()
        }
        return _small_group_quantiles(long_df, ["feature"], quantiles, also=())

    value_counts = long_df.groupBy("feature", F.col("value").alias("_value"))
    value_counts = materialize(
        value_counts.agg(F.count("value").alias("rows")), "value-counts"
    )
    feature_totals = value_counts.groupBy("feature").agg(F.sum("rows").alias("total"))
    quantile_exprs = (
        _interpolate_from_counts(f"{probability!r}D * (total - 1)").alias(name)
        for name, probability in QUARTILES.items()
    )
    return (
        with_preceding_totals(
            value_counts, ["feature"], ["_value"], {"_before": F.col("rows")}
        )
        .join(F.broadcast(feature_totals), "feature")
        .groupBy("feature")
        .agg(*quantile_exprs)
    )


def approx_quantile(
    column: str, probability: float | list[float], rank_error: float
) -> Column:
    """Build an aggregate for an observed value ranked within ``rank_error`` of each probability."""
    return F.percentile_approx(column, probability, round(2 / rank_error))


def approx_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute each column's approximate quartiles and exact count, min and max in one scan."""
    estimates = approx_quantile("value", list(QUARTILES.values()), rank_error)
    by_feature = with_feature_placeholders(
        unpivot_numeric(df, columns), columns
    ).groupBy("feature")
    return by_feature.agg(
        F.count("value").alias("value_count"),
        F.min("value").alias("min_value"),
        *(estimates[index].alias(name) for index, name in enumerate(QUARTILES)),
        F.max("value").alias("max_value"),
    )
