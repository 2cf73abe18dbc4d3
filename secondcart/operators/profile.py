"""Column profiling: data types, null counts and distinct values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType, StringType

from secondcart.operators.reshape import unpivot_text, with_feature_placeholders


def split_columns_by_type(df: DataFrame) -> tuple[list[str], list[str]]:
    """Return the numeric and non-numeric column names, in schema order."""
    numeric = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return numeric, [name for name in df.columns if name not in numeric]


def null_column_names(columns: Sequence[str]) -> Column:
    """Return the comma-separated names of the ``columns`` that are null in each row."""
    name_exprs = ", ".join(f"IF(`{name}` IS NULL, {name!r}, NULL)" for name in columns)
    return F.expr(f"concat_ws(',', {name_exprs})")


def null_count(columns: Sequence[str]) -> Column:
    """Count the nulls across ``columns`` in each row."""
    return F.expr(" + ".join(f"int(`{name}` IS NULL)" for name in columns))


def table_summary(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and null counts, using a single aggregation."""
    summary_structs = ", ".join(
        f"""struct(
            {position} AS position,
            {name!r} AS column_name,
            {data_type!r} AS data_type,
            count(`{name}`) AS non_null_count,
            count(*) - count(`{name}`) AS null_count)"""
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    return df.selectExpr(f"array({summary_structs}) AS columns").select(
        F.inline("columns")
    )


def content_profile(df: DataFrame) -> DataFrame:
    """Return each column's row, non-null and distinct counts, and its total string length."""

    def get_columns_of_type(data_type: type) -> list[str]:
        return [
            field.name for field in df.schema if isinstance(field.dataType, data_type)
        ]

    # Values are compared as strings, so normalize -0.0 to 0.0 to avoid counting them separately.
    normalized = df.withColumns(
        {name: F.col(name) + 0.0 for name in get_columns_of_type(DoubleType)}
    )
    value_counts = (
        unpivot_text(normalized, df.columns).groupBy("feature", "value").count()
    )

    def sum_or_zero(expr: Column) -> Column:
        return F.coalesce(F.sum(expr), F.lit(0))

    row_count = F.col("count")
    is_string = F.col("feature").isin(get_columns_of_type(StringType))
    return (
        with_feature_placeholders(value_counts, df.columns)
        .groupBy("feature")
        .agg(
            sum_or_zero(row_count).alias("row_count"),
            sum_or_zero(F.when(F.col("value").isNotNull(), row_count)).alias(
                "non_null_count"
            ),
            F.count("value").alias("distinct_count"),
            F.when(is_string, sum_or_zero(row_count * F.length("value"))).alias(
                "text_length"
            ),
        )
        .withColumnRenamed("feature", "column_name")
    )
