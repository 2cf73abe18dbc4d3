"""Detect and remove rows that match on every column except the id. Comparison is null-safe."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from secondcart.operators.joins import join_group_columns
from secondcart.workspace import materialize


def _values(df: DataFrame, id_column: str) -> list[str]:
    return [column for column in df.columns if column != id_column]


def _group_duplicates(df: DataFrame, id_column: str) -> GroupedData:
    # min() on a string id uses sort-based aggregation. With a hash as the first grouping column,
    # almost every sort comparison is decided without reading the other columns.
    value_columns = _values(df, id_column)
    return df.withColumn("_hash", F.xxhash64(*value_columns)).groupBy(
        "_hash", *value_columns
    )


def deduplicate_rows(df: DataFrame, id_column: str) -> DataFrame:
    """Remove duplicates, keeping the row with the smallest id in each group."""
    return (
        _group_duplicates(df, id_column)
        .agg(F.min(id_column).alias(id_column))
        .select(*df.columns)
    )


def find_duplicate_rows(df: DataFrame, id_column: str) -> DataFrame:
    """Return every row of a materialized DataFrame that has at least one duplicate.

    Adds ``group_size``, ``kept_<id>`` (the id that :func:`deduplicate_rows` keeps) and
    ``is_surplus``, which is true for the other rows in the group.
    """
    kept_id_column = f"kept_{id_column}"
    groups = (
        _group_duplicates(df, id_column)
        .agg(F.count("*").alias("group_size"), F.min(id_column).alias(kept_id_column))
        .filter(F.col("group_size") > 1)
    )
    groups = materialize(groups, "duplicate-groups")
    return join_group_columns(df, groups, _values(df, id_column), "inner").select(
        *df.columns,
        "group_size",
        kept_id_column,
        (F.col(id_column) != F.col(kept_id_column)).alias("is_surplus"),
    )


def count_duplicates(df: DataFrame, id_column: str) -> DataFrame:
    """Return one row with counts before and after deduplication and duplicate group statistics."""
    group_sizes = df.groupBy(*_values(df, id_column)).agg(F.count("*").alias("_size"))
    size = F.col("_size")
    return group_sizes.agg(
        F.coalesce(F.sum(size), F.lit(0)).alias("rows_before"),
        F.count("*").alias("rows_after"),
        F.coalesce(F.sum(size - 1), F.lit(0)).alias("surplus_rows"),
        F.count_if(size > 1).alias("duplicate_groups"),
        F.coalesce(F.max(size), F.lit(0)).alias("largest_group"),
    )
