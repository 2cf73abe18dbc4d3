"""Joins that tolerate skewed keys."""

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_group_columns(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join the per-group columns in ``groups`` to ``df`` using null-safe equality on ``keys``.

    Spark broadcasts ``groups`` if it is small enough. Otherwise adaptive query execution splits
    skewed partitions, but only when both sides of the join come directly from a shuffle. A plain
    join to an aggregate on the same key does not qualify, as it reuses the aggregate's
    partitioning. Null-safe equality partitions differently, so this join always qualifies.
    """
    aliases = {key: f"_group_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(groups.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def look_up(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join a unique-key lookup table like :func:`join_group_columns`, but never match null keys."""
    return join_group_columns(df, lookup_df.filter(F.col(key).isNotNull()), [key], how)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def key_coverage(
    keys_by_table: Mapping[str, DataFrame], relationships: Sequence[tuple[str, str]]
) -> DataFrame:
    """Count source rows with a null, matched or unmatched key for each table relationship.

    ``keys_by_table`` holds each table's key column. All results come from one count per key and
    table, so no join is needed and duplicate keys cause no fan-out.
    """
    table_ids = {table: table_id for table_id, table in enumerate(keys_by_table)}
    tagged_keys = union_all(
        df.toDF("key").withColumn("source", F.lit(table_ids[table]))
        for table, df in keys_by_table.items()
    )
    key_counts = tagged_keys.groupBy("key").agg(
        *(
            F.expr(f"count_if(source = {table_id}) AS rows_{table_id}")
            for table_id in table_ids.values()
        )
    )

    def build_coverage_sql(source: str, target: str) -> str:
        def build_count_sql(condition: str) -> str:
            return f"coalesce(sum(IF({condition}, rows_{table_ids[source]}, 0)), 0)"

        matched = f"key IS NOT NULL AND rows_{table_ids[target]} > 0"
        unmatched = f"key IS NOT NULL AND rows_{table_ids[target]} = 0"
        return f"""struct(
            {source!r} AS from_table,
            {target!r} AS to_table,
            {build_count_sql("true")} AS row_count,
            {build_count_sql("key IS NULL")} AS null_key_rows,
            {build_count_sql(matched)} AS matched_rows,
            {build_count_sql(unmatched)} AS unmatched_rows,
            count_if({unmatched} AND rows_{table_ids[source]} > 0) AS unmatched_keys)"""

    coverage_structs = ", ".join(
        build_coverage_sql(*relationship) for relationship in relationships
    )
    return key_counts.selectExpr(f"array({coverage_structs}) AS links").select(
        F.inline("links")
    )
