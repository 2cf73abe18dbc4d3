"""Reshape DataFrames to long format so that one aggregation can handle any number of columns."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from secondcart.functions.numbers import finite_or_null


def small_table(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Embed a few rows, such as fitted coefficients, in the query plan as a local relation."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str], value_type: str
) -> DataFrame:
    cast_exprs = [f"CAST(`{name}` AS {value_type}) AS `{name}`" for name in columns]
    cast_df = df.selectExpr(*(f"`{name}`" for name in keep), *cast_exprs)
    return cast_df.unpivot(list(keep), None, "feature", "value")


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to ``keep``, ``feature`` and a double ``value`` (null if not finite)."""
    return _unpivot_columns(df, columns, keep, "DOUBLE").withColumn(
        "value", finite_or_null("value")
    )


def unpivot_text(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to ``keep``, ``feature`` and a string ``value``."""
    return _unpivot_columns(df, columns, keep, "STRING")


def with_feature_placeholders(long_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a null placeholder row per feature, so each has a group even if the input is empty."""
    placeholders = small_table(long_df.sparkSession, zip(columns), "feature string")
    return long_df.unionByName(placeholders, allowMissingColumns=True)
