"""Readers and row key helpers for the corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from secondcart.filesystem import size_in_bytes
from secondcart.sources.marketplace import table_path

_MAX_DOC_ID = 2**63 - 1
_MEGABYTE = 1 << 20
_SMALL_SPLIT_BYTES = 4 * _MEGABYTE


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet corpus table: ``documents``, ``benchmark``, ``labels`` or ``pages``."""
    return spark.read.parquet(table_path(folder, name))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table, repartitioning if its files are too small to split across cores."""
    docs_df = read_table(spark, folder, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    if len(docs_df.inputFiles()) >= parallelism:
        return docs_df
    total_bytes = size_in_bytes(spark, table_path(folder, "documents"))
    return (
        docs_df.repartition(parallelism)
        if _MEGABYTE < total_bytes < parallelism * _SMALL_SPLIT_BYTES
        else docs_df
    )


def row_key() -> Column:
    """Return a non-null composite key built from ``doc_id`` and a hash of ``text``.

    Keys sort by document ID, with null IDs last.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))
    return F.struct(doc_id.alias("owner"), F.xxhash64("text").alias("version"))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate
