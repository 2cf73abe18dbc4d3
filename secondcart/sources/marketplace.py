"""Access to the source tables shared by all jobs."""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from secondcart.concurrency import map_concurrently
from secondcart.filesystem import join_path
from secondcart.sources.schemas import REQUIRED_COLUMNS, SCHEMAS, SOURCE_SCHEMAS


class SourceError(ValueError):
    """Raised when a source table is unusable. The message includes the table name."""


def table_path(folder: str, name: str) -> str:
    """Return the path of the Parquet table ``name`` in ``folder``."""
    return join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a source table from a Parquet folder using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Marketplace:
    """Source tables keyed by name, loaded lazily on first access."""

    def __init__(self, spark: SparkSession, table_loader: Callable[[str], DataFrame]):
        self.spark = spark
        self._open_table = functools.cache(table_loader)

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> Marketplace:
        """Create a marketplace from the ``<name>.parquet`` tables in ``folder``."""
        return cls(spark, functools.partial(read_table, spark, folder))

    @classmethod
    def from_frames(
        cls, spark: SparkSession, tables: Mapping[str, DataFrame]
    ) -> Marketplace:
        """Create a marketplace from existing DataFrames, such as catalog tables."""
        return cls(spark, tables.__getitem__)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def replacing(self, **overrides: DataFrame) -> Marketplace:
        """Return a copy with the named tables replaced by the given DataFrames."""
        return Marketplace(
            self.spark,
            lambda name: overrides[name] if name in overrides else self[name],
        )

    def without_keyless_rows(self) -> Marketplace:
        """Return a copy that drops rows with a null in any of their ``REQUIRED_COLUMNS``."""
        return Marketplace(
            self.spark,
            lambda name: self[name].dropna(subset=list(REQUIRED_COLUMNS[name])),
        )

    def require_rows(self) -> None:
        """Raise a :class:`SourceError` listing the empty source tables, if there are any."""
        empty_flags = map_concurrently(
            self.spark, lambda name: self[name].isEmpty(), SOURCE_SCHEMAS
        )
        if empty_tables := [
            name for name, is_empty in zip(SOURCE_SCHEMAS, empty_flags) if is_empty
        ]:
            raise SourceError(f"source table is empty: {', '.join(empty_tables)}")
