"""Persisted feature snapshots, so downstream jobs do not need to read the source tables."""

from __future__ import annotations

import dataclasses
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from secondcart.concurrency import run_concurrently
from secondcart.features import history
from secondcart.features.columns import ORDER_ID, CUSTOMER_UNIQUE_ID
from secondcart.features.table import FeatureSettings, FeatureSources
from secondcart.filesystem import join_path, read_text, write_text
from secondcart.operators.duplicates import deduplicate_rows
from secondcart.sources.marketplace import Marketplace
from secondcart.sources.versions import VersionedFolder
from secondcart.workspace import scratch_scope

_SETTINGS_FILE = "settings.json"


@dataclass(frozen=True)
class FeatureSnapshot:
    """A complete feature build that atomically replaces the previous version."""

    spark: SparkSession
    path: str

    @classmethod
    def build(
        cls,
        tables: Marketplace,
        folder: str,
        settings: FeatureSettings = FeatureSettings(),
        with_recent: bool = True,
    ) -> FeatureSnapshot:
        """Build a snapshot and publish it to ``folder``. Only scoring needs ``with_recent``."""
        spark = tables.spark

        def write_orders(path: str) -> None:
            sources = FeatureSources.of(tables, settings)
            sources.labelled().write.parquet(join_path(path, "labelled"))
            deduplicated_df = deduplicate_rows(cls(spark, path).labelled, ORDER_ID)
            deduplicated_df.write.parquet(join_path(path, "features"))
            if with_recent:
                sources.recent().write.parquet(join_path(path, "recent"))

        def write_customers(path: str) -> None:
            purchases_df = history.get_first_two_purchases(
                history.get_customer_orders(tables)
            )
            customers_df = history.count_orders_per_customer(tables).join(
                purchases_df, CUSTOMER_UNIQUE_ID, "left"
            )
            customers_df.write.parquet(join_path(path, "people"))

        def write_snapshot(path: str) -> None:
            with scratch_scope(spark):
                run_concurrently(
                    spark, lambda: write_orders(path), lambda: write_customers(path)
                )
            write_text(
                spark,
                join_path(path, _SETTINGS_FILE),
                json.dumps(dataclasses.asdict(settings)),
            )

        return cls(spark, VersionedFolder(spark, folder).publish(write_snapshot).path)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeatureSnapshot:
        """Load the latest snapshot in ``folder``."""
        return cls(spark, VersionedFolder(spark, folder).latest().path)

    @property
    def settings(self) -> FeatureSettings:
        """The settings used to build this snapshot."""
        config = json.loads(read_text(self.spark, join_path(self.path, _SETTINGS_FILE)))
        latitudes = config.pop("latitudes")
        return FeatureSettings(**config, latitudes=latitudes and tuple(latitudes))

    @property
    def features(self) -> DataFrame:
        """The deduplicated feature table."""
        return self._table("features")

    @property
    def labelled(self) -> DataFrame:
        """The feature table before deduplication."""
        return self._table("labelled")

    @property
    def recent(self) -> DataFrame:
        """The features of first orders that are too recent to label."""
        return self._table("recent")

    @property
    def people(self) -> DataFrame:
        """Order counts and the first two purchases for each customer."""
        return self._table("people")

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(join_path(self.path, name))
