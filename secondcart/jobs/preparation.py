"""Ingest the nine CSV sources into typed tables and build the feature table."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secondcart.concurrency import map_concurrently
from secondcart.features.table import FeatureSettings, feature_table
from secondcart.operators.joins import union_all
from secondcart.operators.profile import content_profile, table_summary
from secondcart.sources.csv_files import csv_marketplace
from secondcart.sources.marketplace import Marketplace, table_path
from secondcart.sources.outputs import load_csv, save_csv
from secondcart.sources.schemas import SOURCE_SCHEMAS
from secondcart.sources.versions import VersionedFolder
from secondcart.workspace import materialize, scratch_path


def load_sources(
    spark: SparkSession,
    paths: Mapping[str, str],
    folder: str,
    single_line_tables: Collection[str] = (),
) -> Marketplace:
    """Parse and validate the nine CSV sources and save them to ``folder`` as Parquet tables.

    The previous load is replaced atomically, and only if all nine are well-formed and non-empty.
    """
    sources = csv_marketplace(spark, paths, single_line_tables)

    def write_tables(path: str) -> None:
        def write_table(name: str) -> None:
            sources[name].write.parquet(table_path(path, name))

        map_concurrently(spark, write_table, SOURCE_SCHEMAS)
        Marketplace.from_parquet(spark, path).require_rows()

    return Marketplace.from_parquet(
        spark, VersionedFolder(spark, folder).publish(write_tables).path
    )


def profile_sources(tables: Marketplace) -> DataFrame:
    """Return per-column counts for the nine tables, for reconciling a load against its source."""

    def profile_table(name: str) -> DataFrame:
        return content_profile(tables[name]).select(
            F.lit(name).alias("table_name"), "*"
        )

    return union_all(map_concurrently(tables.spark, profile_table, SOURCE_SCHEMAS))


@dataclass(frozen=True)
class PreparedFeatures:
    """The feature table and a summary of each column's type and non-null count."""

    features: DataFrame
    summary: DataFrame


def prepare_features(
    spark: SparkSession,
    paths: Mapping[str, str],
    folder: str,
    settings: FeatureSettings = FeatureSettings(),
    save: bool = True,
    single_line_tables: Collection[str] = (),
) -> PreparedFeatures:
    """Build the feature table from the nine CSV sources, dropping rows with missing keys.

    If ``save`` is true, publish it as the current CSV output in ``folder`` and return the data read
    back from that output.
    """
    tables = load_sources(
        spark, paths, scratch_path(spark, "sources"), single_line_tables
    )
    features_df = materialize(
        feature_table(tables.without_keyless_rows(), settings), "features"
    )
    summary_df = table_summary(features_df)
    if save:
        save_csv(features_df, folder)
        features_df = load_csv(spark, folder, features_df.schema)
    return PreparedFeatures(features_df, summary_df)
