"""Shared inputs for the predefined queries."""

from pyspark.sql import DataFrame, SparkSession

from secondcart.features.table import FeatureSettings, FeatureSources, feature_table
from secondcart.jobs.ingestion import merge_order_exports
from secondcart.modelling.inputs import build_feature_vectors
from secondcart.modelling.scores import split_features
from secondcart.sources.marketplace import Marketplace
from secondcart.workspace import materialize, scratch_path

tables = Marketplace.from_parquet


def sources(spark: SparkSession, folder: str) -> FeatureSources:
    """Return the feature sources for both labelled and recent first orders."""
    return FeatureSources.of(tables(spark, folder))


def features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feature table as a lazy DataFrame, for queries that read it once."""
    return feature_table(tables(spark, folder))


def stored_features(
    spark: SparkSession, folder: str, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Materialize the feature table, for queries that read it multiple times."""
    return materialize(feature_table(tables(spark, folder), settings), "features")


def orders_after_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the order exports into a stored copy of the orders table and return it."""
    source_tables = tables(spark, folder)
    store_path = scratch_path(spark, "orders")
    return merge_order_exports(
        source_tables["shop_orders"], source_tables["order_csv"], store_path
    )


def tables_after_exports(spark: SparkSession, folder: str) -> Marketplace:
    """Return the source tables with the orders replaced by :func:`orders_after_exports`."""
    merged_orders = materialize(orders_after_exports(spark, folder), "merged-orders")
    return tables(spark, folder).replacing(shop_orders=merged_orders)


def features_after_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the feature table built from :func:`orders_after_exports`."""
    return materialize(feature_table(tables_after_exports(spark, folder)), "features")


def stored_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the feature table before deduplication."""
    return materialize(sources(spark, folder).labelled(), "labelled")


def split(spark: SparkSession, folder: str) -> DataFrame:
    """Return the materialized feature table with each row assigned to the train or test set."""
    return split_features(stored_features(spark, folder))


def vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feature table as a numeric matrix with no missing values."""
    return build_feature_vectors(stored_features(spark, folder))
