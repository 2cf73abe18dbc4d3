"""Queries over the daily exports."""

from pyspark.sql import DataFrame, SparkSession

from secondcart.concurrency import run_concurrently
from secondcart.features.table import find_first_orders
from secondcart.jobs.ingestion import ingest_records, refresh_features
from secondcart.plans import inputs
from secondcart.reports import quality
from secondcart.sources.marketplace import read_table
from secondcart.sources.schemas import EXPORTED_TABLES
from secondcart.workspace import scratch_path


def _load_parsed_export(spark: SparkSession, folder: str, export: str) -> DataFrame:
    raw_df = read_table(spark, folder, export)
    parsed_df = ingest_records(
        raw_df, EXPORTED_TABLES[export], scratch_path(spark, export)
    )
    return parsed_df.drop("export_date", "raw_text")


def parse_order_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw order records into typed rows, with a reason for each rejected record."""
    return _load_parsed_export(spark, folder, "order_csv")


def parse_review_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw review records into typed rows, with a reason for each rejected record."""
    return _load_parsed_export(spark, folder, "review_csv")


def export_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rejected records in each daily export by reason."""
    return quality.export_rejections(inputs.tables(spark, folder))


def upsert_order_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the order exports into the stored orders table and return the result."""
    return inputs.orders_after_exports(spark, folder)


def refresh_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a stored feature table from the order exports and return the row-level changes."""
    store_path = scratch_path(spark, "feature-store")
    sources, updated_first_orders = run_concurrently(
        spark,
        lambda: inputs.sources(spark, folder),
        lambda: find_first_orders(inputs.tables_after_exports(spark, folder)),
    )
    previous, current = sources.table_versions(updated_first_orders)
    refresh_features(previous, store_path)
    return refresh_features(current, store_path)
