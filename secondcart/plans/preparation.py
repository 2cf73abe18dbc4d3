"""Queries for the feature table and its intermediate tables."""

from pyspark.sql import DataFrame, SparkSession

from secondcart.features import categories, history, locations, orders, rollups, table
from secondcart.features.columns import LABEL, ORDER_ID, CUSTOMER_UNIQUE_ID
from secondcart.plans import inputs
from secondcart.sources.marketplace import read_table
from secondcart.sources.outputs import save_table
from secondcart.workspace import scratch_path


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build and save the first-order table with 27 features and a 183-day repurchase label."""
    return save_table(
        inputs.features(spark, folder), scratch_path(spark, "feature-table")
    )


def recent_buyer_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the :func:`feature_table` features for first orders too recent to label."""
    return table.recent_buyer_features(inputs.tables(spark, folder))


def translated_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return products with English category names where a translation exists."""
    return categories.translate_product_categories(inputs.tables(spark, folder))


def category_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank categories by units sold and identify the top 20, which keep their names."""
    return categories.rank_categories(inputs.tables(spark, folder))


def enriched_items(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich order items with category, seller address, order size and a highest-price flag."""
    return rollups.enriched_items(inputs.tables(spark, folder))


def order_item_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate items per order into totals and a representative product and seller."""
    return rollups.aggregate_items(inputs.tables(spark, folder))


def payment_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate payments per order: total, max sequence number, max instalments and first type."""
    return rollups.aggregate_payments(read_table(spark, folder, "order_payments")).drop(
        "line_count"
    )


def review_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate reviews per order: first review ID, mean score and concatenated messages."""
    return rollups.aggregate_reviews(read_table(spark, folder, "order_reviews"))


def order_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each order's calendar features and estimated, overdue and actual delivery days."""
    time_features = [
        expr.alias(name) for name, expr in orders.build_time_features().items()
    ]
    return read_table(spark, folder, "shop_orders").select(ORDER_ID, *time_features)


def order_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Join customers, orders and order-level aggregates into a wide fact table."""
    return orders.build_order_facts(inputs.tables(spark, folder))


def order_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distance from each order's primary seller to its customer."""
    return orders.order_distances(inputs.tables(spark, folder))


def zip_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact median coordinates per zip prefix."""
    return locations.zip_centroids(read_table(spark, folder, "geolocation"))


def zip_centroids_in_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute median coordinates per zip prefix from points in the country's latitude range."""
    return locations.compute_bounded_zip_centroids(
        read_table(spark, folder, "geolocation")
    )


def approx_zip_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median coordinates per zip prefix, within 1% rank error."""
    return locations.compute_approx_zip_centroids(
        read_table(spark, folder, "geolocation")
    )


def geocoded_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Geocode customers with the median coordinates of their zip prefix."""
    customers = read_table(spark, folder, "shop_customers")
    return locations.with_coordinates(
        customers, zip_centroids(spark, folder), "customer"
    )


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's order count, first two purchases and the days between them."""
    return history.customer_history(inputs.tables(spark, folder))


def repeat_order_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders of customers with multiple orders, numbered by purchase time."""
    return history.repeat_order_sequence(inputs.tables(spark, folder))


def labelled_first_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Label first orders that have a full observation window by repurchase within 183 days."""
    first_orders = history.FirstOrders.of(inputs.tables(spark, folder)).labelled()
    return first_orders.select(
        ORDER_ID,
        CUSTOMER_UNIQUE_ID,
        "first_purchase",
        "days_to_second",
        "cutoff",
        LABEL,
    )
