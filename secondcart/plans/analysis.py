"""Queries for retention, data quality, distributions and buyer segments."""

from pyspark.sql import DataFrame, SparkSession

from secondcart.features import history
from secondcart.features.columns import NUMERIC_FEATURES, ORDER_ID
from secondcart.features.snapshot import FeatureSnapshot
from secondcart.jobs.exploration import EXPLORATION_SETTINGS, explore, generate_findings
from secondcart.operators import duplicates
from secondcart.operators.profile import table_summary
from secondcart.operators.quantiles import approx_quartiles
from secondcart.plans import inputs
from secondcart.reports import distributions, quality, retention, segments
from secondcart.workspace import scratch_path


def exploration_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all exploratory analysis reports and return the summary metrics."""
    return explore(inputs.tables(spark, folder), scratch_path(spark, "reports"))


def findings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Generate all reports, category findings and feature importances from a feature snapshot."""
    tables = inputs.tables(spark, folder)
    snapshot_path = scratch_path(spark, "snapshot")
    FeatureSnapshot.build(
        tables, snapshot_path, EXPLORATION_SETTINGS, with_recent=False
    )
    return generate_findings(
        FeatureSnapshot.load(spark, snapshot_path), scratch_path(spark, "reports")
    )


def order_count_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers and order rows by number of orders per customer."""
    return retention.order_count_distribution(
        history.count_orders_per_customer(inputs.tables(spark, folder))
    )


def returning_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage of customers with multiple orders and their share of order rows."""
    return retention.returning_share(
        history.count_orders_per_customer(inputs.tables(spark, folder))
    )


def repurchase_gap_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distribution and cumulative share of days from first to second order."""
    customer_history = history.customer_history(inputs.tables(spark, folder))
    return retention.repurchase_gap_distribution(customer_history)


def horizon_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare repurchase coverage and eligible cohorts for 90, 183 and 365-day label horizons."""
    orders = history.get_customer_orders(inputs.tables(spark, folder))
    return retention.horizon_comparison(history.get_first_two_purchases(orders))


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct buyer counts per state and month, per state, and overall."""
    return retention.estimated_distinct_buyers(
        history.get_customer_orders(inputs.tables(spark, folder))
    )


def join_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the unmatched source rows in each join."""
    return quality.join_coverage(inputs.tables(spark, folder))


def feature_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position, data type and null counts of each feature table column."""
    return table_summary(inputs.features(spark, folder))


def missing_by_column(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feature's training role, null count and null percentage."""
    return quality.missing_by_column(inputs.features(spark, folder))


def missing_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Count first orders for each combination of null features."""
    return quality.missing_patterns(inputs.features(spark, folder))


def incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return first orders that need imputation, with the names of their null features."""
    return quality.incomplete_rows(inputs.features(spark, folder))


def duplicate_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return suspected duplicate first orders, flagging those dropped from the feature table."""
    return quality.duplicate_feature_rows(inputs.stored_labelled(spark, folder))


def duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count labelled first orders before and after deduplication."""
    return duplicates.count_duplicates(
        inputs.sources(spark, folder).labelled(), ORDER_ID
    )


def costliest_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten dropped duplicates with the highest payment values."""
    return quality.costliest_duplicates(inputs.stored_labelled(spark, folder))


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for each numeric feature."""
    return distributions.box_stats(inputs.stored_features(spark, folder))


def approx_feature_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each numeric feature's quartiles in a single pass, within 0.1% rank error."""
    return approx_quartiles(inputs.features(spark, folder), NUMERIC_FEATURES)


def extreme_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first orders with the highest payment value and the highest freight value."""
    return distributions.extreme_orders(inputs.stored_features(spark, folder))


def payment_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 50-bin histograms of payment sequence number, instalments and value."""
    return distributions.payment_histograms(inputs.stored_features(spark, folder))


def feature_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count first orders by each of label, payment type, order status and weekday."""
    return distributions.feature_value_counts(inputs.features(spark, folder))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations of the numeric features and label, classified by strength."""
    return distributions.correlation_matrix(inputs.features(spark, folder))


def monthly_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly drift in each numeric feature's mean and null rate."""
    return distributions.monthly_feature_drift(inputs.features(spark, folder))


def payment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare repeat and one-time buyers by payment type."""
    return segments.payment_report(inputs.features(spark, folder))


def status_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare repeat and one-time buyers by first-order status."""
    return segments.status_report(inputs.features(spark, folder))


def category_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare repeat and one-time buyers by product category."""
    return segments.category_report(inputs.features(spark, folder))


def quantity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare repeat and one-time buyers by single-item versus multi-item first order."""
    return segments.quantity_report(inputs.features(spark, folder))


def category_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate first orders by category and label, ranked by popularity."""
    return segments.category_crosstab(inputs.features(spark, folder))


def top_repeat_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five and bottom five categories by repeat purchase rate."""
    return segments.top_repeat_categories(inputs.features(spark, folder))


def monthly_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Count first orders and repeat buyers per monthly cohort."""
    return segments.monthly_cohorts(inputs.features(spark, folder))


def delivery_means_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean delivery times and distances for repeat and one-time buyers."""
    return segments.delivery_means_by_label(inputs.features(spark, folder))


def geographic_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer and seller locations of first orders, for plotting on a map."""
    return segments.geographic_distribution(inputs.features(spark, folder))
