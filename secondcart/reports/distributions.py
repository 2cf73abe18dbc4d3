"""Reports on feature distributions, correlations and drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondcart.features.columns import CATEGORY, LABEL, NUMERIC_FEATURES, ORDER_ID
from secondcart.functions.dates import month_start
from secondcart.operators import correlation, distributions
from secondcart.operators.joins import union_all
from secondcart.operators.segments import top_k_rows, value_counts

_PAYMENT_FEATURES = ("payment_sequential", "payment_installments", "payment_value")
_ORDER_SUMMARY_COLUMNS = (
    ORDER_ID,
    CATEGORY,
    "item_quantity",
    "payment_value",
    "total_price",
    "total_freight_value",
)


def box_stats(features: DataFrame) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for each numeric feature."""
    return distributions.box_stats(features, NUMERIC_FEATURES)


def extreme_orders(features: DataFrame) -> DataFrame:
    """Return the top first order by payment value and the top one by freight value."""
    return union_all(
        top_k_rows(features, measure, 1, ORDER_ID).select(
            F.lit(measure).alias("measure"), *_ORDER_SUMMARY_COLUMNS
        )
        for measure in ("payment_value", "total_freight_value")
    )


def payment_histograms(features: DataFrame, bins: int = 50) -> DataFrame:
    """Compute histograms of payment sequence number, instalments and value."""
    return distributions.histograms(features, _PAYMENT_FEATURES, bins)


def feature_value_counts(features: DataFrame) -> DataFrame:
    """Count first orders by each of label, payment type, order status and weekday."""
    return value_counts(
        features, [LABEL, "payment_type", "order_status", "day_of_week"]
    )


def correlation_matrix(features: DataFrame) -> DataFrame:
    """Compute pairwise correlations of the numeric features and the label."""
    return correlation.correlation_matrix(features, [*NUMERIC_FEATURES, LABEL])


def monthly_feature_drift(features: DataFrame) -> DataFrame:
    """Compare each numeric feature's monthly mean and null rate with its overall values."""
    features_with_month = features.withColumn("month_start", month_start())
    return distributions.compute_drift(
        features_with_month, "month_start", NUMERIC_FEATURES
    )
