"""Reports comparing repeat and one-time buyers by the attributes of their first order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secondcart.features.columns import CATEGORY, LABEL
from secondcart.functions.dates import month_start
from secondcart.operators.ranking import top_per_group
from secondcart.operators.segments import (
    means_by_label,
    segment_report,
    share_of_total,
    with_popularity_rank,
)
from secondcart.workspace import materialize

_DELIVERY_FEATURES = (
    "purchase_to_est_delivery",
    "est_delivery_to_actual",
    "purchase_to_actual",
    "customer_seller_dist",
)


def _count_repeat_orders() -> Column:
    return F.count_if(F.col(LABEL) == 1).alias("repeat_orders")


def payment_report(features: DataFrame) -> DataFrame:
    """Report share and mean amount, installments and payment lines by payment type and label."""
    mean_cols = {
        "mean_value": "payment_value",
        "mean_installments": "payment_installments",
        "mean_sequential": "payment_sequential",
    }
    return segment_report(features, "payment_type", LABEL, mean_cols)


def status_report(features: DataFrame) -> DataFrame:
    """Report share, mean shipping distance and mean review score by order status and label."""
    mean_cols = {
        "mean_distance": "customer_seller_dist",
        "mean_review_score": "review_score",
    }
    return segment_report(features, "order_status", LABEL, mean_cols)


def category_report(features: DataFrame) -> DataFrame:
    """Report share and mean review score by product category and label."""
    return segment_report(
        features, CATEGORY, LABEL, {"mean_review_score": "review_score"}
    )


def quantity_report(features: DataFrame) -> DataFrame:
    """Report the share of first orders by item quantity bucket (0, 1 or more) and label."""
    quantity = F.col("item_quantity")
    bucket = (
        F.when(quantity > 1, ">1.0")
        .when(quantity == 1, "1.0")
        .when(quantity == 0, "0.0")
    )
    return segment_report(
        features.withColumn("quantity_bucket", bucket), "quantity_bucket", LABEL
    )


def category_crosstab(features: DataFrame) -> DataFrame:
    """Count first orders from one-time and repeat buyers per category, ranked by total orders."""
    counts = features.groupBy(CATEGORY).agg(
        F.count_if(F.col(LABEL) == 0).alias("one_time_orders"),
        _count_repeat_orders(),
        F.count("*").alias("total_orders"),
    )
    categorized = materialize(counts, "category-labels").filter(
        F.col(CATEGORY).isNotNull()
    )
    return with_popularity_rank(
        categorized, [], "total_orders", CATEGORY, "popularity_rank"
    )


def top_repeat_categories(features: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` categories for each label, ranked by the label's share."""
    order_by = [F.desc("percent"), CATEGORY]
    top_k = top_per_group(category_report(features), [LABEL], order_by, k, "share_rank")
    return top_k.select(
        LABEL, "share_rank", CATEGORY, "row_count", "percent", "mean_review_score"
    )


def monthly_cohorts(features: DataFrame) -> DataFrame:
    """Return the first-order count, repeat count and repeat rate for each monthly cohort."""
    return (
        features.groupBy(month_start().alias("month_start"))
        .agg(F.count("*").alias("first_orders"), _count_repeat_orders())
        .withColumn("repeat_rate", F.col("repeat_orders") / F.col("first_orders"))
    )


def delivery_means_by_label(features: DataFrame) -> DataFrame:
    """Return the mean delivery times and shipping distance of first orders by label."""
    return means_by_label(features, LABEL, _DELIVERY_FEATURES)


def geographic_distribution(features: DataFrame) -> DataFrame:
    """Count first orders by customer city and by seller city, with each city's mean coordinates."""

    def build_location(role: str) -> Column:
        fields = [
            F.col(f"{role}_{name}").alias(name)
            for name in ("state", "city", "lat", "lng")
        ]
        return F.struct(F.lit(role).alias("role"), *fields)

    roles = ("customer", "seller")
    keys = ("role", "state", "city")
    cities = (
        features.select(LABEL, F.inline(F.array(*map(build_location, roles))))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("first_orders"),
            _count_repeat_orders(),
            F.avg("lat").alias("lat"),
            F.avg("lng").alias("lng"),
        )
    )
    cities = materialize(cities, "cities")
    share = (share_of_total(cities, "first_orders") * len(roles)).alias("share")
    return cities.select(*keys, "first_orders", "repeat_orders", share, "lat", "lng")
