"""Repeat purchase frequency and timing reports, used to choose the label horizon."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from secondcart.features.columns import CUSTOMER_UNIQUE_ID, PURCHASED_AT
from secondcart.functions.dates import subtract_days, truncate_to_month
from secondcart.functions.numbers import percent
from secondcart.operators.distributions import histograms
from secondcart.operators.joins import union_all
from secondcart.operators.segments import share_of_total
from secondcart.workspace import materialize

# Three, six and twelve months.
CANDIDATE_HORIZONS = (90, 183, 365)


def order_count_distribution(order_counts: DataFrame) -> DataFrame:
    """Return the number and share of customers and customer-order rows for each order count."""
    counts = order_counts.groupBy("order_count").agg(
        F.count("*").alias("people"), F.sum("fact_rows").alias("fact_rows")
    )
    counts = materialize(counts, "order-counts")
    return counts.withColumns(
        {
            "people_share": share_of_total(counts, "people"),
            "row_share": share_of_total(counts, "fact_rows"),
        }
    )


def returning_share(order_counts: DataFrame) -> DataFrame:
    """Return the percentage of customers, and of customer-order rows, with more than one order."""

    def aggregate_grain(name: str, weight: Column) -> Column:
        total = F.coalesce(F.sum(weight), F.lit(0))
        returning = F.coalesce(
            F.sum(F.when(F.col("order_count") > 1, weight)), F.lit(0)
        )
        return F.struct(
            F.lit(name).alias("grain"),
            total.alias("total_count"),
            returning.alias("returning_count"),
        )

    grains = F.array(
        aggregate_grain("customer", F.lit(1)),
        aggregate_grain("order", F.col("fact_rows")),
    )
    return (
        order_counts.agg(grains.alias("grains"))
        .select(F.inline("grains"))
        .withColumn(
            "returning_percent", percent(F.col("returning_count"), F.col("total_count"))
        )
    )


def repurchase_gap_distribution(history: DataFrame, bins: int = 365) -> DataFrame:
    """Return an equal-width histogram of days to second order, with customer and order shares."""
    gaps = (
        history.filter(F.col("days_to_second").isNotNull())
        .groupBy("days_to_second")
        .agg(F.count("*").alias("people"), F.sum("order_count").alias("order_rows"))
    )
    binned = histograms(
        materialize(gaps, "gaps"),
        ["days_to_second"],
        bins,
        weights=["people", "order_rows"],
    )
    window = Window.partitionBy("feature")

    def cumulative_share(count_col: str) -> Column:
        return F.sum(count_col).over(window.orderBy("bin")) / F.sum(count_col).over(
            window
        )

    return binned.select(
        "bin",
        F.col("lower_edge").alias("lower_days"),
        F.col("upper_edge").alias("upper_days"),
        "people",
        "order_rows",
        (F.col("order_rows") / F.sum("order_rows").over(window)).alias("order_share"),
        cumulative_share("order_rows").alias("cumulative_order_share"),
        cumulative_share("people").alias("cumulative_people_share"),
    )


def horizon_comparison(
    buyers: DataFrame, horizons: Sequence[int] = CANDIDATE_HORIZONS
) -> DataFrame:
    """Return the second orders captured, mature cohort size and repeat rate for each horizon."""
    gap_days = F.col("days_to_second")
    max_first_purchase = F.col("newest")

    def aggregate_horizon(days: int) -> Column:
        cutoff = subtract_days(max_first_purchase, F.lit(days))
        is_mature = F.col("first_purchase") < cutoff
        return F.struct(
            F.lit(days).alias("horizon_days"),
            F.count(gap_days).alias("second_buyers"),
            F.count_if(gap_days < days).alias("captured_buyers"),
            F.max(cutoff).alias("cutoff"),
            F.count_if(is_mature).alias("mature_people"),
            F.count_if(is_mature & (gap_days < days)).alias("repeat_people"),
        )

    return (
        buyers.withColumn("newest", buyers.agg(F.max("first_purchase")).scalar())
        .agg(F.array(*map(aggregate_horizon, horizons)).alias("horizons"))
        .select(F.inline("horizons"))
        .select(
            "horizon_days",
            "second_buyers",
            "captured_buyers",
            F.try_divide("captured_buyers", "second_buyers").alias("captured_share"),
            "cutoff",
            "mature_people",
            "repeat_people",
            F.try_divide("repeat_people", "mature_people").alias("repeat_rate"),
        )
    )


def estimated_distinct_buyers(orders: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Count orders and approximate distinct buyers by state and month, by state, and overall.

    One HyperLogLog sketch is built per state and month, then merged for the coarser levels, so
    only sketches are shuffled. With ``lg_config_k=14`` the standard error is 0.8%.
    """
    sketches = (
        orders.filter(F.col(PURCHASED_AT).isNotNull())
        .groupBy("customer_state", truncate_to_month(PURCHASED_AT).alias("month_start"))
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg(CUSTOMER_UNIQUE_ID, lg_config_k).alias("people"),
        )
    )
    grouping_sets = {
        "state_month": ["customer_state", "month_start"],
        "state": ["customer_state"],
        "total": [],
    }
    agg_exprs = [
        F.coalesce(F.sum("orders"), F.lit(0)).alias("order_count"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("people")), F.lit(0)).alias(
            "buyers"
        ),
    ]
    return union_all(
        sketches.groupBy(*keys).agg(*agg_exprs).select(F.lit(level).alias("level"), "*")
        for level, keys in grouping_sets.items()
    )
