"""Customer purchase history and the repeat-purchase label derived from it.

Customers are identified by ``customer_unique_id``; the marketplace usually issues a new
``customer_id`` for each order. One bulk buyer can account for a large share of all orders, so
to avoid skew no step shuffles all of a customer's orders into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from secondcart.features.columns import (
    LABEL,
    ORDER_ID,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
)
from secondcart.functions.dates import subtract_days, floor_days
from secondcart.operators.ranking import top_per_group, with_row_number
from secondcart.operators.salting import HotKeys
from secondcart.sources.marketplace import Marketplace
from secondcart.workspace import materialize

HORIZON_DAYS = 183

# Maximum number of a customer's earliest orders processed in one task. If all of them tie on the
# first purchase timestamp, fall back to a join to find all of that customer's first orders.
_EARLIEST_ORDERS_LIMIT = 16


def join_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner-join ``orders`` to ``customers`` on ``customer_id``, handling skewed keys."""
    hot_keys = HotKeys.of(orders, ["customer_id"], unique_column=ORDER_ID)
    return hot_keys.look_up(orders, customers, "customer_id", "inner")


def get_customer_orders(tables: Marketplace) -> DataFrame:
    """Return all orders that have a matching customer, with the customer's columns."""
    return join_customers(tables["shop_orders"], tables["shop_customers"])


def get_customers_without_orders(tables: Marketplace) -> DataFrame:
    """Return the customer rows that no order references."""
    active_customer_ids = tables["shop_orders"].select("customer_id").distinct()
    return tables["shop_customers"].join(
        active_customer_ids, "customer_id", "left_anti"
    )


def count_orders_per_customer(tables: Marketplace) -> DataFrame:
    """Compute ``order_count`` per customer. ``fact_rows`` also counts their rows with no order."""
    order_counts = tables["shop_orders"].groupBy("customer_id").count()
    return (
        tables["shop_customers"]
        .join(order_counts, "customer_id", "left")
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(
            F.sum(F.coalesce("count", F.lit(0))).alias("order_count"),
            F.sum(F.coalesce("count", F.lit(1))).alias("fact_rows"),
        )
    )


def get_first_two_purchases(purchases: DataFrame) -> DataFrame:
    """Return each customer's first two non-null purchase timestamps and the days between them.

    Simultaneous orders count separately, so the two timestamps can be equal.
    """
    timestamped = purchases.select(CUSTOMER_UNIQUE_ID, PURCHASED_AT).filter(
        F.col(PURCHASED_AT).isNotNull()
    )
    return (
        top_per_group(timestamped, [CUSTOMER_UNIQUE_ID], [PURCHASED_AT], 2, "position")
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(
            F.min(PURCHASED_AT).alias("first_purchase"),
            F.max(F.when(F.col("position") == 2, F.col(PURCHASED_AT))).alias(
                "second_purchase"
            ),
        )
        .withColumn("days_to_second", floor_days("first_purchase", "second_purchase"))
    )


def customer_history(tables: Marketplace) -> DataFrame:
    """Return the order count and first two purchases of every customer, even without orders."""
    counts = count_orders_per_customer(tables).select(CUSTOMER_UNIQUE_ID, "order_count")
    return counts.join(
        get_first_two_purchases(get_customer_orders(tables)), CUSTOMER_UNIQUE_ID, "left"
    )


def repeat_order_sequence(tables: Marketplace) -> DataFrame:
    """Number the orders of customers with multiple orders by purchase timestamp, nulls last."""
    orders = materialize(
        get_customer_orders(tables).select(ORDER_ID, CUSTOMER_UNIQUE_ID, PURCHASED_AT),
        "orders",
    )
    counts = (
        orders.groupBy(CUSTOMER_UNIQUE_ID)
        .agg(F.count("*").alias("order_count"))
        .filter("order_count > 1")
    )
    hot_keys = HotKeys.of(orders, [CUSTOMER_UNIQUE_ID], unique_column=ORDER_ID)
    repeat_orders = materialize(
        hot_keys.look_up(orders, counts, CUSTOMER_UNIQUE_ID, "inner"), "repeat-orders"
    )
    sort_keys = [F.col(PURCHASED_AT).isNull(), PURCHASED_AT, ORDER_ID]
    ranked = with_row_number(
        repeat_orders, [CUSTOMER_UNIQUE_ID], sort_keys, "order_number"
    )
    return ranked.select(*orders.columns, "order_number", "order_count")


def repeat_purchase_label(horizon_days: int | Column) -> Column:
    """Return 1 if ``days_to_second`` is below the horizon, otherwise 0 (including for null)."""
    return F.when(F.col("days_to_second") < horizon_days, 1).otherwise(0)


@dataclass(frozen=True)
class FirstOrders:
    """The orders placed at each customer's first purchase timestamp.

    ``rows`` is a materialized table of those orders, with the customer's ``first_purchase`` and
    ``days_to_second``. ``newest`` is the latest first purchase timestamp across all customers.
    """

    rows: DataFrame
    newest: Column

    @classmethod
    def of(cls, tables: Marketplace, extra_columns: Sequence[str] = ()) -> FirstOrders:
        """Find the first orders, including ``extra_columns`` from the order or customer table."""
        orders = get_customer_orders(tables).select(
            ORDER_ID, CUSTOMER_UNIQUE_ID, PURCHASED_AT, *extra_columns
        )
        candidates = materialize(_find_first_order_candidates(orders), "first-orders")
        summary = candidates.selectExpr(
            f"string(max({PURCHASED_AT}))", "any(may_have_more)"
        )
        latest_first_purchase, may_have_more_ties = summary.first()

        first_orders = candidates.filter("NOT may_have_more").drop("may_have_more")
        if may_have_more_ties:
            tied_orders = _find_tied_first_orders(
                tables, candidates.filter("may_have_more")
            )
            first_orders = first_orders.unionByName(
                materialize(tied_orders.select(first_orders.columns), "first-orders")
            )
        first_orders = first_orders.withColumn("first_purchase", F.col(PURCHASED_AT))
        return cls(first_orders, F.lit(latest_first_purchase).cast("timestamp_ntz"))

    def cutoff(self, horizon_days: int) -> Column:
        """Return the timestamp at or after which a first purchase is too recent to label."""
        return subtract_days(self.newest, F.lit(horizon_days))

    def labelled(self, horizon_days: int = HORIZON_DAYS) -> DataFrame:
        """Return first orders observed for the full horizon, with their repeat-purchase label."""
        cutoff = self.cutoff(horizon_days)
        mature_orders = self.rows.filter(F.col("first_purchase") < cutoff)
        return mature_orders.withColumns(
            {"cutoff": cutoff, LABEL: repeat_purchase_label(horizon_days)}
        )

    def recent(self, horizon_days: int = HORIZON_DAYS) -> DataFrame:
        """Return first orders that are too recent to label."""
        return self.rows.filter(F.col("first_purchase") >= self.cutoff(horizon_days))


def _find_first_order_candidates(orders: DataFrame) -> DataFrame:
    """Return a capped set of first orders per customer; ``may_have_more`` if the cap was hit."""
    timestamped = orders.filter(F.col(PURCHASED_AT).isNotNull())
    earliest = top_per_group(
        timestamped,
        [CUSTOMER_UNIQUE_ID],
        [PURCHASED_AT],
        _EARLIEST_ORDERS_LIMIT,
        "position",
    )
    unbounded_frame = Window.unboundedPreceding, Window.unboundedFollowing
    customer_window = (
        Window.partitionBy(CUSTOMER_UNIQUE_ID)
        .orderBy(PURCHASED_AT)
        .rowsBetween(*unbounded_frame)
    )
    positions = {"first": 1, "second": 2, "last": _EARLIEST_ORDERS_LIMIT}
    timestamps = {
        name: F.nth_value(PURCHASED_AT, n).over(customer_window)
        for name, n in positions.items()
    }
    return (
        earliest.withColumns(timestamps)
        .filter(F.col(PURCHASED_AT) == F.col("first"))
        .select(
            *orders.columns,
            floor_days("first", "second").alias("days_to_second"),
            F.col("first").eqNullSafe(F.col("last")).alias("may_have_more"),
        )
    )


def _find_tied_first_orders(tables: Marketplace, candidates: DataFrame) -> DataFrame:
    """Return all orders that match a row of ``candidates`` on customer and purchase timestamp."""
    first_purchases = candidates.select(
        CUSTOMER_UNIQUE_ID, F.col(PURCHASED_AT).alias("instant"), "days_to_second"
    )
    customers = tables["shop_customers"]
    hot_keys = HotKeys.of(customers, [CUSTOMER_UNIQUE_ID], unique_column="customer_id")
    matched_customers = hot_keys.look_up(
        customers, first_purchases.distinct(), CUSTOMER_UNIQUE_ID, "inner"
    )
    orders = join_customers(
        tables["shop_orders"], materialize(matched_customers, "tied-customers")
    )
    return orders.filter(F.col(PURCHASED_AT) == F.col("instant"))
