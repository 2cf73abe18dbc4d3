"""Streaming updates of customer purchase history and the monthly cohorts derived from it.

An incremental update needs only each customer's first two purchases and order count, so the stored
table is the only state. Each micro-batch is merged with the existing rows for its customers, using
the same operators as the batch job.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondcart.features.columns import ORDER_ID, CUSTOMER_UNIQUE_ID, PURCHASED_AT
from secondcart.features.history import (
    HORIZON_DAYS,
    get_first_two_purchases,
    repeat_purchase_label,
    join_customers,
)
from secondcart.filesystem import join_path
from secondcart.functions.dates import truncate_to_month
from secondcart.operators.joins import union_all
from secondcart.sources.keyed_table import KeyedTable
from secondcart.streaming.live_table import (
    LiveTable,
    cached,
    start_upsert_stream,
    build_lookup_table,
)
from secondcart.workspace import materialize

_ORDER_COLUMNS = (ORDER_ID, "customer_id", PURCHASED_AT)


class _BuyerHistoryMerger:
    """Merges micro-batches of orders into the customer history table."""

    def __init__(self, customers: DataFrame, horizon_days: int):
        self.customers = build_lookup_table(
            customers.select("customer_id", CUSTOMER_UNIQUE_ID), "customer_id"
        )
        self.horizon_days = horizon_days

    def __call__(
        self,
        history_table: KeyedTable,
        orders: DataFrame,
        version: int,
        then: Callable[[DataFrame, DataFrame], None] | None = None,
    ) -> None:
        """Merge ``orders`` and call ``then`` with the affected rows before and after the merge."""
        with cached(orders):
            customer_orders = join_customers(orders, self.customers.read(among=orders))
            purchase_rows = customer_orders.selectExpr(
                CUSTOMER_UNIQUE_ID, PURCHASED_AT, "1L AS orders"
            )
            purchases = materialize(purchase_rows, "purchases")
        if history_table.exists(before=version):
            existing = history_table.read(among=purchases, before=version)
        else:
            existing = self._history(purchases.limit(0))
        with cached(existing) as before:
            merged = self._history(purchases.unionByName(_history_to_purchases(before)))
            after = history_table.upsert(merged, version=version)
            if then is not None:
                then(before, after)

    def _history(self, purchases: DataFrame) -> DataFrame:
        counts = purchases.groupBy(CUSTOMER_UNIQUE_ID).agg(
            F.sum("orders").alias("order_count")
        )
        history = counts.join(
            get_first_two_purchases(purchases), CUSTOMER_UNIQUE_ID, "left"
        )
        return history.withColumn(
            "repeat_so_far", repeat_purchase_label(self.horizon_days)
        )


def _history_to_purchases(history: DataFrame) -> DataFrame:
    """Unpivot each customer's first two purchases, assigning the full order count to the first."""
    stack_expr = "stack(2, first_purchase, order_count, second_purchase, 0L)"
    return history.selectExpr(
        CUSTOMER_UNIQUE_ID, f"{stack_expr} AS ({PURCHASED_AT}, orders)"
    )


def track_customer_history(
    orders: DataFrame,
    customers: DataFrame,
    folder: str,
    every: str | None = None,
    horizon_days: int = HORIZON_DAYS,
) -> LiveTable:
    """Maintain each buyer's order count, first two purchases and ``repeat_so_far`` flag.

    A late-arriving order can become the first or second purchase, which may set or clear the flag.
    """
    merge_history = _BuyerHistoryMerger(customers, horizon_days)
    return start_upsert_stream(
        orders.select(*_ORDER_COLUMNS), folder, CUSTOMER_UNIQUE_ID, every, merge_history
    )


def track_monthly_cohorts(
    orders: DataFrame,
    customers: DataFrame,
    folder: str,
    every: str | None = None,
    horizon_days: int = HORIZON_DAYS,
) -> LiveTable:
    """Maintain monthly counts of new buyers and of those who repurchased within the horizon.

    Each micro-batch subtracts its customers from their previous cohorts and adds them to their
    current ones, so unaffected customers are not recounted.
    """
    history_table = KeyedTable(
        orders.sparkSession, join_path(folder, "people"), CUSTOMER_UNIQUE_ID
    )
    merge_history = _BuyerHistoryMerger(customers, horizon_days)

    def merge_batch(
        cohort_table: KeyedTable, batch_df: DataFrame, version: int
    ) -> None:
        def update_cohorts(before: DataFrame, after: DataFrame) -> None:
            partial_counts = [
                _monthly_cohort_deltas(before, -1),
                _monthly_cohort_deltas(after, 1),
            ]
            if cohort_table.exists(before=version):
                partial_counts.append(cohort_table.read(before=version))
            agg_exprs = [
                F.sum(name).alias(name) for name in ("new_buyers", "repeat_buyers")
            ]
            monthly_counts = (
                union_all(partial_counts).groupBy("month_start").agg(*agg_exprs)
            )
            cohort_table.replace(
                monthly_counts.filter(F.col("new_buyers") > 0), version
            )

        merge_history(history_table, batch_df, version, then=update_cohorts)

    order_stream = orders.select(*_ORDER_COLUMNS)
    return start_upsert_stream(
        order_stream, folder, "month_start", every, merge_batch, buckets=1
    )


def _monthly_cohort_deltas(history: DataFrame, sign: int) -> DataFrame:
    return history.filter(F.col("first_purchase").isNotNull()).select(
        truncate_to_month("first_purchase").alias("month_start"),
        F.lit(sign).alias("new_buyers"),
        (sign * F.col("repeat_so_far")).alias("repeat_buyers"),
    )
