"""Streaming updates of each order's latest state, payments and reviews.

These jobs use Spark's built-in streaming aggregations, which partially aggregate before the
shuffle, keep one small state store entry per order, and emit only the orders a micro-batch updated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondcart.features.columns import ORDER_ID, PURCHASED_AT
from secondcart.features.rollups import aggregate_payments
from secondcart.filesystem import join_path
from secondcart.operators.joins import union_all
from secondcart.sources import exports
from secondcart.streaming.live_table import LiveTable, start_upsert_stream, start_query


def track_order_exports(
    raw_exports: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Maintain each order's latest exported state. Malformed records go to ``quarantine``."""
    parsed = exports.parse_records(raw_exports, "shop_orders")
    quarantine_writer = exports.rejected(parsed).writeStream.format("parquet")
    quarantine_query = start_query(
        quarantine_writer.option("path", join_path(folder, "quarantine")),
        join_path(folder, "quarantine_checkpoint"),
        every,
    )
    orders = start_upsert_stream(
        exports.latest_orders(exports.accepted(parsed)), folder, ORDER_ID, every
    )
    return LiveTable(orders.table, (*orders.queries, quarantine_query))


def track_payments(
    payments: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Maintain payment aggregates per order. A late-arriving row can become the first payment."""
    return start_upsert_stream(aggregate_payments(payments), folder, ORDER_ID, every)


def track_order_reviews(
    orders: DataFrame, reviews: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Maintain each order's review count and mean score, even if reviews arrive before the order.

    The streams are unioned and aggregated instead of joined, so the state holds one entry per order
    rather than every review. A row is emitted only once the order record has arrived.
    """
    events = union_all(
        [
            orders.select(
                ORDER_ID, F.struct("order_status", PURCHASED_AT).alias("placed")
            ),
            reviews.select(ORDER_ID, "review_score"),
        ]
    )
    per_order = events.groupBy(ORDER_ID).agg(
        F.max("placed").alias("order"),
        F.count_if(F.col("placed").isNull()).alias("review_count"),
        F.avg("review_score").alias("review_score"),
    )
    received_orders = per_order.filter(F.col("order").isNotNull())
    return start_upsert_stream(
        received_orders.select(ORDER_ID, "order.*", "review_count", "review_score"),
        folder,
        ORDER_ID,
        every,
    )
