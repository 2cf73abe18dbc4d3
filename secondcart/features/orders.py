"""Order-level features: dates, review, payment and item aggregates, and shipping distance."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from secondcart.concurrency import run_concurrently
from secondcart.features import history, locations, rollups
from secondcart.features.categories import TOP_CATEGORY_COUNT
from secondcart.features.columns import CATEGORY, ORDER_ID, PURCHASED_AT
from secondcart.functions.dates import extract_date_parts, floor_days
from secondcart.sources.marketplace import Marketplace
from secondcart.workspace import materialize

_ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"
_DELIVERED_AT = "order_delivered_customer_date"

# Order columns that are feature inputs and can change after the purchase.
ORDER_STATE_COLUMNS = ("order_status", _DELIVERED_AT, _ESTIMATED_DELIVERY_AT)

_NON_FEATURE_COLUMNS = ("product_id", "seller_id", "highest_price", "line_count")

_ORDER_FACT_COLUMNS = (
    ORDER_ID,
    "order_status",
    PURCHASED_AT,
    _DELIVERED_AT,
    _ESTIMATED_DELIVERY_AT,
    "review_score",
    "payment_sequential",
    "payment_installments",
    "payment_value",
    "payment_type",
    "product_id",
    CATEGORY,
    "seller_id",
    *rollups.SELLER_ADDRESS_COLUMNS,
    "item_quantity",
    "total_price",
    "total_freight_value",
)


@dataclass(frozen=True)
class OrderAggregates:
    """Review, payment and item aggregates, each with one row per order."""

    parts: tuple[DataFrame, ...]

    @classmethod
    def of(
        cls, tables: Marketplace, top_n_categories: int = TOP_CATEGORY_COUNT
    ) -> OrderAggregates:
        """Build the aggregates for all orders in ``tables``."""
        reviews = rollups.aggregate_review_scores(tables["order_reviews"])
        payments = rollups.aggregate_payments(tables["order_payments"])
        return cls(
            (reviews, payments, rollups.aggregate_items(tables, top_n_categories))
        )

    def added_to(self, orders: DataFrame) -> DataFrame:
        """Left-join the aggregates to ``orders``, leaving nulls where an order has no match.

        The aggregates are already partitioned by order, so the joins shuffle ``orders`` only once.
        """
        for aggregate in self.parts:
            orders = orders.join(aggregate.hint("merge"), ORDER_ID, "left")
        return orders

    def stored_with(self, orders: DataFrame) -> DataFrame:
        """Materialize :meth:`added_to`, dropping the aggregate columns that no feature uses."""
        return materialize(
            self.added_to(orders).drop(*_NON_FEATURE_COLUMNS), "order-contents"
        )


def build_time_features() -> dict[str, Column]:
    """Return purchase date parts, and estimated lead time, delay and actual lead time in days."""
    return {
        **extract_date_parts(PURCHASED_AT),
        "purchase_to_est_delivery": floor_days(PURCHASED_AT, _ESTIMATED_DELIVERY_AT),
        "est_delivery_to_actual": floor_days(_ESTIMATED_DELIVERY_AT, _DELIVERED_AT),
        "purchase_to_actual": floor_days(PURCHASED_AT, _DELIVERED_AT),
    }


def build_order_facts(
    tables: Marketplace, top_n_categories: int = TOP_CATEGORY_COUNT
) -> DataFrame:
    """Build one denormalized row per order of a known customer and per customer without orders.

    Customers without orders are unioned in last to keep their null order ids out of the joins.
    """
    aggregates, orders = run_concurrently(
        tables.spark,
        lambda: OrderAggregates.of(tables, top_n_categories),
        lambda: history.get_customer_orders(tables),
    )
    facts = aggregates.added_to(orders).select(
        *tables["shop_customers"].columns, *_ORDER_FACT_COLUMNS
    )
    return facts.unionByName(
        history.get_customers_without_orders(tables), allowMissingColumns=True
    )


def order_distances(tables: Marketplace) -> DataFrame:
    """Return customer and main seller coordinates and distance per order of a known customer."""
    orders, items, centroids = run_concurrently(
        tables.spark,
        lambda: history.get_customer_orders(tables),
        lambda: rollups.join_item_lookups(tables, seller_id=tables["sellers"]),
        lambda: materialize(
            locations.zip_centroids(tables["geolocation"]), "centroids"
        ),
    )
    seller_zips = items.groupBy(ORDER_ID).agg(
        rollups.from_dearest_item("seller_zip_code_prefix")
    )
    geocoded = locations.with_customer_seller_distance(
        orders.join(seller_zips, ORDER_ID, "left"), centroids
    )
    return geocoded.select(ORDER_ID, *locations.COORDINATES, "customer_seller_dist")
