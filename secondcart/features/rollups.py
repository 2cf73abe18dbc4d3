"""Aggregate items, payments and reviews to one row per order.

"First" values are selected with aggregates rather than window functions. This allows map-side
partial aggregation, so one very large order costs no more than many small ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secondcart.features.categories import TOP_CATEGORY_COUNT, get_product_categories
from secondcart.features.columns import CATEGORY, ORDER_ID
from secondcart.functions.numbers import finite_or_null, sum_money
from secondcart.operators.salting import HotKeys
from secondcart.sources.marketplace import Marketplace

SELLER_ADDRESS_COLUMNS = ("seller_zip_code_prefix", "seller_city", "seller_state")

# Replaces a null review message when an order's messages are concatenated.
_MISSING_MESSAGE_PLACEHOLDER = "nan"
_REVIEW_LINES_PER_CHUNK = 65_536


def join_item_lookups(tables: Marketplace, **lookups: DataFrame) -> DataFrame:
    """Null out non-finite item amounts and join each lookup table, passed as ``join_key=df``."""
    items = tables["order_items"]
    hot_keys = HotKeys.of(items, list(lookups), unique_column="line_no")
    items = items.withColumns(
        {column: finite_or_null(column) for column in ("price", "freight_value")}
    )
    for join_key, lookup_table in lookups.items():
        items = hot_keys.look_up(items, lookup_table, join_key)
    return items


def _basket_aggregates() -> list[Column]:
    return [
        F.count("order_item_id").alias("item_quantity"),
        F.max("price").alias("highest_price"),
    ]


def from_dearest_item(column: str) -> Column:
    """Aggregate ``column`` to its first non-null value among items tied at the highest price."""
    price = F.col("price")
    sort_key = F.struct(-price, F.col(column).isNull(), "line_no")
    return F.min_by(column, F.when(price.isNotNull(), sort_key)).alias(column)


def enriched_items(
    tables: Marketplace, top_n_categories: int = TOP_CATEGORY_COUNT
) -> DataFrame:
    """Enrich each item with its category, seller address and order-level aggregates."""
    prices = tables["order_items"].withColumn("price", finite_or_null("price"))
    items = join_item_lookups(
        tables,
        product_id=get_product_categories(tables, top_n_categories),
        order_id=prices.groupBy(ORDER_ID).agg(*_basket_aggregates()),
        seller_id=tables["sellers"],
    )
    is_highest_priced = F.coalesce(
        F.col("price") == F.col("highest_price"), F.lit(False)
    )
    return items.select(
        "line_no",
        ORDER_ID,
        "product_id",
        "seller_id",
        "price",
        "freight_value",
        CATEGORY,
        *SELLER_ADDRESS_COLUMNS,
        "item_quantity",
        "highest_price",
        is_highest_priced.alias("is_top"),
    )


def aggregate_items(
    tables: Marketplace, top_n_categories: int = TOP_CATEGORY_COUNT
) -> DataFrame:
    """Compute item totals per order, with a product and seller from the highest-priced items.

    Each representative column is selected independently, so a row can mix values from tied items.
    """
    representative_columns = (
        "product_id",
        "seller_id",
        CATEGORY,
        *SELLER_ADDRESS_COLUMNS,
    )
    categories = get_product_categories(tables, top_n_categories)
    return (
        join_item_lookups(tables, product_id=categories, seller_id=tables["sellers"])
        .groupBy(ORDER_ID)
        .agg(
            *map(from_dearest_item, representative_columns),
            *_basket_aggregates(),
            sum_money("price").alias("total_price"),
            sum_money("freight_value").alias("total_freight_value"),
        )
    )


def aggregate_payments(payments: DataFrame) -> DataFrame:
    """Return the total paid, max sequence and installments, first type and line count per order.

    ``payments`` may be a streaming DataFrame.
    """
    line_no_with_type = F.when(F.col("payment_type").isNotNull(), F.col("line_no"))
    return payments.groupBy(ORDER_ID).agg(
        F.max("payment_sequential").alias("payment_sequential"),
        F.max("payment_installments").alias("payment_installments"),
        sum_money("payment_value").alias("payment_value"),
        F.min_by("payment_type", line_no_with_type).alias("payment_type"),
        F.count("*").alias("line_count"),
    )


def aggregate_review_scores(reviews: DataFrame) -> DataFrame:
    """Compute the mean review score per order without reading the review text."""
    return reviews.groupBy(ORDER_ID).agg(F.avg("review_score").alias("review_score"))


def aggregate_reviews(reviews: DataFrame) -> DataFrame:
    """Return each order's first review id, mean score and messages concatenated in line order.

    Messages are pre-aggregated within fixed ranges of line numbers, so the final task for an order
    receives only a few concatenated chunks, no more than the text it has to output.
    """

    def concat_in_line_order(text: Column) -> Column:
        sorted_lines = F.sort_array(
            F.collect_list(F.struct("line_no", text.alias("text")))
        )
        return F.array_join(sorted_lines["text"], " ")

    chunk_id = F.floor(F.col("line_no") / _REVIEW_LINES_PER_CHUNK).alias("line_range")
    chunks = reviews.groupBy(ORDER_ID, chunk_id).agg(
        F.min("line_no").alias("line_no"),
        F.min_by("review_id", "line_no").alias("review_id"),
        F.sum("review_score").alias("points"),
        F.count("review_score").alias("scores"),
        concat_in_line_order(
            F.coalesce("review_comment_message", F.lit(_MISSING_MESSAGE_PLACEHOLDER))
        ).alias("passage"),
    )
    return chunks.groupBy(ORDER_ID).agg(
        F.min_by("review_id", "line_no").alias("review_id"),
        F.try_divide(F.sum("points"), F.sum("scores")).alias("review_score"),
        concat_in_line_order(F.col("passage")).alias("review_comment_message"),
    )
