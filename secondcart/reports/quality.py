"""Data quality reports: unmatched and rejected source rows, and feature nulls and duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondcart.features.columns import (
    CATEGORY,
    FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    ORDER_ID,
    TEXT_FEATURES,
)
from secondcart.functions.numbers import percent
from secondcart.operators.duplicates import find_duplicate_rows
from secondcart.operators.joins import key_coverage, union_all
from secondcart.operators.profile import null_count, null_column_names, table_summary
from secondcart.operators.segments import share_of_total, top_k_rows
from secondcart.sources.exports import REASONS, REJECT_REASON, parse_records
from secondcart.sources.marketplace import Marketplace
from secondcart.sources.schemas import EXPORTED_TABLES
from secondcart.workspace import materialize

# (source, target) table pairs to check for referential integrity, grouped by join key.
_JOIN_RELATIONSHIPS = {
    "customer_id": [
        ("shop_orders", "shop_customers"),
        ("shop_customers", "shop_orders"),
    ],
    "order_id": [
        ("shop_orders", "order_items"),
        ("order_items", "shop_orders"),
        ("shop_orders", "order_payments"),
        ("order_payments", "shop_orders"),
        ("shop_orders", "order_reviews"),
        ("order_reviews", "shop_orders"),
    ],
    "product_id": [("order_items", "products")],
    "seller_id": [("order_items", "sellers")],
    CATEGORY: [("products", "category_translation")],
    "zip_code_prefix": [("shop_customers", "geolocation"), ("sellers", "geolocation")],
}


def join_coverage(tables: Marketplace) -> DataFrame:
    """Count the matched rows for each join used in feature preparation."""

    def select_join_key(table: str, join_key: str) -> DataFrame:
        (column,) = (name for name in tables[table].columns if name.endswith(join_key))
        return tables[table].select(column)

    return union_all(
        key_coverage(
            {
                table: select_join_key(table, join_key)
                for pair in pairs
                for table in pair
            },
            pairs,
        )
        for join_key, pairs in _JOIN_RELATIONSHIPS.items()
    )


def export_rejections(tables: Marketplace) -> DataFrame:
    """Compute the record count, rejects by reason and rejection rate per export and date."""
    reason = F.col(REJECT_REASON)
    records = union_all(
        parse_records(tables[export], table).select(
            F.lit(export).alias("export"), "export_date", reason
        )
        for export, table in EXPORTED_TABLES.items()
    )
    return records.groupBy("export", "export_date").agg(
        F.count("*").alias("records"),
        *(F.count_if(reason == name).alias(f"{name}_rejects") for name in REASONS),
        (F.count(reason) / F.count("*")).alias("rejected_share"),
    )


def missing_by_column(features: DataFrame) -> DataFrame:
    """Return the training role, null count and null percentage of each feature and the label."""
    name = F.col("column_name")
    num_nulls = F.col("null_count")
    kind = F.when(name == LABEL, "label").when(name.isin(*TEXT_FEATURES), "text")
    return table_summary(features.select(*FEATURES, LABEL)).select(
        name,
        kind.otherwise("numeric").alias("kind"),
        "non_null_count",
        num_nulls,
        percent(num_nulls, num_nulls + F.col("non_null_count")).alias("null_percent"),
    )


def missing_patterns(features: DataFrame) -> DataFrame:
    """Compute the row count and share for each combination of null features."""
    patterns = features.groupBy(
        null_column_names(FEATURES).alias("pattern"),
        null_count(FEATURES).alias("null_features"),
    ).agg(F.count("*").alias("row_count"))
    patterns = materialize(patterns, "null-patterns")
    return patterns.withColumn("share", share_of_total(patterns, "row_count"))


def incomplete_rows(features: DataFrame) -> DataFrame:
    """Return rows with any null feature, listing their null numeric and categorical features."""
    return features.filter(null_count(FEATURES) > 0).withColumns(
        {
            "null_numeric": null_column_names(NUMERIC_FEATURES),
            "null_text": null_column_names(TEXT_FEATURES),
        }
    )


def duplicate_feature_rows(labelled: DataFrame) -> DataFrame:
    """Return suspected duplicates among labelled first orders, flagging the dropped rows."""
    return find_duplicate_rows(labelled, ORDER_ID)


def costliest_duplicates(labelled: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` dropped duplicates with the highest payment values, for manual review."""
    dropped_duplicates = duplicate_feature_rows(labelled).filter("is_surplus")
    return top_k_rows(dropped_duplicates, "payment_value", k, ORDER_ID).select(
        ORDER_ID,
        "kept_order_id",
        "group_size",
        CATEGORY,
        "item_quantity",
        "payment_value",
    )
