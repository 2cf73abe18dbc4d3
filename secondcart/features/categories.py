"""Translate product categories to English and group the infrequent ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondcart.features.columns import CATEGORY
from secondcart.operators.joins import look_up
from secondcart.operators.segments import with_popularity_rank
from secondcart.sources.marketplace import Marketplace
from secondcart.workspace import materialize

TOP_CATEGORY_COUNT = 20
OTHER_CATEGORIES = "others"


def translate_product_categories(tables: Marketplace) -> DataFrame:
    """Return each product with its ``original_name`` and its category, in English if available.

    If a name has several translations, the last one is used, even if it is null.
    """
    latest_translations = (
        tables["category_translation"]
        .groupBy(CATEGORY)
        .agg(F.max(F.struct("line_no", "product_category_name_english")).alias("entry"))
    )
    has_translation = F.col("entry").isNotNull()
    english_name = F.col("entry.product_category_name_english")
    return look_up(tables["products"], latest_translations, CATEGORY).select(
        "product_id",
        F.col(CATEGORY).alias("original_name"),
        F.when(has_translation, english_name)
        .otherwise(F.col(CATEGORY))
        .alias(CATEGORY),
        has_translation.alias("translated"),
    )


def _count_units_sold(items: DataFrame, products: DataFrame) -> DataFrame:
    units_per_product = items.groupBy("product_id").count()
    return (
        units_per_product.join(products, "product_id")
        .groupBy(CATEGORY)
        .agg(F.sum("count").alias("item_rows"))
        .filter(F.col(CATEGORY).isNotNull())
    )


def rank_categories(tables: Marketplace, top_n: int = TOP_CATEGORY_COUNT) -> DataFrame:
    """Rank categories by units sold, then by name. Beyond ``top_n``, ``kept_name`` is "others"."""
    sales = _count_units_sold(
        tables["order_items"], translate_product_categories(tables)
    )
    materialized_sales = materialize(sales, "category-sales")
    grouped_name = F.when(F.col("category_rank") <= top_n, F.col(CATEGORY)).otherwise(
        OTHER_CATEGORIES
    )
    ranked = with_popularity_rank(
        materialized_sales, [], "item_rows", CATEGORY, "category_rank"
    )
    return ranked.withColumn("kept_name", grouped_name)


def get_product_categories(
    tables: Marketplace, top_n: int = TOP_CATEGORY_COUNT
) -> DataFrame:
    """Return each product's English category, or "others" if outside the ``top_n`` by units."""
    products = materialize(
        translate_product_categories(tables).select("product_id", CATEGORY), "products"
    )
    ranked = _count_units_sold(tables["order_items"], products).orderBy(
        F.desc("item_rows"), CATEGORY
    )
    top_categories = [row[CATEGORY] for row in ranked.take(top_n)]
    category = F.col(CATEGORY)
    is_rare = category.isNotNull() & ~category.isin(top_categories)
    return products.withColumn(
        CATEGORY, F.when(is_rare, OTHER_CATEGORIES).otherwise(category)
    )
