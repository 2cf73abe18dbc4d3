"""Schema definitions for the marketplace exports.

``line_no`` is a row's position in its source file. Jobs use it to determine the first or last
row and never rely on physical row order.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LINE_NO = "line_no"

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIMESTAMP = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SOURCE_SCHEMAS = {
    "shop_customers": _build_schema(
        customer_id=_TEXT,
        customer_unique_id=_TEXT,
        customer_zip_code_prefix=_LONG,
        customer_city=_TEXT,
        customer_state=_TEXT,
    ),
    "shop_orders": _build_schema(
        order_id=_TEXT,
        customer_id=_TEXT,
        order_status=_TEXT,
        order_purchase_timestamp=_TIMESTAMP,
        order_approved_at=_TIMESTAMP,
        order_delivered_carrier_date=_TIMESTAMP,
        order_delivered_customer_date=_TIMESTAMP,
        order_estimated_delivery_date=_TIMESTAMP,
    ),
    "order_items": _build_schema(
        line_no=_LONG,
        order_id=_TEXT,
        order_item_id=_INT,
        product_id=_TEXT,
        seller_id=_TEXT,
        shipping_limit_date=_TIMESTAMP,
        price=_DOUBLE,
        freight_value=_DOUBLE,
    ),
    "order_payments": _build_schema(
        line_no=_LONG,
        order_id=_TEXT,
        payment_sequential=_INT,
        payment_type=_TEXT,
        payment_installments=_INT,
        payment_value=_DOUBLE,
    ),
    "order_reviews": _build_schema(
        line_no=_LONG,
        review_id=_TEXT,
        order_id=_TEXT,
        review_score=_INT,
        review_comment_title=_TEXT,
        review_comment_message=_TEXT,
        review_creation_date=_TIMESTAMP,
        review_answer_timestamp=_TIMESTAMP,
    ),
    "products": _build_schema(
        product_id=_TEXT,
        product_category_name=_TEXT,
        product_photo_count=_INT,
        product_weight_grams=_INT,
    ),
    "sellers": _build_schema(
        seller_id=_TEXT,
        seller_zip_code_prefix=_LONG,
        seller_city=_TEXT,
        seller_state=_TEXT,
    ),
    "geolocation": _build_schema(
        geolocation_zip_code_prefix=_LONG,
        geolocation_lat=_DOUBLE,
        geolocation_lng=_DOUBLE,
        geolocation_city=_TEXT,
        geolocation_state=_TEXT,
    ),
    "category_translation": _build_schema(
        line_no=_LONG,
        product_category_name=_TEXT,
        product_category_name_english=_TEXT,
    ),
}

# Key columns. A row with a null in any of these cannot be joined or ordered.
REQUIRED_COLUMNS = {
    "shop_customers": ("customer_id", "customer_unique_id"),
    "shop_orders": ("order_id", "customer_id"),
    "order_items": (LINE_NO, "order_id"),
    "order_payments": (LINE_NO, "order_id"),
    "order_reviews": (LINE_NO, "review_id", "order_id"),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "geolocation": ("geolocation_zip_code_prefix",),
    "category_translation": (LINE_NO, "product_category_name"),
}

# No feature depends on these columns, so source files may omit them.
OPTIONAL_COLUMNS = (
    "order_approved_at",
    "order_delivered_carrier_date",
    "shipping_limit_date",
    "review_comment_title",
    "review_creation_date",
    "review_answer_timestamp",
    "product_photo_count",
    "product_weight_grams",
    "geolocation_city",
    "geolocation_state",
)

# Daily exports arrive as one unparsed CSV record per row.
RAW_EXPORT_SCHEMA = _build_schema(line_no=_LONG, export_date=DateType(), raw_text=_TEXT)
EXPORTED_TABLES = {"order_csv": "shop_orders", "review_csv": "order_reviews"}

SCHEMAS = SOURCE_SCHEMAS | dict.fromkeys(EXPORTED_TABLES, RAW_EXPORT_SCHEMA)
