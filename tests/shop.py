"""Small synthetic marketplace dataset for tests. Nearly every row covers an edge case."""

import math
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from secondcart.sources.schemas import LINE_NO, SCHEMAS


def parse_timestamp(text):
    return text and datetime.fromisoformat(text)


def make_order(
    order_id,
    purchased_at,
    estimated_delivery_at=None,
    delivered_at=None,
    customer=None,
    status="delivered",
):
    customer = customer or f"c-{order_id}"
    return (
        order_id,
        customer,
        status,
        parse_timestamp(purchased_at),
        None,
        None,
        parse_timestamp(delivered_at),
        parse_timestamp(estimated_delivery_at),
    )


def make_customer(order_id, customer_unique_id, zip_prefix=1001):
    return (
        f"c-{order_id}",
        customer_unique_id,
        zip_prefix,
        f"city_{customer_unique_id}",
        "SP",
    )


def make_item(order_id, order_item_id, product_id, seller_id, price, freight):
    return order_id, order_item_id, product_id, seller_id, None, price, freight


def make_review(review_id, order_id, score, message):
    return review_id, order_id, score, None, message, None, None


# For tables with a line number column, rows are listed in line order with that column omitted.
ROWS = {
    "shop_orders": [
        # Delivered one hour early; the second order is one second before the horizon ends.
        make_order("o01", "2017-01-02 10:00:00", "2017-01-20", "2017-01-19 23:00:00"),
        make_order("o02", "2017-07-04 09:59:59"),
        # Placed on a Saturday; the second order is exactly 183 days later.
        make_order("o03", "2017-01-07 10:00:00", "2017-01-15", "2017-01-17 12:00:00"),
        make_order("o04", "2017-07-09 10:00:00"),
        # Placed on a Sunday, with no items and an unknown zip prefix.
        make_order("o05", "2017-02-05 08:00:00", "2017-02-20"),
        # First orders with tied timestamps: one pair with different values, one with equal values.
        make_order("o06", "2017-03-01 12:00:00"),
        make_order("o07", "2017-03-01 12:00:00"),
        make_order("o09", "2017-03-03 12:00:00"),
        make_order("o08", "2017-03-03 12:00:00"),
        # Exactly at the cutoff, which is based on the latest first purchase and ignores later orders.
        make_order("o10", "2017-07-02 00:00:00"),
        make_order("o11", "2018-01-01 00:00:00"),
        make_order("o12", "2018-06-01 00:00:00"),
        make_order("undated", None, customer="c-o05", status=None),
        make_order("orphan", "2019-01-01 00:00:00"),
    ],
    "shop_customers": [
        *(make_customer(order_id, "A") for order_id in ("o01", "o02", "o12")),
        *(make_customer(order_id, "B") for order_id in ("o03", "o04", "unused")),
        make_customer("o05", "C", zip_prefix=9999),
        *(make_customer(order_id, "D") for order_id in ("o06", "o07")),
        *(make_customer(order_id, "E") for order_id in ("o08", "o09")),
        make_customer("o10", "F", zip_prefix=None),
        make_customer("o11", "G", zip_prefix=3003),
        make_customer("never", "H"),
    ],
    "order_items": [
        make_item("o01", 1, "p1", "s2", 50.0, 5.0),
        make_item("o01", 2, "p2", "s1", 50.0, 6.0),
        make_item("o01", 3, "p3", "s1", 10.0, 1.0),
        make_item("o03", 1, "p3", "s1", 20.0, 2.0),
        make_item("o06", 1, "p2", "s1", 30.0, 3.0),
        make_item("o07", 1, "p2", "s1", 40.0, 3.0),
        make_item("o08", 1, "p2", "s1", 15.0, 1.0),
        make_item("o09", 1, "p2", "s1", 15.0, 1.0),
        make_item("o10", None, "p2", "s1", math.nan, math.inf),
        make_item("o11", 1, None, None, 1.005, None),
        make_item("o11", 2, "p4", "s1", 0.1, -0.125),
        make_item("unknown", 1, "gone", "gone", 1.0, 1.0),
    ],
    "order_payments": [
        ("o01", 2, "voucher", 1, 22.0),
        ("o01", 1, "credit_card", 3, 100.0),
        ("o10", None, None, None, math.nan),
        ("o11", 1, None, 0, 0.1),
        ("o11", 2, "Voucher ", None, 0.2),
    ],
    "order_reviews": [
        make_review("r2", "o01", 5, None),
        make_review("r1", "o01", 2, "late"),
        make_review("r1", "o11", None, ""),
    ],
    "products": [
        ("p1", None, None, None),
        ("p2", "cama", 1, 100),
        ("p3", "raro", 1, 100),
        ("p4", "nada", 1, 100),
    ],
    "category_translation": [
        ("cama", "cot"),
        ("nada", "none"),
        ("cama", "bed"),
        ("nada", None),
    ],
    "sellers": [
        ("s1", 1001, "sp", "SP"),
        ("s2", 2002, "rio", "RJ"),
        ("s3", None, None, None),
    ],
    "geolocation": [
        (1001, -23.6, -46.7, None, None),
        (1001, -23.55, -46.63, None, None),
        (1001, 45.0, -8.0, None, None),
        (2002, -22.91, -43.17, None, None),
        (3003, math.nan, -40.0, None, None),
        (3003, None, math.inf, None, None),
        (4004, 6.0, -50.0, None, None),
    ],
    "order_csv": [
        (date(2018, 7, 1), "o13,c-o05,shipped,2017-02-06,,,,"),
        (date(2018, 7, 1), "o14,c-never,created,2018-03-01 08:00:00,NA,,,"),
        (date(2018, 7, 2), '"o00","c-o03","shipped","2016-12-31","","","",""'),
        (date(2018, 7, 2), "o02,c-o02,canceled,2017-07-04 09:59:59,,,,"),
        (date(2018, 7, 2), "o01,c-o01,shipped,2017-02-30,,,,"),
        (date(2018, 7, 1), "o13,c-o05,created,2017-02-06,,,,"),
        (date(2018, 7, 3), None),
    ],
    "review_csv": [
        (date(2018, 7, 1), 'r7,o13,4,,"one, ""two""\r\nthree\\",2018-07-01,'),
        (date(2018, 7, 1), "r8,o13,4.5,,,,"),
        (date(2018, 7, 1), "NULL,o13,4,,,,"),
    ],
}


def write_parquet(table_name, rows, path):
    """Write source table rows to Parquet, adding line numbers if required and missing."""
    columns = SCHEMAS[table_name].names
    if columns[0] == LINE_NO and len(rows[0]) < len(columns):
        rows = [(line_no, *row) for line_no, row in enumerate(rows, start=1)]
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table_name])), path
    )
