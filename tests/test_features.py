"""Tests for individual feature values on the hand-written marketplace dataset."""

import pytest
from pyspark.sql import functions as F

from secondcart import limits
from secondcart.features import locations, rollups
from secondcart.features.history import FirstOrders
from secondcart.features.orders import order_distances
from secondcart.features.table import (
    FeatureSettings,
    feature_table,
    recent_buyer_features,
)
from secondcart.reports.quality import incomplete_rows
from secondcart.sources.marketplace import SourceError
from tests.support import get_executed_plan, collect_sorted_rows, time_limit


@pytest.fixture(scope="module")
def features(small_shop):
    return {row.order_id: row for row in feature_table(small_shop).collect()}


def get_fields(row, *names):
    return tuple(row[name] for name in names)


def test_labels_respect_horizon_and_cutoff(features):
    labels = {order_id: row.repeat_customer for order_id, row in features.items()}
    assert labels == {"o01": 1, "o03": 0, "o05": 0, "o06": 1, "o07": 1, "o08": 1}


def test_item_aggregation_merges_items_tied_at_max_price(features):
    item_cols = "seller_city", "product_category_name", "item_quantity", "total_price"
    assert get_fields(features["o01"], *item_cols, "total_freight_value") == (
        "rio",
        "bed",
        3,
        110,
        12,
    )
    assert get_fields(features["o03"], *item_cols) == ("sp", "raro", 1, 20)
    assert (
        get_fields(features["o05"], *item_cols, "payment_value", "customer_lat")
        == (None,) * 6
    )


def test_first_value_follows_file_order(features, small_shop):
    payment_cols = (
        "payment_type",
        "payment_sequential",
        "payment_installments",
        "payment_value",
    )
    assert get_fields(features["o01"], *payment_cols) == ("voucher", 2, 3, 122)
    assert collect_sorted_rows(
        rollups.aggregate_reviews(small_shop["order_reviews"])
    ) == [
        ("o01", "r2", 3.5, "nan late"),
        ("o11", "r1", None, ""),
    ]


def test_messages_concatenate_in_order_with_sparse_line_numbers(small_shop):
    reviews_df = small_shop["order_reviews"]
    reversed_df = reviews_df.withColumn("line_no", reviews_df.line_no * -1_000_000)
    assert collect_sorted_rows(rollups.aggregate_reviews(reversed_df))[0] == (
        "o01",
        "r1",
        3.5,
        "late nan",
    )


def test_date_and_distance_features(features):
    day_cols = (
        "purchase_to_est_delivery",
        "est_delivery_to_actual",
        "purchase_to_actual",
        "day_of_week",
    )
    assert get_fields(features["o01"], *day_cols) == (17, -1, 17, 0)
    assert get_fields(features["o03"], *day_cols) == (7, 2, 10, 5)
    assert get_fields(features["o05"], *day_cols) == (14, None, None, 6)
    distances = [
        features[order_id].customer_seller_dist for order_id in ("o01", "o03", "o05")
    ]
    assert distances == [pytest.approx(361.136627), 0.0, None]


@pytest.mark.parametrize(
    "build", [order_distances, recent_buyer_features, feature_table]
)
def test_distance_filter_completes_within_timeout(small_shop, build):
    df = build(small_shop)
    expected = {
        row.order_id for row in df.collect() if (row.customer_seller_dist or 0) > 100
    }
    with time_limit(30):
        filtered_rows = df.filter("customer_seller_dist > 100").collect()
    assert {row.order_id for row in filtered_rows} == expected


def test_incomplete_rows_does_not_require_materialization(small_shop):
    features_df = feature_table(small_shop)
    with time_limit(30):
        assert len(incomplete_rows(features_df).collect()) == 5


def test_settings_change_label_categories_and_locations(small_shop):
    settings = FeatureSettings(
        184, kept_categories=1, latitudes=locations.COUNTRY_LATITUDE_BOUNDS
    )
    row = feature_table(small_shop, settings).filter("order_id = 'o03'").first()
    assert get_fields(row, "repeat_customer", "product_category_name") == (1, "others")
    assert get_fields(row, "customer_lat", "customer_lng") == pytest.approx(
        (-23.575, -46.665)
    )


def test_recent_buyers_start_at_cutoff(small_shop):
    recent_df = recent_buyer_features(small_shop).select(
        "order_id", "total_price", "payment_value"
    )
    assert collect_sorted_rows(recent_df) == [("o10", 0.0, 0.0), ("o11", 1.11, 0.3)]


@pytest.mark.parametrize("copies", [14, 15, 500])
def test_retains_all_first_orders_with_tied_timestamps(small_shop, configure, copies):
    configure({limits.HOT_KEY_ROWS: 50})
    orders_df = small_shop["shop_orders"]
    copy_number = F.explode(F.sequence(F.lit(1), F.lit(copies)))
    copies_df = orders_df.filter("order_id = 'o03'").withColumn("order_id", copy_number)
    copies_df = copies_df.withColumn("order_id", F.col("order_id").cast("string"))
    first_orders_df = FirstOrders.of(
        small_shop.replacing(shop_orders=orders_df.union(copies_df))
    ).labelled()
    result_df = first_orders_df.filter("customer_unique_id = 'B'").select(
        "order_id", "days_to_second"
    )
    assert collect_sorted_rows(result_df) == sorted(
        (str(order_id), 0) for order_id in ["o03", *range(1, copies + 1)]
    )


def test_empty_source_error_includes_table_name(small_shop):
    with pytest.raises(SourceError, match="empty: sellers"):
        feature_table(small_shop.replacing(sellers=small_shop["sellers"].limit(0)))


def test_invalid_settings_are_rejected():
    with pytest.raises(ValueError, match="horizon_days"):
        FeatureSettings(horizon_days=0)


def test_features_match_with_auto_broadcast_disabled(small_shop, features, configure):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.ansi.enabled": "false"}
    )
    shuffled_df = feature_table(small_shop)
    plan = get_executed_plan(shuffled_df)
    assert not any(node in plan for node in ("Python", "Cartesian", "NestedLoop"))
    assert {row.order_id: row for row in shuffled_df.collect()} == features
