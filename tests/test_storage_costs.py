"""Tests for the shuffle and source scan costs of building and storing tables."""

import pytest

from secondcart.features.table import FeatureSources, feature_table, find_first_orders
from tests.support import assert_same_rows


def reads_order_lines(df) -> bool:
    line_tables = ("order_items", "order_payments", "order_reviews")
    return any(
        f"/{name}.parquet" in path for name in line_tables for path in df.inputFiles()
    )


def test_labelled_and_recent_orders_share_one_rollup(small_shop):
    sources = FeatureSources.of(small_shop)
    shared = sources.rolled_up()
    for get_features in (FeatureSources.table, FeatureSources.recent):
        assert reads_order_lines(get_features(sources)) and not reads_order_lines(
            get_features(shared)
        )
        assert_same_rows(get_features(shared), get_features(sources))


def test_feature_table_versions_share_one_rollup(small_shop):
    sources = FeatureSources.of(small_shop)
    orders = small_shop["shop_orders"]
    original = sources.table().toArrow()
    remaining_orders = orders.filter(orders.order_id != original["order_id"][0].as_py())
    updated_shop = small_shop.replacing(shop_orders=remaining_orders)
    versions = sources.table_versions(find_first_orders(updated_shop))
    assert not any(map(reads_order_lines, versions))
    for version, expected in zip(
        versions, (original, feature_table(updated_shop)), strict=True
    ):
        assert_same_rows(version, expected)
