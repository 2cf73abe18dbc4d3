"""Build the feature table: 27 features and a repeat-purchase label for each first order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondcart.concurrency import run_concurrently
from secondcart.features import locations
from secondcart.features.categories import TOP_CATEGORY_COUNT
from secondcart.features.columns import FEATURES, LABEL, ORDER_ID, CUSTOMER_UNIQUE_ID
from secondcart.features.history import HORIZON_DAYS, FirstOrders
from secondcart.features.orders import (
    ORDER_STATE_COLUMNS,
    OrderAggregates,
    build_time_features,
)
from secondcart.operators.duplicates import deduplicate_rows
from secondcart.operators.joins import union_all
from secondcart.sources.marketplace import Marketplace
from secondcart.workspace import materialize

CUSTOMER_ADDRESS_COLUMNS = (
    "customer_zip_code_prefix",
    "customer_city",
    "customer_state",
)


@dataclass(frozen=True)
class FeatureSettings:
    """Configuration for building the feature table.

    A repeat buyer places their second order less than ``horizon_days`` after the first. Categories
    outside the ``kept_categories`` best sellers are grouped together. If ``latitudes`` is set, zip
    prefix centroids use only points strictly between those bounds.
    """

    horizon_days: int = HORIZON_DAYS
    kept_categories: int = TOP_CATEGORY_COUNT
    latitudes: tuple[float, float] | None = None

    def __post_init__(self):
        if self.horizon_days < 1:
            raise ValueError(
                f"horizon_days must be at least 1, not {self.horizon_days}"
            )
        if self.kept_categories < 0:
            raise ValueError(
                f"kept_categories must not be negative, not {self.kept_categories}"
            )

    def centroids(self, tables: Marketplace) -> DataFrame:
        """Compute the centroid of each zip prefix, applying the latitude bounds if set."""
        if self.latitudes is None:
            return locations.zip_centroids(tables["geolocation"])
        return locations.compute_bounded_zip_centroids(
            tables["geolocation"], self.latitudes
        )


@dataclass(frozen=True)
class FeatureSources:
    """Feature inputs that can be shared between labelled and recent first orders."""

    first_orders: FirstOrders
    contents: OrderAggregates
    centroids: DataFrame
    horizon_days: int

    @classmethod
    def of(
        cls, tables: Marketplace, settings: FeatureSettings = FeatureSettings()
    ) -> FeatureSources:
        """Compute the independent inputs concurrently. Fails if a source table is empty."""
        _, *inputs = run_concurrently(
            tables.spark,
            tables.require_rows,
            lambda: find_first_orders(tables),
            lambda: OrderAggregates.of(tables, settings.kept_categories),
            lambda: materialize(settings.centroids(tables), "centroids"),
        )
        return cls(*inputs, settings.horizon_days)

    def rolled_up(self) -> FeatureSources:
        """Return a copy with the order aggregates materialized for reuse.

        Only recent first orders retain the customer ID, since the feature table does not include it.
        """
        recent_df = self.first_orders.recent(self.horizon_days)
        older_df = (
            self.first_orders.labelled(self.horizon_days)
            .select(recent_df.columns)
            .drop(CUSTOMER_UNIQUE_ID)
        )
        enriched_df = self.contents.stored_with(union_all([recent_df, older_df]))
        return self._drawn_from(replace(self.first_orders, rows=enriched_df))

    def _drawn_from(self, enriched_orders: FirstOrders) -> FeatureSources:
        return replace(self, first_orders=enriched_orders, contents=OrderAggregates(()))

    def describe(
        self, orders_df: DataFrame, passthrough_columns: Sequence[str]
    ) -> DataFrame:
        """Return ``passthrough_columns`` and the 27 features. Requires customer address columns."""
        enriched_df = locations.with_customer_seller_distance(
            self.contents.added_to(orders_df), self.centroids
        )
        return enriched_df.withColumns(build_time_features()).select(
            *passthrough_columns, *FEATURES
        )

    def labelled(self) -> DataFrame:
        """Return features and labels for first orders old enough to label, including duplicates."""
        features_df = self.describe(
            self.first_orders.labelled(self.horizon_days), [ORDER_ID, LABEL]
        )
        return features_df.select(ORDER_ID, *FEATURES, LABEL)

    def table(self) -> DataFrame:
        """Return :meth:`labelled`, deduplicated on all columns except the order ID."""
        return deduplicate_rows(self.labelled(), ORDER_ID)

    def table_versions(self, updated_orders: FirstOrders) -> list[DataFrame]:
        """Build :meth:`table` for current and updated first orders, aggregating line items once."""
        versions = self.first_orders, updated_orders
        labelled_df = union_all(
            orders.labelled(self.horizon_days).withColumn("_version", F.lit(version))
            for version, orders in enumerate(versions)
        )
        enriched_df = self.contents.stored_with(labelled_df.drop(CUSTOMER_UNIQUE_ID))
        return [
            self._drawn_from(
                replace(orders, rows=enriched_df.filter(F.col("_version") == version))
            ).table()
            for version, orders in enumerate(versions)
        ]

    def recent(self) -> DataFrame:
        """Return scoring features for first orders that are too recent to label."""
        return self.describe(
            self.first_orders.recent(self.horizon_days), [ORDER_ID, CUSTOMER_UNIQUE_ID]
        )


def find_first_orders(tables: Marketplace) -> FirstOrders:
    """Return first orders with the order and customer columns needed to build features."""
    return FirstOrders.of(tables, [*CUSTOMER_ADDRESS_COLUMNS, *ORDER_STATE_COLUMNS])


def feature_table(
    tables: Marketplace, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Return the order ID, features and label of each labelled first order, deduplicated."""
    return FeatureSources.of(tables, settings).table()


def recent_buyer_features(
    tables: Marketplace, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Return the order ID, customer ID and features of each first order too recent to label."""
    return FeatureSources.of(tables, settings).recent()
