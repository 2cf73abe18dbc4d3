"""Run the full exploratory analysis on a single feature snapshot.

Each run's reports are published atomically, so readers always see one complete set.
"""

from collections.abc import Callable, Mapping
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from secondcart.concurrency import map_concurrently
from secondcart.features.columns import CATEGORY, FEATURES, LABEL
from secondcart.features.locations import COUNTRY_LATITUDE_BOUNDS
from secondcart.features.snapshot import FeatureSnapshot
from secondcart.features.table import FeatureSettings
from secondcart.filesystem import join_path
from secondcart.functions.dates import subtract_days
from secondcart.modelling.explanation import TOP_FEATURES, feature_importance
from secondcart.operators.joins import union_all
from secondcart.operators.profile import null_count
from secondcart.operators.reshape import small_table
from secondcart.reports import distributions, quality, retention, segments
from secondcart.sources.marketplace import Marketplace
from secondcart.sources.versions import VersionedFolder
from secondcart.workspace import scratch_path, scratch_scope

# Exploration excludes geolocation points outside the country's latitude bounds.
EXPLORATION_SETTINGS = FeatureSettings(latitudes=COUNTRY_LATITUDE_BOUNDS)

_CUSTOMER_REPORTS = (
    retention.order_count_distribution,
    retention.repurchase_gap_distribution,
)
_FEATURE_REPORTS = (
    distributions.correlation_matrix,
    distributions.box_stats,
    distributions.extreme_orders,
    distributions.payment_histograms,
    distributions.feature_value_counts,
    quality.missing_by_column,
    quality.missing_patterns,
    segments.payment_report,
    segments.status_report,
    segments.category_report,
    segments.quantity_report,
    segments.monthly_cohorts,
    segments.delivery_means_by_label,
)

_Reports = Mapping[str, Callable[[], DataFrame]]


def explore(
    tables: Marketplace, folder: str, settings: FeatureSettings = EXPLORATION_SETTINGS
) -> DataFrame:
    """Save the profile and segment reports to ``folder`` and return the summary metrics."""
    spark = tables.spark
    with scratch_scope(spark):
        snapshot_path = scratch_path(spark, "snapshot")
        snapshot = FeatureSnapshot.build(
            tables, snapshot_path, settings, with_recent=False
        )
        _save_reports(snapshot, _profiles(snapshot), folder)
    return load_report(spark, folder, "headline")


def generate_findings(snapshot: FeatureSnapshot, folder: str) -> DataFrame:
    """Save the :func:`explore` reports, plus the category and feature importance reports.

    Returns rows tagged by ``section``: row counts per ``report``, the ``popular`` categories, the
    top categories for ``repeat`` and ``one_time`` buyers, and the importance of each ``feature``.
    """
    spark = snapshot.spark
    features_df = snapshot.features
    get_importances = cache(partial(feature_importance, features_df, k=len(FEATURES)))
    with scratch_scope(spark):
        # Fitting the random forest is slowest, so start it first and write the rest concurrently.
        reports = {
            "feature_importance": lambda: get_importances().filter(
                f"importance_rank <= {TOP_FEATURES}"
            ),
            **_profiles(snapshot),
            "category_crosstab": partial(segments.category_crosstab, features_df),
            "top_repeat_categories": partial(
                segments.top_repeat_categories, features_df
            ),
        }
        _save_reports(snapshot, reports, folder)

    read_report = partial(load_report, spark, folder)
    row_counts = map_concurrently(
        spark, lambda name: ("report", name, read_report(name).count()), reports
    )
    sections = [
        small_table(spark, row_counts, "section string, name string, row_count long"),
        read_report("category_crosstab").selectExpr(
            "'popular' AS section",
            f"{CATEGORY} AS name",
            "popularity_rank AS position",
            "total_orders AS row_count",
        ),
        read_report("top_repeat_categories").selectExpr(
            f"IF({LABEL} = 1, 'repeat', 'one_time') AS section",
            f"{CATEGORY} AS name",
            "share_rank AS position",
            "row_count",
            "percent",
        ),
        get_importances().selectExpr(
            "'feature' AS section", "feature AS name", "importance"
        ),
    ]
    columns = ("section", "name", "position", "row_count", "percent", "importance")
    return union_all(sections).select(*columns)


def load_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load a report, or the ``headline`` summary, from the latest complete run in ``folder``."""
    return spark.read.parquet(
        join_path(VersionedFolder(spark, folder).latest().path, name)
    )


def _profiles(snapshot: FeatureSnapshot) -> _Reports:
    report_groups = (
        (snapshot.labelled, [quality.duplicate_feature_rows]),
        (snapshot.people, _CUSTOMER_REPORTS),
        (snapshot.features, _FEATURE_REPORTS),
    )
    return {
        builder.__name__: partial(builder, df)
        for df, builders in report_groups
        for builder in builders
    }


def _save_reports(snapshot: FeatureSnapshot, reports: _Reports, folder: str) -> None:
    spark = snapshot.spark
    builders = {**reports, "headline": partial(_headline, snapshot)}

    def write_reports(path: str) -> None:
        def write_report(name: str) -> None:
            builders[name]().write.parquet(join_path(path, name))

        map_concurrently(spark, write_report, builders)

    VersionedFolder(spark, folder).publish(write_reports)


def _headline(snapshot: FeatureSnapshot) -> DataFrame:
    customers_df = snapshot.people
    horizon_days = snapshot.settings.horizon_days

    def aggregate_customers(agg_expr: Column) -> Column:
        return customers_df.agg(agg_expr).scalar()

    def count_fact_rows(condition: Column) -> Column:
        return aggregate_customers(
            F.coalesce(F.sum(F.when(condition, F.col("fact_rows"))), F.lit(0))
        )

    count_before_dedup = snapshot.labelled.agg(F.count("*")).scalar()
    columns_with_nulls_sql = " + ".join(
        f"int(count(`{name}`) < count(*))" for name in FEATURES
    )
    return snapshot.features.agg(
        F.count("*").alias("feature_rows"),
        F.count_if(null_count(FEATURES) > 0).alias("rows_with_nulls"),
        F.expr(columns_with_nulls_sql).alias("columns_with_nulls"),
        F.count_if(F.col(LABEL) == 1).alias("repeat_rows"),
        F.avg("customer_seller_dist").alias("mean_distance"),
    ).select(
        count_fact_rows(F.lit(True)).alias("fact_rows"),
        count_fact_rows(F.col("order_count") > 1).alias("returning_rows"),
        aggregate_customers(
            subtract_days(F.max("first_purchase"), F.lit(horizon_days))
        ).alias("cutoff"),
        count_before_dedup.alias("rows_before"),
        "feature_rows",
        (count_before_dedup - F.col("feature_rows")).alias("dropped_rows"),
        "rows_with_nulls",
        "columns_with_nulls",
        "repeat_rows",
        F.try_divide("repeat_rows", "feature_rows").alias("repeat_share"),
        "mean_distance",
    )
