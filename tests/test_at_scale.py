"""Tests that large-table code paths, forced by low thresholds, produce the same results."""

import pytest

from secondcart import limits
from secondcart.plans.catalog import QUERIES
from secondcart.plans.sql import SqlDefinitions
from tests.support import assert_same_rows, run_sql

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    limits.HOT_KEY_ROWS: 5,
    limits.SLICE_ROWS: 40,
    limits.QUANTILE_BUFFER_VALUES: 40,
    limits.BROADCAST_BYTES: 1,
    limits.CELL_POINTS: 40,
    limits.TILE_ROWS: 40,
}


def simulate_executor_loss(spark):
    """Drop all shuffle outputs and cached blocks to simulate losing every executor."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(jsc.getPersistentRDDs().keySet()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name",
    [
        "enriched_items",
        "repeat_order_sequence",
        "zip_centroids",
        "feature_table",
        "holdout_target_encoding",
        "minority_neighbours",
    ],
)
def test_results_match_sql_after_executor_loss(spark, configure, data_root, name):
    configure(LARGE_SCALE_CONF)
    data_dir = str(data_root / "sf0.001")
    result_df = QUERIES[name](spark, data_dir)
    expected = run_sql(SqlDefinitions().statement(name), data_dir)
    for _ in range(2):
        simulate_executor_loss(spark)
        assert_same_rows(result_df, expected)
