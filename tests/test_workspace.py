"""Tests for scratch tables, concurrent jobs and size limits."""

from types import SimpleNamespace

import pytest

from secondcart import filesystem, limits
from secondcart.concurrency import map_concurrently
from secondcart.workspace import (
    SHARED_FOLDER_CONF_KEY,
    materialize,
    scratch_path,
    scratch_scope,
)


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get(SHARED_FOLDER_CONF_KEY) in path for path in files
    )


def test_scratch_scope_deletes_intermediate_tables_and_keeps_results(spark):
    with scratch_scope(spark) as materialize_result:
        step_dfs = map_concurrently(
            spark, lambda n: materialize(spark.range(n), "step"), [2, 3]
        )
        files = [path for df in step_dfs for path in df.inputFiles()]
        result_df = materialize_result(step_dfs[0].union(step_dfs[1]), "result")
    assert files and not any(filesystem.exists(spark, path) for path in files)
    assert result_df.count() == 5


def test_scratch_path_raises_on_cluster_without_shared_folder():
    sc = SimpleNamespace(
        applicationId="app", master="yarn", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_CONF_KEY):
        scratch_path(SimpleNamespace(sparkContext=sc, conf={}), "anything")


def test_map_concurrently_preserves_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "test")
    try:
        results = map_concurrently(
            spark, lambda n: (n, sc.getLocalProperty("owner")), range(12)
        )
    finally:
        sc.setLocalProperty("owner", None)
    assert results == [(n, "test") for n in range(12)]


def test_map_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0, 2])


def test_limits_must_be_positive(spark, configure):
    configure({limits.SLICE_ROWS: 0})
    with pytest.raises(ValueError, match=limits.SLICE_ROWS.key):
        limits.SLICE_ROWS.of(spark)
