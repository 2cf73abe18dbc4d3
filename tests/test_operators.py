"""Tests for the generic DataFrame operators against window functions and pandas."""

import math
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from secondcart import limits
from secondcart.operators import (
    distributions,
    duplicates,
    joins,
    profile,
    quantiles,
    ranking,
)
from secondcart.operators.correlation import correlation_matrix
from secondcart.operators.salting import HotKeys
from secondcart.workspace import materialize
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    to_pandas,
    collect_sorted_rows,
    create_df,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """A skewed DataFrame (50% one hot key, 10% null keys) with tied and missing values."""
    rng = np.random.default_rng(1)
    keys = rng.choice(["hot", None, "cold"], 6000, p=[0.5, 0.1, 0.4])
    rows = [
        (
            row_id,
            f"é{rng.integers(300)}" if key == "cold" else key,
            None if row_id % 11 == 0 else rng.standard_cauchy(),
            float(rng.integers(3)),
            (
                None
                if row_id % 7 == 0
                else datetime(2021, 3, 14, 2) + timedelta(0, 0, row_id % 500)
            ),
        )
        for row_id, key in enumerate(keys)
    ]
    df = create_df(
        spark, rows, "id long, key string, x double, tied double, at timestamp_ntz"
    )
    return materialize(df.repartition(3), "skewed")


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("first", ["x", "at"])
def test_range_partitioned_running_totals_match_window_function(
    skewed, configure, keys, first
):
    configure({limits.SLICE_ROWS: 250})
    window = Window.partitionBy(*keys).orderBy(first, "id")
    expected = skewed.withColumns(
        {
            "before": F.sum("id").over(window) - F.col("id"),
            "count": F.count("*").over(window) - 1,
        }
    )
    amounts = {"before": F.col("id"), "count": F.lit(1)}
    assert_same_rows(
        ranking.with_preceding_totals(skewed, keys, [first, "id"], amounts), expected
    )


def test_range_partitioning_splits_hot_key(skewed, configure):
    configure({limits.SLICE_ROWS: 250})
    partitioning = ranking.build_range_partitioning(skewed, ["key", "id"])
    sizes = to_pandas(skewed.groupBy(partitioning.number).count())["count"]
    assert len(sizes) == partitioning.count == 24
    assert sizes.max() < 500


def test_row_number_handles_empty_input(skewed):
    assert (
        ranking.with_row_number(skewed.where("id < 0"), ["key"], ["id"], "n").count()
        == 0
    )


def test_top_per_group_applies_limit_before_shuffle(skewed):
    plan = get_executed_plan(ranking.top_per_group(skewed, ["key"], ["id"], 2, "n"))
    assert "row_number(), 2, Partial" in plan


@pytest.mark.parametrize("buffer", [100_000, 100, 5])
def test_quantiles_are_exact_for_any_buffer_size(skewed, configure, buffer):
    configure({limits.QUANTILE_BUFFER_VALUES: buffer})
    specs = {
        f"{column}{i}": (column, probability)
        for column in ("x", "tied")
        for i, probability in enumerate([0.0, 1 / 3, 0.5, 1.0])
    }
    actual = quantiles.exact_quantiles(
        skewed, ["key"], specs, also=[F.count("*").alias("rows")]
    )
    actual = to_pandas(actual.fillna("", "key"), "key")
    groups = to_pandas(skewed.fillna("", "key")).groupby("key")
    assert actual["rows"].equals(groups.size())
    for name, (column, probability) in specs.items():
        np.testing.assert_allclose(
            actual[name], groups[column].quantile(probability), atol=1e-12
        )


def test_medians_of_large_groups_take_three_scans(spark, configure):
    configure({limits.QUANTILE_BUFFER_VALUES: 1_000})
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    values = np.random.default_rng(0).standard_cauchy(60_001)
    df = spark.createDataFrame(
        pa.table({"key": np.arange(60_001) % 3 > 0, "x": values})
    )
    source = df.repartition(7).mapInArrow(count_rows, df.schema)
    actual = quantiles.exact_quantiles(
        source, ["key"], {"median": ("x", 0.5)}
    ).collect()
    assert dict(actual) == pytest.approx(
        to_pandas(df).groupby("key").x.median().to_dict(), abs=1e-15
    )
    assert rows_read.value == 3 * len(values)


def test_one_large_group_does_not_materialize_small_groups(
    spark, configure, monkeypatch
):
    configure({limits.QUANTILE_BUFFER_VALUES: 1_000})
    materialized = []
    original_materialize = quantiles.materialize

    def materialize_spy(df, purpose):
        materialized.append(original_materialize(df, purpose))
        return materialized[-1]

    monkeypatch.setattr(quantiles, "materialize", materialize_spy)
    keys = [None] * 3_000 + list(range(100)) * 60
    values = np.random.default_rng(0).random(9_000)
    source = spark.createDataFrame(pa.table({"key": keys, "x": values}))
    actual = (
        quantiles.exact_quantiles(source, ["key"], {"median": ("x", 0.5)})
        .fillna(-1)
        .collect()
    )
    expected = to_pandas(source.fillna(-1)).groupby("key").x.median().to_dict()
    assert len(actual) == 101 and dict(actual) == pytest.approx(expected, abs=1e-15)
    assert sum(df.count() for df in materialized) < 100


@pytest.mark.parametrize("limit", [100_000, 500])
def test_column_quartiles_are_exact_for_small_and_large_tables(
    skewed, configure, limit
):
    configure({limits.QUANTILE_BUFFER_VALUES: limit, limits.SLICE_ROWS: limit})
    df = skewed.select(F.lit(None).cast("double").alias("absent"), "id", "tied", "x")
    actual = to_pandas(quantiles.column_quartiles(df, df.columns), "feature")
    np.testing.assert_allclose(actual, to_pandas(df).quantile([0.25, 0.5, 0.75]).T)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_spreads_hot_keys_and_matches_unsalted_join(
    skewed, configure, how
):
    configure(
        {
            limits.HOT_KEY_ROWS: 100,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": "false",
        }
    )
    lookup_df = skewed.groupBy("key").count().where("count > 5")
    hot_keys = HotKeys.of(skewed, ["key"], unique_column="id")
    assert set(hot_keys.values["key"]) == {"hot", None}
    joined = hot_keys.look_up(skewed, lookup_df, "key", how)
    assert_same_rows(joined, skewed.join(lookup_df, "key", how).select(joined.columns))
    assert (
        to_pandas(joined.groupBy(F.spark_partition_id()).count())["count"].max() < 1500
    )


def test_approx_quartiles_stay_within_rank_error(spark):
    df = spark.range(0, 100_000, 1, 7).selectExpr(
        "id * 7919 % 100000 AS x", "int(null) AS y"
    )
    actual = to_pandas(quantiles.approx_quartiles(df, ["x", "y"]), "feature")
    assert actual.loc["x"].tolist() == pytest.approx(
        [1e5, 0, 25e3, 50e3, 75e3, 99_999], abs=100
    )
    assert actual.loc["y", "value_count"] == 0 and actual.loc["y"][1:].isna().all()


def test_lookup_against_aggregate_uses_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(40_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 > 0, 0, id) AS key"
    )
    joined = joins.look_up(df, df.groupBy("key").count(), "key")
    assert "skew=true" in get_executed_plan(joined)


def test_null_keys_match_in_group_join_but_not_in_lookup(spark):
    df = create_df(spark, [("a",), (None,), ("",)], "key string")
    lookup_df = create_df(spark, [("a", 1), (None, 2)], "key string, value int")
    joined = joins.join_group_columns(df, lookup_df, ["key"])
    assert collect_sorted_rows(joined) == [(None, 2), ("", None), ("a", 1)]
    assert collect_sorted_rows(joins.look_up(df, lookup_df, "key")) == [
        (None, None),
        ("", None),
        ("a", 1),
    ]


def test_histogram_edges_and_degenerate_ranges(spark):
    rows = zip([0, 1, 2, 5, 10], [0.1, 0.3, 0.7, 0.9, 1.1], [7] * 5, [None] * 5)
    df = create_df(spark, rows, "spread int, on_edges double, constant int, absent int")
    bins = to_pandas(distributions.histograms(df, df.columns, 5), ["feature", "bin"])
    assert bins["row_count"].groupby("feature").agg(list).to_dict() == {
        "spread": [2, 1, 1, 0, 1],
        "on_edges": [1, 1, 0, 1, 2],
        "constant": [0, 0, 5, 0, 0],
    }
    assert bins.loc["constant", "lower_edge"].tolist() == pytest.approx(
        [6.5, 6.7, 6.9, 7.1, 7.3]
    )


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    df = create_df(spark, [(x, None) for x in (-3, 1, 2, 3, 6)], "x int, absent int")
    assert collect_sorted_rows(distributions.box_stats(df, df.columns)) == [
        ("absent", 0, *[None] * 7, 0, 0),
        ("x", 5, -3, 1, 1, 2, 3, 6, 6, 1, 0),
    ]
    assert distributions.box_stats(df.limit(0), df.columns).count() == 2


def test_correlation_uses_pairwise_complete_rows(spark):
    rows = [(1, 1, 0.1, 1), (2, None, 0.1, 9), (3, 2, 0.1, 1), (4, 5, 0.1, 1)]
    df = create_df(
        spark, rows, "a int, b int, constant double, flat_with_b int"
    ).repartition(3)
    actual = to_pandas(correlation_matrix(df, df.columns), ["column_a", "column_b"])
    expected = to_pandas(df).corr().stack(future_stack=True).sort_index()
    np.testing.assert_allclose(actual["correlation"], expected)
    assert actual.loc["a", "b"].tolist() == [3, pytest.approx(0.891042), "S"]
    assert pd.isna(actual.loc["b", "flat_with_b"].correlation)
    assert actual.loc["constant", "constant"].strength == ""


def test_correlation_is_numerically_stable_with_large_offsets_and_outliers(spark):
    x, noise = np.random.default_rng(0).normal(size=(2, 300))
    rows = [*zip(1e6 + x, x + noise), (1e15, None), (None, -1e15)]
    df = create_df(spark, rows, "a double, b double").repartition(4)
    actual = to_pandas(
        correlation_matrix(df, df.columns), ["column_a", "column_b"]
    ).correlation
    assert actual["a", "b"] == actual["b", "a"]
    assert actual["a", "b"] == pytest.approx(np.corrcoef(x, x + noise)[0, 1], abs=1e-9)


def test_deduplication_handles_nulls_and_signed_zeros(spark):
    rows = [("b", None, 0.0), ("a", None, -0.0), ("c", "x", 0.0), ("d", "x ", 0.0)]
    df = create_df(spark, rows, "id string, text string, number double")
    assert [
        row[0] for row in collect_sorted_rows(duplicates.deduplicate_rows(df, "id"))
    ] == ["a", "c", "d"]
    assert collect_sorted_rows(
        duplicates.find_duplicate_rows(df, "id").drop("text", "number")
    ) == [
        ("a", 2, "a", False),
        ("b", 2, "a", True),
    ]
    assert collect_sorted_rows(duplicates.count_duplicates(df, "id")) == [
        (4, 3, 1, 1, 2)
    ]


def test_profiles_count_values_and_code_points(spark):
    rows = [("📦é", 0.0), ("📦é", -0.0), (None, math.inf)]
    df = create_df(spark, rows, "text string, number double")
    assert collect_sorted_rows(profile.content_profile(df)) == [
        ("number", 3, 3, 2, None),
        ("text", 3, 2, 1, 4),
    ]
    assert collect_sorted_rows(profile.table_summary(df)) == [
        (1, "text", "string", 2, 1),
        (2, "number", "double", 3, 0),
    ]
    assert profile.split_columns_by_type(df) == (["number"], ["text"])
