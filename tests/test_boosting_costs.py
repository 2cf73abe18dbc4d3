"""Tests for the scan count and partition balance of boosting passes."""

from unittest import mock

import numpy as np
import pytest

from secondcart.ml.examples import TrainingExamples
from secondcart.ml.kernels import boosting


def make_probe(depth, rng):
    nodes = np.arange(2 ** (depth + 1) - 1)
    is_split = nodes < 2**depth - 1
    first_right = np.where(is_split, rng.integers(2, 7, len(nodes)), boosting.NO_BIN)
    left = np.where(is_split, 2 * nodes + 1, nodes)
    tree = boosting.Tree(
        depth, rng.integers(0, 6, len(nodes)), first_right, left, nodes * 0.0
    )
    return boosting.HistogramRequest(
        tree, nodes[~is_split].tolist(), np.sort(rng.permutation(6)[:4])
    )


@pytest.mark.parametrize("rows", [0, 2_000])
def test_batched_histogram_requests_share_one_scan(rows):
    rng = np.random.default_rng(0)
    block = (
        rng.integers(0, 8, (6, rows), np.uint8).tobytes(),
        rng.normal(size=rows).tobytes(),
    )
    probes = [make_probe(depth, rng) for depth in (4, 3, 2, 1, 0)]

    def sum_derivatives(*requests):
        return boosting.derivatives_by_bin(
            1, *block, shape=(6, 8), label_weights=(1, 1.3), trees=[], probes=requests
        )

    unbatched = [
        sum_derivatives(probes[0]),
        *(sum_derivatives(probe)[len(probe.tree.left) :] for probe in probes[1:]),
    ]
    with mock.patch.object(
        boosting, "_histograms", side_effect=boosting._histograms
    ) as histograms_spy:
        np.testing.assert_array_equal(
            sum_derivatives(*probes), np.concatenate(unbatched)
        )
    assert histograms_spy.call_count == 1


def test_binning_rebalances_skewed_partitions(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    ids_df = spark.range(0, 230_000, 1, 1).union(spark.range(230_000, 240_000, 1, 2))
    vectors_df = ids_df.selectExpr("id % 2 AS label", "array(double(id)) AS vector")
    _, blocks_df = TrainingExamples.stored_in(vectors_df, (120_000, 120_000)).binned(4)
    sizes_df = blocks_df.selectExpr("input_file_name() AS file", "length(bins) AS rows")
    rows_per_file = [
        row_count for _, row_count in sizes_df.groupBy("file").sum("rows").collect()
    ]
    assert sum(rows_per_file) == 240_000
    assert rows_per_file == pytest.approx([80_000] * 3, abs=20)
