"""Tests for the shuffle, storage and memory costs of training."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from secondcart import limits
from secondcart.ml import examples
from secondcart.ml.classifiers import AdaBoost, BoostedTrees, Logistic, NeuralNetwork
from secondcart.ml.kernels import boosting
from secondcart.ml.kernels.arrays import to_lists
from secondcart.ml.passes import Passes
from secondcart.ml.preparation import Preprocessing, ColumnRoles, Stages, TrainingSet
from secondcart.workspace import materialize, scratch_scope
from tests.support import list_scratch_tables


def make_training_set(spark) -> TrainingSet:
    """Build a 400-row training set with two features and about one in seven labels positive."""
    x, y, noise = np.random.default_rng(0).normal(size=(3, 400))
    table = pa.table(
        {"id": range(400), "buys": (x + noise > 1.5).astype("i4"), "x": x, "y": y}
    )
    df = materialize(spark.createDataFrame(table).coalesce(2), "rows")
    return TrainingSet.prepare(
        df, ColumnRoles("id", "buys", ["x", "y"]), Stages(None, None)
    )


def test_fits_on_same_training_set_reuse_bins(spark, monkeypatch):
    cuts_spy = mock.Mock(side_effect=examples.quantile_cuts)
    monkeypatch.setattr(examples, "quantile_cuts", cuts_spy)
    training_set = make_training_set(spark)
    trees = BoostedTrees(2, max_depth=2)
    with scratch_scope(spark):
        training_set.fit_all(
            {"stumps": AdaBoost(2), "trees": BoostedTrees(1, max_depth=1)}
        )
    model = training_set.fit_classifier(trees)
    assert cuts_spy.call_count == 1
    assert model.getOrDefault("nodes") == trees.fit(training_set.sampled).getOrDefault(
        "nodes"
    )


def test_logistic_fits_share_cache_without_shuffles_or_scratch_writes(
    spark, monkeypatch
):
    training_set = make_training_set(spark)
    blocks_read = []
    original_total = Passes.total
    tables_before = list_scratch_tables(spark)

    def recording_total(passes, term, **kwargs):
        blocks_read.append(passes.blocks)
        assert list_scratch_tables(spark) == tables_before
        return original_total(passes, term, **kwargs)

    monkeypatch.setattr(Passes, "total", recording_total)
    with training_set.sampled_examples.passes() as passes:
        training_set.fit_all({penalty: Logistic(penalty) for penalty in ("l1", "l2")})
        assert passes.blocks.storageLevel.useMemory
    assert blocks_read and all(blocks is passes.blocks for blocks in blocks_read)
    assert (
        "Exchange" not in passes.blocks._jdf.queryExecution().executedPlan().toString()
    )
    assert not passes.blocks.storageLevel.useMemory


def test_oversampling_materializes_each_row_once(spark):
    tables_before = list_scratch_tables(spark)
    training_set = make_training_set(spark)
    paths = [
        str(path)
        for path in list_scratch_tables(spark) - tables_before
        if "vectors" in path.name
    ]
    assert spark.read.parquet(*paths).count() == training_set.sampled.count() > 600


@pytest.mark.parametrize(("rows", "tasks"), [(1_000, 2), (10**6, 5), (10**9, 12)])
def test_pass_task_count_scales_with_row_count(spark, rows, tasks):
    passes = Passes.of(spark.range(12, numPartitions=12), rows)
    blocks_by_task = passes.total(
        lambda id: np.eye(12)[TaskContext.get().partitionId()]
    )
    assert (np.count_nonzero(blocks_by_task), blocks_by_task.sum()) == (tasks, 12)


def test_pass_limits_blocks_per_arrow_batch(spark, monkeypatch):
    def compute_max_batch_size(batches, term):
        yield pa.record_batch({"sums": [np.float64(max(map(len, batches))).tobytes()]})

    monkeypatch.setattr("secondcart.ml.passes.add_up", compute_max_batch_size)
    blocks_df = spark.range(40, numPartitions=1).selectExpr(
        "binary(repeat('x', 1048576)) AS cells"
    )
    assert Passes(blocks_df, 1).total(len)[0] <= 5


def test_small_batches_are_packed_into_blocks_of_bounded_size():
    batch = pa.record_batch(
        {"label": [0, 0, 0, 1] * 250, "vector": to_lists(np.ones((1_000, 1)))}
    )
    blocks = pa.Table.from_batches(
        boosting.pack_bins([batch] * 100, [[0.0]])
    ).to_pylist()
    sizes = [(block["label"], len(block["bins"])) for block in blocks]
    assert sizes == [(0, 30_000), (0, 30_000), (0, 15_000), (1, 25_000)]


@pytest.mark.parametrize(("depth", "rows"), [(1, 5_000), (1, 20), (9, 5_000)])
def test_histograms_match_row_by_row_reference(depth, rows):
    rng = np.random.default_rng(depth)
    nodes = np.arange(2 ** (depth + 1) - 1)
    is_split = nodes < 2**depth - 1
    block = rng.integers(0, 8, (3, rows), np.uint8)
    first_right = np.where(is_split, rng.integers(2, 7, len(nodes)), boosting.NO_BIN)
    left = np.where(is_split, 2 * nodes + 1, nodes)
    tree = boosting.Tree(
        depth, rng.integers(0, 3, len(nodes)), first_right, left, nodes * 0.0
    )
    counts = np.zeros((3, len(nodes), 8))
    for row in block.T:
        node = 0
        while is_split[node]:
            node = left[node] + (row[tree.feature[node]] >= first_right[node])
        counts[range(3), node, row] += 1

    request = boosting.HistogramRequest(
        tree, nodes[~is_split][1:].tolist(), np.arange(3)
    )
    actual = boosting.derivatives_by_bin(
        0,
        block.tobytes(),
        shape=(3, 8),
        label_weights=(1, 1),
        trees=[],
        probes=[request],
    )
    expected = np.append(counts[0].sum(axis=1), counts[:, request.nodes])
    np.testing.assert_array_equal(actual, np.outer(expected, [0.5, 0.25]))


@pytest.mark.parametrize("hidden_layers", [(6,), (4, 3, 5), ()])
def test_network_weights_on_packed_rows_match_mllib(spark, configure, hidden_layers):
    x = np.random.default_rng(0).normal(size=(700, 3))
    table = pa.table(
        {"label": (x[:, 0] * x[:, 1] > x[:, 2]).astype("i4"), "vector": to_lists(x)}
    )
    vectors_df = spark.createDataFrame(table)
    network = NeuralNetwork(hidden_layers, max_iterations=6)
    train_df = examples.prepare_training_rows(
        vectors_df, examples.count_labels(vectors_df)
    )
    expected = network.fit(train_df)
    configure(
        {
            limits.NETWORK_PACKED_ROWS: 700,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 99,
        }
    )
    with mock.patch.object(
        Passes, "total", autospec=True, side_effect=Passes.total
    ) as total_spy:
        np.testing.assert_allclose(
            network.fit(train_df).weights, expected.weights, atol=1e-9
        )
    assert total_spy.call_count > 6


@pytest.mark.parametrize(("cores", "tasks"), [(6, 12), (12, 12), (32, 32), (100, 40)])
def test_large_pass_task_count_scales_with_core_count(spark, monkeypatch, cores, tasks):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
    assert Passes.of(spark.range(40, numPartitions=40), 10**9).tasks == tasks


def test_quantile_cuts_match_percentiles_of_exploded_vectors(spark):
    vectors_df = spark.range(0, 5_000, 1, 1).selectExpr(
        "array(randn(1), id % 3, 7D) AS vector"
    )
    by_feature = vectors_df.selectExpr("posexplode(vector)").groupBy("pos")
    expected = by_feature.agg(
        F.percentile_approx("col", [0.25, 0.5, 0.75, 1.0], 40)
    ).collect()
    assert examples.quantile_cuts(vectors_df, 3, 4) == [
        cuts for _, cuts in sorted(expected)
    ]


def test_rows_are_packed_eagerly_before_first_pass(spark, monkeypatch):
    pack_calls = spark.sparkContext.accumulator(0)
    original_pack = examples.pack_vectors

    def counting_pack(batches):
        pack_calls.add(1)
        return original_pack(batches)

    monkeypatch.setattr(examples, "pack_vectors", counting_pack)
    vectors_df = spark.range(0, 10, 1, 2).selectExpr(
        "id % 2 AS label", "array(double(id)) AS vector"
    )
    with examples.TrainingExamples.stored_in(vectors_df, (5, 5)).passes() as passes:
        assert pack_calls.value == 2
        assert passes.total(lambda **block: np.ones(1)).tolist() == [4]
        assert pack_calls.value == 2


def test_imputed_rows_are_materialized_without_intermediate_columns(spark):
    train_df = spark.range(9).selectExpr("id", "nullif(id, 3) AS x")
    tables_before = list_scratch_tables(spark)
    Preprocessing.fit(train_df, ColumnRoles("id", "buys", ["x"]), Stages())
    (table_path,) = (
        path
        for path in list_scratch_tables(spark) - tables_before
        if "numeric-rows" in path.name
    )
    assert spark.read.parquet(str(table_path)).columns == [
        "id",
        "x",
        "_prepared_numeric1:x",
    ]
