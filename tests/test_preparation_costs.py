"""Tests for the sort and materialization costs of splitting and preparing training data."""

from unittest import mock

from secondcart.functions.draws import uniform_draw
from secondcart.ml import splits
from secondcart.ml.preparation import ColumnRoles, Stages, TrainingSet
from tests.support import to_pandas, list_scratch_tables


def test_split_sorts_only_rows_near_boundaries(spark):
    df = spark.range(20_000).selectExpr("id", "int(id % 10 = 0) AS buys")
    with mock.patch.object(
        splits, "with_row_number", side_effect=splits.with_row_number
    ) as spy:
        split = splits.stratified_split(df, "id", "buys", folds={"fold": 2})
    assert spy.call_args.args[0].count() < 200

    sorted_pdf = to_pandas(
        split.withColumn("draw", uniform_draw(0, "split", "id")).fillna(0), "draw"
    )
    for label, test_size, fold_size in ((0, 5_400, 6_300), (1, 600, 700)):
        expected = [0] * test_size + [1] * fold_size + [2] * fold_size
        assert sorted_pdf.fold[sorted_pdf.buys == label].tolist() == expected


def test_training_set_materializes_imputed_features_without_raw_columns(spark):
    train_df = spark.range(9).selectExpr("id", "id % 2 AS buys", "nullif(id, 3) AS x")
    existing = list_scratch_tables(spark)
    TrainingSet.prepare(
        train_df, ColumnRoles("id", "buys", ["x"]), Stages(sampler=None)
    )
    (table_path,) = (
        path
        for path in list_scratch_tables(spark) - existing
        if "numeric-rows" in path.name
    )
    assert spark.read.parquet(str(table_path)).columns == [
        "id",
        "buys",
        "_prepared_numeric1:x",
    ]
