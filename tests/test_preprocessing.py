"""Tests for imputers, the scaler, encoders and splits against their reference definitions."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from secondcart import limits
from secondcart.ml import encoding
from secondcart.ml.encoding import (
    FrequencyEncoder,
    OrderedTargetEncoder,
    OrderedTargetEncoderModel,
)
from secondcart.ml.imputation import (
    CategoryImputer,
    IterativeImputer,
    IterativeImputerModel,
    MedianImputer,
)
from secondcart.ml.scaling import QuartileScaler
from secondcart.ml.splits import allocate_test_counts, stratified_split
from secondcart.workspace import materialize
from tests.brute_force import impute_row_by_row
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    to_pandas,
    collect_sorted_rows,
    create_df,
)


def make_numeric_table(spark, values):
    columns = [f"x{i}" for i in range(values.shape[1])]
    rows = [
        (i, *(None if math.isnan(x) else x for x in row))
        for i, row in enumerate(values)
    ]
    schema = ", ".join(["id int", *(f"{name} double" for name in columns)])
    return (
        materialize(create_df(spark, rows, schema).repartition(3), "numbers"),
        columns,
    )


@pytest.fixture(scope="module")
def gappy():
    """Correlated train/test columns on different scales; column 0 has NaNs only in test rows."""
    rng = np.random.default_rng(5)
    values = rng.normal(size=(360, 2)) @ rng.normal(size=(2, 4))
    values = (values + 0.3 * rng.normal(size=values.shape)) * [1, 50, 0.1, 3] + [
        2021,
        0,
        0,
        9,
    ]
    missing_mask = rng.random(values.shape) < 0.2
    missing_mask[:300, 0] = False
    values[missing_mask] = np.nan
    return values[:300], np.vstack([values[300:], [np.nan] * 4])


@pytest.mark.parametrize(
    ("patterns", "tolerance"), [(4096, 1e-3), (4096, 1e-9), (1, 1e-3)]
)
def test_iterative_imputer_matches_reference(
    spark, configure, gappy, patterns, tolerance
):
    configure({limits.IMPUTER_PATTERNS: patterns})
    (train_df, columns), (test_df, _) = (
        make_numeric_table(spark, values) for values in gappy
    )
    model = IterativeImputer(inputCols=columns, tolerance=tolerance).fit(train_df)
    for df, raw, expected in zip(
        (train_df, test_df), gappy, impute_row_by_row(*gappy, tolerance)
    ):
        imputed = to_pandas(model.transform(df), "id").to_numpy()
        np.testing.assert_array_equal(imputed[~np.isnan(raw)], raw[~np.isnan(raw)])
        assert (np.abs(imputed - expected) / np.nanstd(gappy[0], axis=0)).max() < 0.005


def test_iterative_imputer_handles_degenerate_columns_and_reloads(spark, tmp_path):
    x = np.arange(20.0)
    values = np.column_stack([x, 2 * x, 2 * x, [7.0] * 20, [np.nan] * 20])
    values[3, 0] = values[5, 3] = np.nan
    df, columns = make_numeric_table(spark, values)
    IterativeImputer(inputCols=columns).fit(df).save(str(tmp_path / "imputer"))
    model = IterativeImputerModel.load(str(tmp_path / "imputer"))
    imputed = to_pandas(model.transform(df), "id")
    assert (imputed.x0[3], imputed.x3[5]) == pytest.approx((3, 7), abs=1e-3)
    assert (imputed.x4 == 0).all()


def test_stages_fit_on_empty_input(spark):
    empty_df = create_df(spark, [], "id int, x double, text string, label int")
    for stage in (
        IterativeImputer(inputCols=["x", "id"]),
        QuartileScaler(inputCols=["x"]),
        OrderedTargetEncoder(inputCols=["text"], orderCol="id"),
    ):
        assert stage.fit(empty_df).transform(empty_df).collect() == []


def test_constant_and_median_imputers(spark):
    rows = [(1, None, 1.0), (2, "", 2.0), (3, " ", None), (4, "missing", math.nan)]
    df = create_df(spark, rows, "id int, text string, x double")
    imputed = MedianImputer(inputCols=["x"]).fit(df).transform(df)
    assert collect_sorted_rows(
        CategoryImputer(inputCols=["text"]).transform(imputed)
    ) == [
        (1, "missing", 1.0),
        (2, "", 2.0),
        (3, " ", 1.5),
        (4, "missing", 1.5),
    ]


def test_scaler_interpolates_quartiles_and_preserves_nulls(spark):
    df = create_df(spark, zip([None, 1, 2, 3, 10], [4, 4, 4, 4, 9]), "x int, flat int")
    scaled = collect_sorted_rows(
        QuartileScaler(inputCols=df.columns).fit(df).transform(df)
    )
    assert scaled == [(None, 0), (-0.5, 0), (-0.5 / 3, 0), (0.5 / 3, 0), (2.5, 5)]
    approx_model = QuartileScaler(inputCols=["x"], rankError=0.001).fit(df)
    assert approx_model.getOrDefault("centres")[0] in (2, 3)


@pytest.fixture(scope="module")
def categories(spark):
    rows = zip(range(8), "aabaabca", [1, 0, 0, 1, 0, 1, 0, 1])
    return create_df(spark, rows, "id int, text string, label int")


def test_training_rows_are_encoded_from_preceding_rows(categories):
    model = OrderedTargetEncoder(inputCols=["text"], orderCol="id").fit(categories)
    encoded = to_pandas(model.transform_training(categories), "id").text
    assert encoded.tolist() == [0.5, 0.75, 0.5, 0.5, 0.625, 0.25, 0.5, 0.5]


def test_new_rows_are_encoded_from_stored_statistics(spark, categories, tmp_path):
    encoder = OrderedTargetEncoder(inputCols=["text"], orderCol="id")
    encoder.fit(categories).save(f"{tmp_path}/codes")
    model = OrderedTargetEncoderModel.load(f"{tmp_path}/codes")
    new_df = create_df(
        spark, enumerate(["a", "b", "c", "A", None]), "id int, text string"
    )
    assert to_pandas(model.transform(new_df), "id").text.tolist() == [
        3.5 / 6,
        0.5,
        0.5,
        0.5,
        0.5,
    ]
    frequencies = FrequencyEncoder(inputCols=["text"]).fit(categories).transform(new_df)
    assert to_pandas(frequencies, "id").text.tolist() == [5 / 8, 2 / 8, 1 / 8, 0, 0]


def test_large_encoding_table_broadcasts_only_hot_categories(
    spark, configure, monkeypatch
):
    texts = ["hot"] * 800 + [None, "cold"] * 50
    df = materialize(
        create_df(spark, zip(texts), "text string").repartition(8), "texts"
    )
    model = FrequencyEncoder(inputCols=["text"], outputCols=["code"]).fit(df)
    expected = model.transform(df).toArrow()

    monkeypatch.setattr(encoding, "_HOT_CATEGORIES", 1)
    configure({limits.BROADCAST_BYTES: 1, "spark.sql.autoBroadcastJoinThreshold": -1})
    configure({"spark.sql.adaptive.enabled": "false"})
    encoded = model.transform(df)
    assert_same_rows(encoded, expected)
    plan = get_executed_plan(encoded)
    assert (
        plan.count("BroadcastExchange")
        == plan.count("TakeOrderedAndProject(limit=1,")
        == 1
    )
    assert (
        to_pandas(encoded.groupBy(F.spark_partition_id()).count())["count"].max() < 500
    )


def test_range_partitioned_ordered_encoding_matches_pandas(spark, configure):
    rng = np.random.default_rng(6)
    pdf = pd.DataFrame(
        {
            "id": [f"{i:04d}" for i in range(1500)],
            "hot": rng.choice(["common", "rare", None], 1500, p=[0.9, 0.05, 0.05]),
            "wide": [None if x < 30 else str(x) for x in rng.integers(0, 400, 1500)],
            "label": rng.integers(0, 2, 1500),
        }
    )
    df = create_df(
        spark, pdf.to_numpy(), "id string, hot string, wide string, label int"
    )
    configure({limits.SLICE_ROWS: 100})
    model = OrderedTargetEncoder(inputCols=["hot", "wide"], orderCol="id").fit(df)
    encoded = to_pandas(model.transform_training(df.repartition(4)), "id")
    for column in ("hot", "wide"):
        groups = pdf.label.groupby(pdf[column].fillna("null"))
        expected = (groups.cumsum() - pdf.label + pdf.label.mean()) / (
            groups.cumcount() + 1
        )
        np.testing.assert_allclose(encoded[column], expected)


@pytest.mark.parametrize(
    ("rows", "share", "expected"),
    [
        ({0: 7, 1: 3}, 0.3, {0: 2, 1: 1}),
        ({0: 5, 1: 5}, 0.3, {0: 2, 1: 1}),
        ({0: 99, 1: 1}, 0.07, {0: 7, 1: 0}),
        ({1: 1}, 0.3, {1: 1}),
        ({}, 0.3, {}),
    ],
)
def test_holdout_counts_are_allocated_by_largest_remainder(rows, share, expected):
    assert allocate_test_counts(rows, share) == expected


def test_split_is_exact_deterministic_and_independent_of_row_order(spark, configure):
    df = spark.range(2003).selectExpr("string(id) AS id", "int(id % 10 = 0) AS label")
    split = stratified_split(df, "id", "label", folds={"three": 3, "five": 5}).toArrow()
    pdf = split.to_pandas()
    test_pdf = pdf[pdf.subset == "test"]
    assert test_pdf.label.value_counts().to_dict() == {0: 541, 1: 60}
    assert test_pdf[["three", "five"]].isna().all(axis=None)
    assert abs(test_pdf.id.astype(int).mean() - 1001) < 60
    for fold_column, num_folds in (("three", 3), ("five", 5)):
        sizes = pdf.groupby(["label", fold_column]).size().unstack()
        assert sizes.columns.tolist() == list(range(1, num_folds + 1))
        assert (sizes.max(axis=1) - sizes.min(axis=1)).max() <= 1

    reseeded = to_pandas(
        stratified_split(df, "id", "label", seed=1).where("subset = 'test'")
    )
    assert 120 < len(set(reseeded.id) & set(test_pdf.id)) < 240
    configure({limits.SLICE_ROWS: 100})
    repartitioned = stratified_split(
        df.repartition(5), "id", "label", folds={"three": 3, "five": 5}
    )
    assert_same_rows(repartitioned, split)


def test_split_requires_binary_labels(spark):
    with pytest.raises(ValueError, match="must be 0 or 1"):
        stratified_split(spark.range(5).selectExpr("id", "id AS label"), "id", "label")
