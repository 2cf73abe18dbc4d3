"""Pearson correlation using pairwise-complete observations."""

import itertools
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from secondcart.operators.reshape import small_table

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Exclusive lower bounds on the absolute coefficient for strong, moderate and weak correlation.
_STRENGTH_THRESHOLDS = {"S": 0.75, "M": 0.5, "W": 0.25}

_SIDE_MOMENTS = ("mean", "squares", "low", "high")
_MOMENTS = (
    "rows",
    "products",
    *(f"{name}_{side}" for name in _SIDE_MOMENTS for side in "ab"),
)


def correlation_strength(correlation: Column) -> Column:
    """Label a coefficient ``S``, ``M`` or ``W``, or with an empty string if negligible or null."""
    # Round to 12 decimals so floating-point error cannot push a coefficient over a threshold.
    magnitude = F.round(F.abs(correlation), 12)
    labels = [
        F.when(magnitude > threshold, label)
        for label, threshold in _STRENGTH_THRESHOLDS.items()
    ]
    return F.coalesce(*labels, F.lit(""))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``pair_count``, ``correlation`` and ``strength`` for each ordered pair of columns.

    The coefficient is null if either column is constant over the pair's rows. Each task aggregates
    its rows by null pattern, with one matrix product per pattern, and emits one row per pair.
    """
    values = df.select(*(F.col(f"`{name}`").cast("double") for name in columns))
    schema = ", ".join(["pair long", *(f"{name} double" for name in _MOMENTS)])
    row_count = F.col("rows")
    pair_window = Window.partitionBy("pair")

    def mean_delta(side: str) -> Column:
        mean = F.col(f"mean_{side}")
        return mean - F.sum(row_count * mean).over(pair_window) / F.sum(row_count).over(
            pair_window
        )

    def pool_moment(moment: str, left_delta: str, right_delta: str) -> Column:
        return F.sum(F.col(moment) + row_count * F.col(left_delta) * F.col(right_delta))

    denominator = F.sqrt(pool_moment("squares_a", "a", "a")) * F.sqrt(
        pool_moment("squares_b", "b", "b")
    )
    pearson = F.try_divide(pool_moment("products", "a", "b"), denominator)
    clamped = F.greatest(F.least(pearson, F.lit(1.0)), F.lit(-1.0))
    has_variance = (F.min("low_a") < F.max("high_a")) & (
        F.min("low_b") < F.max("high_b")
    )
    correlations = (
        values.mapInArrow(_moments_by_pair, schema)
        .withColumns({side: mean_delta(side) for side in "ab"})
        .groupBy("pair")
        .agg(
            F.sum(row_count).alias("pair_count"),
            F.when(has_variance, clamped).alias("correlation"),
        )
    )

    pairs = (
        (a, b, min(i, j) * len(columns) + max(i, j))
        for (i, a), (j, b) in itertools.product(enumerate(columns), repeat=2)
    )
    pairs_df = small_table(
        df.sparkSession, pairs, "column_a string, column_b string, pair long"
    )
    return pairs_df.join(correlations, "pair", "left").select(
        "column_a",
        "column_b",
        F.coalesce("pair_count", F.lit(0)).cast("long").alias("pair_count"),
        "correlation",
        correlation_strength(F.col("correlation")).alias("strength"),
    )


class _PairMoments:
    """Running pairwise moments. Entry ``[a, b]`` describes column a where b is also non-null."""

    def __init__(self, width: int):
        self.rows, self.products, self.mean, self.squares = np.zeros((4, width, width))
        self.low = np.full((width, width), np.inf)
        self.high = np.full((width, width), -np.inf)

    def add(self, values: np.ndarray, non_null_mask: np.ndarray) -> None:
        """Update the moments with rows sharing ``non_null_mask`` (Chan, Golub and LeVeque 1979)."""
        pairs = np.ix_(non_null_mask, non_null_mask)
        values = values[:, non_null_mask]
        mean = values.mean(axis=0)
        prev_count = self.rows[pairs]
        products = (values - mean).T @ (values - mean)
        delta = mean[:, None] - self.mean[pairs]
        weight = len(values) / (prev_count + len(values))
        self.rows[pairs] += len(values)
        self.mean[pairs] += weight * delta
        self.products[pairs] += products + prev_count * weight * delta * delta.T
        self.squares[pairs] += (
            products.diagonal()[:, None] + prev_count * weight * delta**2
        )
        self.low[pairs] = np.minimum(self.low[pairs], values.min(axis=0)[:, None])
        self.high[pairs] = np.maximum(self.high[pairs], values.max(axis=0)[:, None])


def _moments_by_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    moments = None
    for batch in batches:
        moments = moments or _PairMoments(batch.num_columns)
        values = batch.to_tensor(null_to_nan=True).to_numpy()
        values = values[np.lexsort(np.packbits(np.isnan(values), axis=1).T)]
        pattern_boundaries = (
            np.flatnonzero(np.diff(np.isnan(values), axis=0).any(axis=1)) + 1
        )
        for pattern_rows in np.split(values, pattern_boundaries):
            moments.add(pattern_rows, ~np.isnan(pattern_rows[0]))
    if moments:
        sides = (getattr(moments, name) for name in _SIDE_MOMENTS)
        matrices = [
            moments.rows,
            moments.products,
            *(m for side in sides for m in (side, side.T)),
        ]
        pair_ids = np.flatnonzero(np.triu(moments.rows))
        columns = [pair_ids, *(matrix.ravel()[pair_ids] for matrix in matrices)]
        yield pa.record_batch(columns, ["pair", *_MOMENTS])
