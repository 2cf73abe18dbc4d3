"""Pipeline stages that impute missing values."""

import functools
import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secondcart.functions.numbers import finite_or_null
from secondcart.limits import IMPUTER_PATTERNS
from secondcart.ml.kernels.imputation import (
    Regression,
    fill,
    largest_changes,
    products_by_pattern,
)
from secondcart.ml.ridge import fit_bayesian_ridge
from secondcart.ml.stages import ColumnStage, HasRowCount, declare_param
from secondcart.operators.quantiles import column_quartiles

MISSING_CATEGORY = "missing"


class CategoryImputer(Transformer, ColumnStage):
    """Replaces nulls in categorical columns with a dedicated category."""

    fillValue = declare_param("fillValue", "the category that stands for null")
    defaults = {"fillValue": MISSING_CATEGORY}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fill_value = F.lit(self.getOrDefault(self.fillValue))
        return dataset.withColumns(
            {
                output_col: F.coalesce(F.col(input_col).cast("string"), fill_value)
                for input_col, output_col in self.column_pairs()
            }
        )


class MedianImputer(Estimator, ColumnStage, HasRowCount):
    """Imputes each numeric column with its exact median, or with 0 if it has no observed values."""

    def _fit(self, dataset: DataFrame) -> Model:
        columns = self.getInputCols()
        quartiles_df = column_quartiles(dataset, columns, self.known_rows())
        medians = {row.feature: row.median for row in quartiles_df.collect()}
        fill_values = [medians.get(column) or 0.0 for column in columns]
        return MedianImputerModel(fillValues=fill_values, **self.column_params())


class MedianImputerModel(Model, ColumnStage):
    """Imputes missing values with the medians fitted by :class:`MedianImputer`."""

    fillValues = declare_param("fillValues", "the value for each column's gaps")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        column_fills = zip(self.column_pairs(), self.getOrDefault(self.fillValues))
        return dataset.withColumns(
            {
                output_col: F.coalesce(finite_or_null(input_col), F.lit(value))
                for (input_col, output_col), value in column_fills
            }
        )


class IterativeImputer(Estimator, ColumnStage):
    """Imputes numeric columns by iteratively regressing each one on the others.

    Missing values are initialized to the column means. Each sweep visits the columns from fewest
    to most missing values, fits a Bayesian ridge regression on the rows where the column was
    observed, and replaces its missing values with the predictions (van Buuren and
    Groothuis-Oudshoorn 2011). A column with no observed values is filled with 0.

    Although the regressions depend on each other, fitting normally takes only two scans: one for
    the cross-product sums, and one to find the sweep at which the imputed values converged.
    """

    maxSweeps = declare_param("maxSweeps", "the most sweeps over the columns")
    tolerance = declare_param(
        "tolerance",
        "stop once no row changes by this share of the largest absolute value",
    )
    defaults = {"maxSweeps": 10, "tolerance": 1e-3}

    def _fit(self, dataset: DataFrame) -> Model:
        values_df = dataset.select(_as_array(self.getInputCols()))
        origin = _estimate_column_centres(values_df, len(self.getInputCols()))
        products = _KeptProducts.if_few(values_df, origin) or _RescannedProducts(
            values_df, origin
        )

        totals = [products.where_observed(target)[-1] for target in range(len(origin))]
        observed = [target for target, total in enumerate(totals) if total[-1]]
        targets = sorted(observed, key=lambda target: -totals[target][-1])

        def fit_mean(target: int) -> np.ndarray:
            return np.append(
                np.zeros(len(origin)), totals[target][target] / totals[target][-1]
            )

        def fit_ridge(target: int) -> np.ndarray:
            return fit_bayesian_ridge(products.where_observed(target), target)

        # Sweep 0 is mean imputation, expressed as intercept-only regressions.
        sweeps = []
        for fit_regression in (
            fit_mean,
            *[fit_ridge] * self.getOrDefault(self.maxSweeps),
        ):
            sweeps.append([])
            for target in targets:
                weights = fit_regression(target)
                products.fill(target, weights)
                sweeps[-1].append((target, weights.tolist()))

        last_sweep = _find_first_converged_sweep(
            values_df, origin, sweeps, self.getOrDefault(self.tolerance)
        )
        regressions = list(itertools.chain.from_iterable(sweeps[: last_sweep + 1]))
        return IterativeImputerModel(
            origin=origin, regressions=regressions, **self.column_params()
        )


class IterativeImputerModel(Model, ColumnStage):
    """Imputes missing values by applying the regressions of :class:`IterativeImputer` in order."""

    origin = declare_param(
        "origin", "the value that the regressions measure each column from"
    )
    regressions = declare_param(
        "regressions", "the target's position and the weights of each"
    )
    is_costly = True

    def _transform(self, dataset: DataFrame) -> DataFrame:
        origin = self.getOrDefault(self.origin)
        regressions = self.getOrDefault(self.regressions)

        @F.arrow_udf("array<double>")
        def impute_missing(rows: pa.Array) -> pa.Array:
            return fill(rows, origin, regressions)

        output_exprs = {
            pair[1]: F.expr(f"_filled[{i}]")
            for i, pair in enumerate(self.column_pairs())
        }
        imputed_df = dataset.withColumn(
            "_filled", impute_missing(_as_array(self.getInputCols()))
        )
        return imputed_df.withColumns(output_exprs).drop("_filled")


def _as_array(columns: Sequence[str]) -> Column:
    return F.expr(f"array({', '.join(f'double(`{name}`)' for name in columns)})").alias(
        "values"
    )


def _estimate_column_centres(rows: DataFrame, width: int) -> list[float]:
    """Estimate column medians. Centring only aids numerical precision, so a few rows suffice."""
    columns = np.array(rows.take(101), dtype=float).reshape(-1, width).T
    finite_values = [column[np.isfinite(column)] for column in columns]
    return [
        float(np.median(column)) if len(column) else 0.0 for column in finite_values
    ]


def _sum_products_by_pattern(
    rows: DataFrame,
    origin: list[float],
    regressions: Sequence[Regression],
    watched: Sequence[int],
) -> DataFrame:
    compute_products = functools.partial(
        products_by_pattern,
        origin=origin,
        regressions=list(regressions),
        watched=list(watched),
    )
    partial_sums_df = rows.mapInArrow(
        compute_products, "pattern string, products array<double>"
    )
    return partial_sums_df.groupBy("pattern").agg(
        Summarizer.sum(array_to_vector("products"))
    )


class _KeptProducts:
    """Cross-product sums per missingness pattern, updated on the driver without rescanning.

    All rows with the same pattern are imputed by the same linear map, so a regression's effect on
    their cross-product sums can be computed from those sums alone.
    """

    def __init__(self, missing_mask: np.ndarray, products: np.ndarray):
        self._missing = missing_mask
        self._products = products

    @classmethod
    def if_few(cls, rows: DataFrame, origin: list[float]) -> "_KeptProducts | None":
        width = len(origin)
        max_patterns = IMPUTER_PATTERNS.of(rows.sparkSession)
        pattern_sums = sorted(
            _sum_products_by_pattern(rows, origin, [], range(width)).take(
                max_patterns + 1
            )
        )
        if len(pattern_sums) > max_patterns:
            return None
        missing_mask = np.array(
            [[digit == "1" for digit in pattern] for pattern, _ in pattern_sums], bool
        )
        products = np.array([sums.toArray() for _, sums in pattern_sums])
        return cls(
            missing_mask.reshape(-1, width), products.reshape(-1, width + 1, width + 1)
        )

    def where_observed(self, target: int) -> np.ndarray:
        return self._products[~self._missing[:, target]].sum(axis=0)

    def fill(self, target: int, weights: np.ndarray) -> None:
        target_missing = self._missing[:, target]
        imputed_products = self._products[target_missing] @ weights
        imputed_products[:, target] = imputed_products @ weights
        self._products[target_missing, target, :] = imputed_products
        self._products[target_missing, :, target] = imputed_products


class _RescannedProducts:
    """Cross-product sums from one scan per regression, when patterns are too many to collect."""

    def __init__(self, rows: DataFrame, origin: list[float]):
        self._rows, self._origin = rows, origin
        self._regressions: list[Regression] = []

    def where_observed(self, target: int) -> np.ndarray:
        sums_df = _sum_products_by_pattern(
            self._rows, self._origin, self._regressions, [target]
        )
        observed = dict(sums_df.collect()).get("0")
        shape = (len(self._origin) + 1,) * 2
        return (
            np.zeros(shape) if observed is None else observed.toArray().reshape(shape)
        )

    def fill(self, target: int, weights: np.ndarray) -> None:
        self._regressions.append((target, weights))


def _find_first_converged_sweep(
    rows: DataFrame,
    origin: list[float],
    sweeps: Sequence[Sequence[Regression]],
    tolerance: float,
) -> int:
    compute_changes = functools.partial(largest_changes, origin=origin, sweeps=sweeps)
    batch_changes_df = rows.mapInArrow(
        compute_changes, "sweep long, change double, size double"
    )
    sweep_maxima = batch_changes_df.groupBy("sweep").max("change", "size").collect()
    converged = [
        sweep
        for sweep, change, scale in sweep_maxima
        if sweep and change < tolerance * scale
    ]
    return min(converged, default=len(sweeps) - 1)
