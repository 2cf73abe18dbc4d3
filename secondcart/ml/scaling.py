"""Pipeline stages for casting and scaling numeric columns."""

from pyspark.ml import Estimator, Model, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondcart.ml.stages import ColumnStage, HasRowCount, declare_param
from secondcart.operators.quantiles import column_quartiles, approx_quartiles


class AsDoubles(Transformer, ColumnStage):
    """Casts numeric columns to doubles, replacing NaN and infinite values with null."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {
                output_col: F.expr(
                    f"IF(abs(double(`{name}`)) < double('inf'), double(`{name}`), NULL)"
                )
                for name, output_col in self.column_pairs()
            }
        )


class QuartileScaler(Estimator, ColumnStage, HasRowCount):
    """Subtracts each column's median and divides by its interquartile range, or by 1 if that is 0.

    Both statistics are robust to outliers. Unlike MLlib's ``RobustScaler``, this computes exact
    interpolated quartiles, unless ``rankError`` allows approximation, and it preserves nulls.
    """

    rankError = declare_param(
        "rankError", "allowed error in a quartile's rank; 0 for exact quartiles"
    )
    defaults = {"rankError": 0.0}

    def _fit(self, dataset: DataFrame) -> Model:
        columns = self.getInputCols()
        rank_error = self.getOrDefault(self.rankError)
        if rank_error:
            quartiles_df = approx_quartiles(dataset, columns, rank_error)
        else:
            quartiles_df = column_quartiles(dataset, columns, self.known_rows())
        column_stats = {
            row.feature: (row.median, row.q3 - row.q1 or 1.0)
            for row in quartiles_df.collect()
            if row.median is not None
        }
        centres, spreads = zip(
            *(column_stats.get(column, (0.0, 1.0)) for column in columns)
        )
        return QuartileScalerModel(
            centres=centres, spreads=spreads, **self.column_params()
        )


class QuartileScalerModel(Model, ColumnStage):
    """Scales columns by the medians and interquartile ranges fitted by :class:`QuartileScaler`."""

    centres = declare_param("centres", "the value subtracted from each column")
    spreads = declare_param("spreads", "the divisor of each column")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        centres = self.getOrDefault(self.centres)
        spreads = self.getOrDefault(self.spreads)
        return dataset.withColumns(
            {
                output_col: F.expr(f"(`{name}` - {centre!r}D) / {spread!r}D")
                for (name, output_col), centre, spread in zip(
                    self.column_pairs(), centres, spreads
                )
            }
        )
