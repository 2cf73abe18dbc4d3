"""Pipeline stages that encode each categorical column as a single numeric column."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasLabelCol
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from secondcart.limits import BROADCAST_BYTES, get_shuffle_partitions
from secondcart.ml.stages import ColumnStage, HasRowCount, TableStage, declare_param
from secondcart.operators.joins import union_all
from secondcart.operators.ranking import RANGE_ID, build_range_partitioning
from secondcart.operators.reshape import unpivot_text
from secondcart.workspace import materialize

_BYTES_PER_ENTRY = 64
_HOT_CATEGORIES = 1_000
_HOT_CATEGORY_BYTES = 1_000
_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)
_COUNT_COLUMNS = ("_positives", "_rows")


def _compute_category_statistics(
    dataset: DataFrame, columns: Sequence[str], label: Column
) -> tuple[DataFrame, list[Row]]:
    """Materialize ``rows`` and ``positives`` per category, and collect the totals per column."""
    cells = unpivot_text(dataset.withColumn("_label", label), columns, keep=["_label"])
    counts = cells.groupBy("feature", "value").agg(
        F.count("*").alias("rows"), F.sum("_label").alias("positives")
    )
    statistics = materialize(
        counts.sortWithinPartitions("feature"), "category-statistics"
    )
    totals = statistics.groupBy("feature").agg(
        F.sum("rows").alias("rows"),
        F.sum("positives").alias("positives"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0)) + _BYTES_PER_ENTRY).alias(
            "bytes"
        ),
    )
    return statistics, totals.collect()


class CategoryCodes(Model, TableStage, ColumnStage):
    """Maps each category to its ``code`` in a lookup table, or to a fallback if it has none.

    A column's codes are broadcast if their measured size is within the limit. Otherwise only the
    hot keys are broadcast, and their rows are salted to avoid skew in the shuffle join that
    resolves the remaining categories.
    """

    fallback = declare_param("fallback", "the code of a category that the table lacks")
    tableBytes = declare_param("tableBytes", "the measured size of each column's codes")
    defaults = {"fallback": None}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        sizes = self.getOrDefault(self.tableBytes)
        limit = BROADCAST_BYTES.of(dataset.sparkSession)
        fallback = F.lit(self.getOrDefault(self.fallback)).cast("double")
        encoded, temp_cols = {}, []
        for i, (column, output) in enumerate(self.column_pairs()):
            codes = self.table.filter(F.col("feature") == column)
            common_col = f"_common_{i}"
            rare_col = f"_rare_{i}"
            temp_cols += [common_col, rare_col]
            if sizes.get(column, 0) <= limit:
                dataset = _join_category_codes(
                    dataset, column, F.broadcast(codes), common_col
                )
                encoded[output] = F.coalesce(f"{common_col}.code", fallback)
                continue
            broadcastable = codes.filter(
                f"(octet_length(value) > {_HOT_CATEGORY_BYTES}) IS NOT TRUE"
            )
            hot_codes = broadcastable.orderBy(F.desc("rows"), "value").limit(
                _HOT_CATEGORIES
            )
            dataset = _join_category_codes(
                dataset, column, F.broadcast(hot_codes), common_col
            )
            salt = F.when(F.col(common_col).isNull(), 0).otherwise(
                F.spark_partition_id() + 1
            )
            dataset = _join_category_codes(dataset, column, codes, rare_col, salt)
            encoded[output] = F.coalesce(
                f"{common_col}.code", f"{rare_col}.code", fallback
            )
        return dataset.withColumns(encoded).drop(*temp_cols)


def _join_category_codes(
    dataset: DataFrame,
    column: str,
    codes: DataFrame,
    output: str,
    salt: Column | None = None,
) -> DataFrame:
    """Left join each category's ``value`` and ``code``. Rows with nonzero ``salt`` never match."""
    left_key = F.expr(f"string(`{column}`)")
    right_key = F.col("value")
    if salt is not None:
        left_key = F.struct(left_key.alias("value"), salt.alias("salt"))
        right_key = F.struct(right_key, F.lit(0).alias("salt"))
    lookup = codes.select(
        right_key.alias("_entry"), F.struct("value", "code").alias(output)
    )
    keyed = dataset.withColumn("_wanted", left_key)
    return keyed.join(lookup, F.expr("_wanted <=> _entry"), "left").drop(
        "_wanted", "_entry"
    )


class FrequencyEncoder(Estimator, ColumnStage):
    """Encodes a category as its relative frequency in the training data, or 0 if unseen."""

    def _fit(self, dataset: DataFrame) -> Model:
        statistics, totals = _compute_category_statistics(
            dataset, self.getInputCols(), F.lit(0)
        )
        frequency = F.col("rows") / (totals[0].rows if totals else 1)
        return CategoryCodes(
            statistics.withColumn("code", frequency).drop("positives"),
            fallback=0.0,
            tableBytes={total.feature: total.bytes for total in totals},
            **self.column_params(),
        )


class _TargetEncoderParams(ColumnStage, HasLabelCol, HasRowCount):
    orderCol = declare_param(
        "orderCol", "a unique column that orders the training rows"
    )
    priorWeight = declare_param(
        "priorWeight", "how many rows the overall mean label counts for"
    )


class OrderedTargetEncoder(Estimator, _TargetEncoderParams):
    """Encodes a category as its mean label, smoothed towards the global mean.

    Each training row is encoded from preceding rows only, to prevent target leakage
    (Prokhorenkova et al. 2018). Other rows are encoded from all training rows.
    """

    defaults = {"priorWeight": 1.0}

    def _fit(self, dataset: DataFrame) -> Model:
        label = self.getLabelCol()
        weight = self.getOrDefault(self.priorWeight)
        statistics, totals = _compute_category_statistics(
            dataset, self.getInputCols(), F.col(label)
        )
        prior = totals[0].positives / totals[0].rows if totals else None
        # A category seen only once would leak that row's label, so it falls back to the prior.
        smoothed = _smoothed_mean(F.col("positives"), F.col("rows"), prior, weight)
        return OrderedTargetEncoderModel(
            statistics.withColumn("code", F.when(F.col("rows") > 1, smoothed)),
            fallback=prior,
            tableBytes={total.feature: total.bytes for total in totals},
            labelCol=label,
            orderCol=self.getOrDefault(self.orderCol),
            priorWeight=weight,
            rowCount=self.known_rows(),
            **self.column_params(),
        )


def _smoothed_mean(
    positives: Column, rows: Column, prior: float | None, weight: float
) -> Column:
    return (positives + F.lit(prior).cast("double") * weight) / (rows + weight)


class OrderedTargetEncoderModel(CategoryCodes, _TargetEncoderParams):
    """Encodes new rows with ``transform``, and the training rows with ``transform_training``."""

    def transform_training(self, dataset: DataFrame) -> DataFrame:
        """Encode each row of the materialized training table using only the preceding rows.

        A skewed category can contain nearly all rows, so the data is range-partitioned by the order
        column. Each range gets one carry-in row per category, holding that category's totals from
        preceding ranges. All columns are then encoded by a single window after one shuffle by range.
        """
        columns = self.getInputCols()
        order_col = self.getOrDefault(self.orderCol)
        partitioning = build_range_partitioning(
            dataset, [order_col], rows=self.known_rows()
        )
        label = F.col(self.getLabelCol())
        temp_cols = {
            RANGE_ID: partitioning.number,
            "_rows": F.lit(1),
            "_positives": label,
        }
        cells = unpivot_text(
            dataset.withColumns(temp_cols), columns, keep=[order_col, *temp_cols]
        )
        if partitioning.count > 1:
            cells = union_all([cells, _sum_preceding_slices(cells)])

        # Carry-in rows have a null order value, so they sort first.
        category_window = Window.partitionBy("value", "feature", RANGE_ID)
        window = category_window.orderBy(order_col).rowsBetween(*_PRECEDING_ROWS_FRAME)
        positives, rows = (
            F.coalesce(F.sum(name).over(window), F.lit(0)) for name in _COUNT_COLUMNS
        )
        prior = self.getOrDefault(self.fallback)
        weight = self.getOrDefault(self.priorWeight)
        pivot_sql = ", ".join(
            f"max(IF(feature = {name!r}, _code, NULL))" for name in columns
        )
        codes = (
            cells.repartitionById(
                get_shuffle_partitions(dataset.sparkSession), RANGE_ID
            )
            .withColumn("_code", _smoothed_mean(positives, rows, prior, weight))
            .groupBy(RANGE_ID, F.col(order_col).alias("_row"))
            .agg(F.expr(f"array({pivot_sql}) AS _codes"))
        )
        outputs = {
            pair[1]: F.expr(f"_codes[{i}]")
            for i, pair in enumerate(self.column_pairs())
        }
        encoded = dataset.join(
            codes, F.col(order_col) == F.col("_row"), "left"
        ).withColumns(outputs)
        return encoded.drop(*codes.columns)


def _sum_preceding_slices(cells: DataFrame) -> DataFrame:
    """For each category and range, sum the positive and row counts over all preceding ranges."""
    window = (
        Window.partitionBy("feature", "value")
        .orderBy(RANGE_ID)
        .rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    return (
        cells.groupBy("feature", "value", RANGE_ID)
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .withColumns({name: F.sum(name).over(window) for name in _COUNT_COLUMNS})
        .filter(F.col("_rows").isNotNull())
    )
