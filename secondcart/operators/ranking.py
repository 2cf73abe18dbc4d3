"""Row numbers and running totals for groups of any size.

A plain window sends an entire group to one task. These operators first partition the sort order
into ranges of roughly equal size and run the window within each range. A group's total from
preceding ranges is then added from an offset table with at most one row per range.

The input is scanned several times, so it should be materialized first.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from secondcart.limits import SLICE_ROWS, get_shuffle_partitions
from secondcart.operators.joins import join_group_columns

RANGE_ID = "_slice"

_MAX_RANGES = 16_384
_RANGES_PER_PARTITION = 4
_SAMPLES_PER_RANGE = 32
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class RangePartitioning:
    """A sort order split into ``count`` ranges; ``number`` is the non-decreasing range id."""

    count: int
    number: Column


def build_range_partitioning(
    df: DataFrame,
    order: Sequence[Column | str],
    rows_per_range: int | None = None,
    rows: int | None = None,
) -> RangePartitioning:
    """Partition ``df`` by ascending ``order`` into ranges with roughly equal row counts.

    Boundaries come from a bounded sample. They affect only load balancing, never results, and are
    embedded in the plan as literals so that retried tasks use the same values.
    ``rows_per_range`` overrides the session limit, for unusually wide or expensive rows.
    ``rows`` is the row count of ``df``, if known.
    """
    spark = df.sparkSession
    rows = df.count() if rows is None else rows
    target_ranges = math.ceil(rows / (rows_per_range or SLICE_ROWS.of(spark)))
    num_ranges = max(
        1,
        min(
            target_ranges,
            get_shuffle_partitions(spark) * _RANGES_PER_PARTITION,
            _MAX_RANGES,
        ),
    )

    sort_columns = [
        F.col(column) if isinstance(column, str) else column for column in order
    ]
    sort_key = F.struct(
        *(column.alias(f"part{i}") for i, column in enumerate(sort_columns))
    )
    keys = df.select(sort_key.alias("key"))
    boundaries_json = (
        _boundaries_as_json(keys, rows, num_ranges) if num_ranges > 1 else "[]"
    )
    boundaries = F.from_json(
        F.lit(boundaries_json),
        ArrayType(keys.schema["key"].dataType),
        _LOSSLESS_JSON_OPTIONS,
    )
    strides = F.lit([1 << bit for bit in reversed(range(num_ranges.bit_length()))])

    def find_range_id(row_key: Column) -> Column:
        def binary_search_step(index: Column, stride: Column) -> Column:
            can_advance = F.get(boundaries, index + stride - 1) <= row_key
            return F.when(can_advance, index + stride).otherwise(index)

        return F.aggregate(strides, F.lit(0), binary_search_step)

    # Wrap the key in an array so it is evaluated once per row, not once per binary search step.
    return RangePartitioning(
        num_ranges, F.transform(F.array(sort_key), find_range_id)[0]
    )


def _boundaries_as_json(keys: DataFrame, rows: int, num_ranges: int) -> str:
    sample = keys.sample(min(1.0, num_ranges * _SAMPLES_PER_RANGE / rows), seed=0)
    sorted_sample = sample.agg(F.sort_array(F.collect_list("key")).alias("keys"))
    boundaries = F.transform(
        F.sequence(F.lit(1), F.lit(num_ranges - 1)),
        lambda i: F.get("keys", (i / num_ranges * F.size("keys")).cast("int")),
    )
    return sorted_sample.select(F.to_json(boundaries, _LOSSLESS_JSON_OPTIONS)).first()[
        0
    ]


def with_preceding_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group running total for each entry in ``measures``, excluding the current row.

    ``order`` is ascending with nulls first, and must be unique within each group.
    """
    partitioning = build_range_partitioning(df, [*keys, *order])
    with_range_id = df.withColumn(RANGE_ID, partitioning.number)
    preceding = (Window.unboundedPreceding, -1)
    range_window = (
        Window.partitionBy(*keys, RANGE_ID).orderBy(*order).rowsBetween(*preceding)
    )
    totals = with_range_id.withColumns(
        {
            name: F.coalesce(F.sum(value).over(range_window), F.lit(0))
            for name, value in measures.items()
        }
    )
    if partitioning.count == 1:
        return totals.drop(RANGE_ID)

    offset_names = {name: f"_carried_{name}" for name in measures}
    group_window = Window.partitionBy(*keys).orderBy(RANGE_ID)
    # Each boundary splits at most one group, so there are fewer than _MAX_RANGES offset rows.
    offsets = (
        with_range_id.groupBy(*keys, RANGE_ID)
        .agg(*(F.sum(value).alias(name) for name, value in measures.items()))
        .withColumns(
            {
                offset_names[name]: F.sum(name).over(
                    group_window.rowsBetween(*preceding)
                )
                for name in measures
            }
        )
        .withColumn("_continues", F.row_number().over(group_window) > 1)
        .filter("_continues")
        .select(*keys, RANGE_ID, *offset_names.values())
    )
    return (
        join_group_columns(totals, F.broadcast(offsets), [*keys, RANGE_ID])
        .withColumns(
            {
                name: F.col(name) + F.coalesce(offset_names[name], F.lit(0))
                for name in measures
            }
        )
        .drop(RANGE_ID, *offset_names.values())
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], output: str
) -> DataFrame:
    """Add a 1-based row number per group. See :func:`with_preceding_totals` for ``order``."""
    indexed = with_preceding_totals(df, keys, order, {output: F.lit(1)})
    return indexed.withColumn(output, F.col(output) + 1)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    output: str,
) -> DataFrame:
    """Return the top ``k`` rows per group with 1-based row numbers, in one scan.

    Spark applies the limit within each input partition before the shuffle, so a skewed group
    shuffles at most ``k`` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(output, row_number).filter(F.col(output) <= k)
