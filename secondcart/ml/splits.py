"""Exact stratified train/test splits and cross-validation folds."""

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from secondcart.functions.draws import uniform_draw
from secondcart.operators.ranking import with_row_number

SUBSET = "subset"
TEST_FRACTION = 0.3

# Random sort keys are counted in this many equal-width buckets, so only a few buckets need sorting.
_NUM_BUCKETS = 1_024


def allocate_test_counts(
    label_rows: Mapping[int, int], test_share: float
) -> dict[int, int]:
    """Return the number of test rows for each label.

    The total is ``test_share`` of all rows, rounded up. It is allocated proportionally using the
    largest remainder method, with ties going to the smaller label.
    """
    if not 0 <= test_share < 1:
        raise ValueError(f"test_share must be at least 0 and below 1, not {test_share}")
    row_count = sum(label_rows.values())
    test_count = math.ceil(Fraction(str(test_share)) * row_count)
    quotas = {
        label: divmod(test_count * count, row_count)
        for label, count in label_rows.items()
    }
    unallocated = test_count - sum(base_count for base_count, _ in quotas.values())
    rounded_up = sorted(quotas, key=lambda label: (-quotas[label][1], label))[
        :unallocated
    ]
    return {
        label: base_count + (label in rounded_up)
        for label, (base_count, _) in quotas.items()
    }


def stratified_split(
    df: DataFrame,
    id_column: str,
    label: str,
    test_share: float = TEST_FRACTION,
    seed: int = 0,
    folds: Mapping[str, int] | None = None,
) -> DataFrame:
    """Assign each row of a materialized DataFrame to ``train`` or ``test`` in column ``subset``.

    ``label_rows`` and ``label_test_rows`` hold the total and test row counts for the row's label.
    ``folds`` maps column names to fold counts. For each entry, every label's training rows are
    split into that many folds, numbered from 1, whose sizes differ by at most one.

    Rows are ordered within each label by a hash of their id, and subsets and folds are contiguous
    ranges of that order, so the result depends only on ids, labels and seed. Rows are assigned by
    comparing them with a few collected boundary rows, which avoids shuffling the full table.
    """
    label_rows = dict(df.groupBy(label).count().take(3))
    if not set(label_rows) <= {0, 1}:
        raise ValueError(f"{label} must be 0 or 1 in every row")
    test_counts, folds = allocate_test_counts(label_rows, test_share), folds or {}
    order = _ShuffledOrder(id_column, label, seed, label_rows, test_counts)
    fold_starts = {
        name: [Fraction(fold, n) for fold in range(n)] for name, n in folds.items()
    }
    boundary_flags = order.reached(df, {Fraction(0)}.union(*fold_starts.values()))
    return df.withColumns(
        {
            SUBSET: F.when(boundary_flags[Fraction(0)] == 1, "train").otherwise("test"),
            "label_rows": order.by_label(label_rows, "long"),
            "label_test_rows": order.by_label(test_counts, "long"),
            **{
                name: F.nullifzero(sum(map(boundary_flags.get, fold_starts[name])))
                for name in folds
            },
        }
    )


@dataclass(frozen=True)
class _ShuffledOrder:
    """A pseudo-random row order per label, with ``held_out`` test rows before the training rows."""

    id_column: str
    label: str
    seed: int
    rows: Mapping[int, int]
    held_out: Mapping[int, int]

    def by_label(self, values: Mapping[int, Column | int], data_type: str) -> Column:
        cases = [
            F.when(F.col(self.label) == label, value) for label, value in values.items()
        ]
        return F.coalesce(*cases, F.lit(None)).cast(data_type)

    def _position(self, label: int, fraction: Fraction) -> int:
        train_count = self.rows[label] - self.held_out[label]
        return self.held_out[label] + math.floor(fraction * train_count) + 1

    def reached(self, df: DataFrame, shares: set[Fraction]) -> dict[Fraction, Column]:
        """Return 0/1 flags for rows that come after each fraction of their label's training rows."""
        sort_key = uniform_draw(self.seed, "split", self.id_column)
        positions = {
            (label, self._position(label, fraction))
            for label in self.rows
            for fraction in shares
        }
        keys_df = df.select(self.label, sort_key, self.id_column).toDF(
            "label", "draw", "id"
        )
        boundaries = _get_rows_at_positions(keys_df, positions)

        def is_at_or_after(row: Row) -> Column:
            return (sort_key > row.draw) | (
                (sort_key == row.draw) & (F.col(self.id_column) >= row.id)
            )

        def build_boundary_flag(fraction: Fraction) -> Column:
            conditions = {
                label: is_at_or_after(boundary)
                for (label, position), boundary in boundaries.items()
                if position == self._position(label, fraction)
            }
            return F.coalesce(self.by_label(conditions, "int"), F.lit(0))

        return {fraction: build_boundary_flag(fraction) for fraction in shares}


def _get_rows_at_positions(
    df: DataFrame, positions: set[tuple[int, int]]
) -> dict[tuple[int, int], Row]:
    """Return the row, if any, at each (label, 1-based position), ordered by ``draw`` and ``id``."""
    bucketed_df = df.withColumn("band", F.floor(F.col("draw") * _NUM_BUCKETS))
    targets, offsets = {}, Counter()
    for label, bucket, row_count in sorted(
        bucketed_df.groupBy("label", "band").count().collect()
    ):
        for target_label, position in positions:
            if target_label == label and 0 < position - offsets[label] <= row_count:
                targets[label, bucket, position - offsets[label]] = label, position
        offsets[label] += row_count

    candidates_df = bucketed_df.filter(
        F.col("band").isin([bucket for _, bucket, _ in targets])
    )
    ranked_df = with_row_number(
        candidates_df, ["label", "band"], ["draw", "id"], "place"
    )
    rows = ranked_df.filter(
        F.col("place").isin([rank for *_, rank in targets])
    ).collect()
    return {
        targets[key]: row
        for row in rows
        if (key := (row.label, row.band, row.place)) in targets
    }


def get_train_rows(split_df: DataFrame) -> DataFrame:
    """Return the training rows of a split."""
    return split_df.filter(F.col(SUBSET) == "train")


def get_test_rows(split_df: DataFrame) -> DataFrame:
    """Return the test rows of a split, which are held out for final evaluation."""
    return split_df.filter(F.col(SUBSET) == "test")
