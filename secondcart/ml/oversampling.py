"""Balance binary classes by generating synthetic minority class samples.

Each synthetic sample is a linear interpolation between a minority row and one of its nearest
minority neighbours. The samplers differ only in how many samples they generate per minority row.
"""

from __future__ import annotations

import math
from abc import abstractmethod
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondcart.concurrency import run_concurrently
from secondcart.functions.draws import uniform_draw
from secondcart.limits import COPIES_PER_TASK, get_shuffle_partitions
from secondcart.ml.examples import label_counts
from secondcart.ml.neighbours import nearest_neighbours
from secondcart.ml.stages import Stage, declare_param
from secondcart.operators.ranking import with_row_number
from secondcart.workspace import materialize


@dataclass(frozen=True)
class MinorityClass:
    """The minority class of a table with ``id``, ``label`` and ``vector``; label 1 on a tie."""

    table: DataFrame
    label: int
    size: int
    shortfall: int

    @classmethod
    def of(cls, df: DataFrame) -> MinorityClass:
        """Identify the minority class from the label counts of a materialized DataFrame."""
        negatives, positives = label_counts(df)
        return cls(
            df,
            int(positives <= negatives),
            min(negatives, positives),
            abs(negatives - positives),
        )

    @property
    def rows(self) -> DataFrame:
        """The rows of the minority class."""
        return self.table.filter(F.col("label") == self.label)

    def neighbours(self, k: int, exact: bool, same_label: bool) -> DataFrame:
        """Find each minority row's ``k`` nearest other rows, optionally within its own class."""
        candidates = self.rows if same_label else self.table
        sizes = self.size, self.size if same_label else 2 * self.size + self.shortfall
        return nearest_neighbours(
            self.rows, candidates, k, exact=exact, skip_self=True, sizes=sizes
        )


class _Oversampler(Transformer, Stage):
    """Appends synthetic rows to a materialized DataFrame with ``id``, ``label`` and ``vector``.

    Original rows have ``copy_no`` 0. Synthetic rows have their source row's id, a 1-based
    ``copy_no``, and the neighbour (``partner_id``) and weight (``blend``) used to interpolate them.
    """

    neighbours = declare_param("neighbours", "how many nearest rows are considered")
    exact = declare_param("exact", "whether the neighbour search is exact")
    seed = declare_param("seed", "the seed for drawing partners and blends")
    defaults = {"neighbours": 5, "exact": False, "seed": 42}

    @abstractmethod
    def _quotas(self, minority: MinorityClass) -> DataFrame:
        """Return the number of samples to generate (``copies``) for each minority row ``id``."""

    def _nearest(self, minority: MinorityClass, same_label: bool) -> DataFrame:
        k = self.getOrDefault(self.neighbours)
        exact = self.getOrDefault(self.exact)
        return minority.neighbours(k, exact, same_label)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        original_df = dataset.select(
            "id",
            F.lit(0).alias("copy_no"),
            F.lit(None).cast(dataset.schema["id"].dataType).alias("partner_id"),
            F.lit(None).cast("double").alias("blend"),
            "vector",
            "label",
        )
        minority = MinorityClass.of(dataset)
        if minority.size < 2 or not minority.shortfall:
            return original_df
        sample_counts_df, source_df = run_concurrently(
            dataset.sparkSession,
            lambda: self._quotas(minority),
            lambda: self._origins(minority),
        )
        selected_df = source_df.join(sample_counts_df.filter(F.col("copies") > 0), "id")
        return original_df.unionByName(
            self._blend(_replicate_rows(selected_df, minority.shortfall))
        )

    def added_rows(self, dataset: DataFrame) -> DataFrame:
        """Return only the synthetic rows, for callers that already have the original rows."""
        return self.transform(dataset).filter(F.col("copy_no") > 0)

    def _origins(self, minority: MinorityClass) -> DataFrame:
        """Return minority rows with their nearest neighbours' ids and vectors in ``partners``."""
        vectors_df = minority.rows.selectExpr("id AS neighbour_id", "vector")
        neighbour = F.struct("neighbour_rank", "neighbour_id", "vector")
        neighbours_df = (
            self._nearest(minority, same_label=True)
            .join(vectors_df, "neighbour_id")
            .groupBy("id")
            .agg(F.sort_array(F.collect_list(neighbour)).alias("partners"))
        )
        return materialize(
            minority.rows.join(neighbours_df, "id"), "oversampling-origins"
        )

    def _blend(self, replicated_df: DataFrame) -> DataFrame:
        seed = self.getOrDefault(self.seed)
        neighbour_index = uniform_draw(seed, "partner", "id", "copy_no") * F.size(
            "partners"
        )
        paired_df = replicated_df.withColumns(
            {
                "partner": F.get("partners", neighbour_index.cast("int")),
                "blend": uniform_draw(seed, "blend", "id", "copy_no"),
            }
        )
        interpolated = F.zip_with(
            "vector", "partner.vector", lambda x, y: x + F.col("blend") * (y - x)
        )
        partner_id = F.col("partner.neighbour_id").alias("partner_id")
        return paired_df.select(
            "id", "copy_no", partner_id, "blend", interpolated.alias("vector"), "label"
        )


def _replicate_rows(df: DataFrame, total_copies: int) -> DataFrame:
    """Replicate each row ``copies`` times, in batches so that one row can span many partitions."""
    spark = df.sparkSession
    batch_size = COPIES_PER_TASK.of(spark)
    num_partitions = min(
        math.ceil(total_copies / batch_size), get_shuffle_partitions(spark)
    )
    start = F.col("first_copy")
    copies = F.col("copies").cast("int")
    return (
        df.withColumn(
            "first_copy", F.explode(F.sequence(F.lit(1), copies, F.lit(batch_size)))
        )
        .repartition(num_partitions, "id", "first_copy")
        .withColumn(
            "copy_no",
            F.explode(F.sequence(start, F.least(start + (batch_size - 1), copies))),
        )
    )


class Adasyn(_Oversampler):
    """ADASYN: generates more samples near the majority class (He et al. 2008).

    Each row's sample count is proportional to its number of majority class neighbours. Counts are
    rounded half to even, so the classes are only approximately balanced.
    """

    def _quotas(self, minority: MinorityClass) -> DataFrame:
        is_majority = F.col("neighbour_label") != minority.label
        grouped = self._nearest(minority, same_label=False).groupBy("id")
        counts_df = materialize(
            grouped.agg(F.count_if(is_majority).alias("rivals")), "rival-counts"
        )
        total = counts_df.agg(F.sum("rivals")).first()[0] or 1
        copies_by_majority_count = [
            round(Fraction(minority.shortfall * count, total))
            for count in range(self.getOrDefault(self.neighbours) + 1)
        ]
        copies = F.get(F.lit(copies_by_majority_count), F.col("rivals").cast("int"))
        return counts_df.select("id", copies.alias("copies"))


class Smote(_Oversampler):
    """SMOTE: oversamples minority rows evenly to balance the classes exactly (Chawla et al. 2002).

    Any remainder goes to the rows with the smallest ids, one extra sample each.
    """

    def _quotas(self, minority: MinorityClass) -> DataFrame:
        copies_per_row, remainder = divmod(minority.shortfall, minority.size)
        ranked_df = with_row_number(minority.rows.select("id"), [], ["id"], "position")
        copies = copies_per_row + (F.col("position") <= remainder).cast("long")
        return ranked_df.select("id", copies.alias("copies"))
