"""Training data with precomputed label counts and deterministic, data-dependent partitioning."""

from __future__ import annotations

import functools
import math
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import copy_context

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondcart.limits import TRAINING_TASK_ROWS
from secondcart.ml.kernels.boosting import deal_blocks, join_pieces, pack_bins
from secondcart.ml.kernels.logistic import pack_vectors
from secondcart.ml.passes import Passes
from secondcart.workspace import materialize

_LABEL_COUNTS_KEY = "label_counts"

# The scheduling overhead of one task is roughly the time it takes to scan this many rows.
_TASK_COST_IN_ROWS = 768

# Binned rows are repartitioned evenly once there are enough for several tasks of this size.
_REPARTITION_THRESHOLD_ROWS = 100_000


def count_labels(dataset: DataFrame) -> tuple[int, int]:
    """Scan the dataset and count the rows with ``label`` 0 and 1."""
    return tuple(
        dataset.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
    )


def label_counts(dataset: DataFrame) -> tuple[int, int]:
    """Return the counts set by :func:`with_label_counts`, falling back to :func:`count_labels`."""
    return tuple(
        dataset.schema["label"].metadata.get(_LABEL_COUNTS_KEY) or count_labels(dataset)
    )


def with_label_counts(dataset: DataFrame, counts: tuple[int, int]) -> DataFrame:
    """Mark ``label`` as binary and store the per-label row counts in its column metadata."""
    binary_attr = {"type": "nominal", "num_vals": 2}
    return dataset.withMetadata(
        "label", {_LABEL_COUNTS_KEY: list(counts), "ml_attr": binary_attr}
    )


def choose_training_partitions(dataset: DataFrame, rows: int) -> int:
    """Choose the number of partitions for an iterative fit over ``rows`` rows.

    Each pass pays for scheduling every task plus scanning one partition, so the optimum grows with
    the square root of the row count. Cluster size is ignored, so a seeded fit produces the same
    model on any cluster.
    """
    optimal_partitions = math.ceil(math.sqrt(rows / _TASK_COST_IN_ROWS))
    return max(
        2,
        optimal_partitions,
        math.ceil(rows / TRAINING_TASK_ROWS.of(dataset.sparkSession)),
    )


def prepare_training_rows(vectors_df: DataFrame, counts: tuple[int, int]) -> DataFrame:
    """Partition and sort materialized rows by hash, and convert ``vector`` to ``features``."""
    training_df = _repartition_by_hash(vectors_df, counts).select(
        "label", array_to_vector("vector").alias("features")
    )
    return with_label_counts(training_df, counts)


def _repartition_by_hash(vectors_df: DataFrame, counts: tuple[int, int]) -> DataFrame:
    row_hash = F.xxhash64("label", "vector")
    num_partitions = choose_training_partitions(vectors_df, sum(counts))
    return vectors_df.repartition(num_partitions, row_hash).sortWithinPartitions(
        row_hash
    )


def to_labelled_vectors(dataset: DataFrame) -> DataFrame:
    """Select ``label`` and convert ``features`` to the array column ``vector``."""
    return dataset.select("label", vector_to_array("features").alias("vector"))


def quantile_cuts(rows: DataFrame, width: int, bins: int) -> list[list[float]]:
    """Return ``bins`` evenly spaced approximate quantiles per feature, ending at its maximum."""
    percentiles = [i / bins for i in range(1, bins + 1)]
    features = (F.col("vector")[i] for i in range(width))
    return list(
        rows.select(
            [F.percentile_approx(x, percentiles, 10 * bins) for x in features]
        ).first()
    )


def build_binned_blocks(
    vectors_df: DataFrame, cuts: list[list[float]], rows: int
) -> DataFrame:
    """Bin rows and pack them into blocks, rebalancing large inputs to avoid straggler tasks."""
    schema = "label long, bins binary"
    num_cores = vectors_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(math.ceil(rows / _REPARTITION_THRESHOLD_ROWS), num_cores)
    if num_partitions <= 2:
        return vectors_df.mapInArrow(functools.partial(pack_bins, cuts=cuts), schema)
    split_blocks = functools.partial(deal_blocks, cuts=cuts, tasks=num_partitions)
    chunks_df = vectors_df.mapInArrow(
        split_blocks, f"task int, {schema}"
    ).repartitionById(num_partitions, "task")
    return chunks_df.mapInArrow(functools.partial(join_pieces, width=len(cuts)), schema)


class TrainingExamples:
    """Training data, its label counts, and the packed representations shared between fits.

    ``rows`` has the columns ``label`` and ``features``. ``vectors`` holds the same data as
    ``label`` and ``vector`` in arbitrary order, which avoids a shuffle for plain aggregations.
    ``ordered`` is ``vectors`` in the order of ``rows``, which avoids a round trip through MLlib
    vectors.
    """

    def __init__(
        self,
        rows: DataFrame,
        counts: tuple[int, int],
        vectors_df: DataFrame,
        ordered_df: DataFrame,
    ):
        self.rows = rows
        self.counts = counts
        self.vectors = vectors_df
        self.ordered = ordered_df
        # Shared tables belong to the training data's scratch scope, not to that of the first fit.
        self._scope = copy_context()
        self._lock = threading.Lock()
        self._binned: dict[int, tuple[list[list[float]], DataFrame]] = {}
        self._cached: Passes | None = None
        self._readers = 0

    @classmethod
    def of(cls, dataset: DataFrame) -> TrainingExamples:
        """Create examples from a DataFrame with ``label`` and ``features`` columns."""
        vectors_df = to_labelled_vectors(dataset)
        return cls(dataset, label_counts(dataset), vectors_df, vectors_df)

    @classmethod
    def stored_in(
        cls, vectors_df: DataFrame, counts: tuple[int, int]
    ) -> TrainingExamples:
        """Create examples from a materialized DataFrame with ``label`` and ``vector`` columns."""
        vectors_df = vectors_df.select("label", "vector")
        return cls(
            prepare_training_rows(vectors_df, counts),
            counts,
            vectors_df,
            _repartition_by_hash(vectors_df, counts),
        )

    @functools.cached_property
    def width(self) -> int:
        """The number of features."""
        return len(self.vectors.first().vector)

    def binned(self, bins: int) -> tuple[list[list[float]], DataFrame]:
        """Return the :func:`quantile_cuts` and materialized binned blocks, cached per bin count."""
        with self._lock:
            if bins not in self._binned:
                cuts = quantile_cuts(self.ordered, self.width, bins)
                blocks_df = build_binned_blocks(self.vectors, cuts, sum(self.counts))
                self._binned[bins] = cuts, self._scope.run(
                    materialize, blocks_df, "training-bins"
                )
            return self._binned[bins]

    @contextmanager
    def passes(self) -> Iterator[Passes]:
        """Yield :class:`Passes` over packed feature blocks, cached while any fit is using them.

        If an executor is lost, its partitions are recomputed from the materialized rows.
        """
        with self._lock:
            if not self._readers:
                schema = "label long, width long, cells binary"
                blocks_df = self.vectors.mapInArrow(pack_vectors, schema).persist()
                # Cache eagerly: packing during the first pass would keep two Python workers per core.
                blocks_df.count()
                self._cached = Passes.of(blocks_df, sum(self.counts))
            self._readers += 1
        try:
            yield self._cached
        finally:
            with self._lock:
                self._readers -= 1
                if not self._readers:
                    self._cached.blocks.unpersist()

    def label_weights(
        self, class_weight: str, positive_weight: float = 1.0
    ) -> tuple[float, float]:
        """Return the sample weight per label. Balanced weights give each label half the total."""
        if not any(self.counts):
            raise ValueError("a classifier needs at least one training row")
        weights = [1.0, 1.0]
        if class_weight == "balanced":
            weights = [sum(self.counts) / (2 * max(count, 1)) for count in self.counts]
        return weights[0], weights[1] * positive_weight
