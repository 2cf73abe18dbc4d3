"""Repeated aggregation passes over packed training rows, each summing to a bounded-size array."""

import functools
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructType

from secondcart.ml.kernels.sums import add_up, unpack
from secondcart.session import with_defaults

_SUMS_SCHEMA = StructType().add("sums", BinaryType())

# Launching a Python task takes at least as long as aggregating this many packed rows.
_TASK_COST_IN_ROWS = 200_000

# Each block holds thousands of rows, so Spark's record limit alone allows very large Arrow batches.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 1024 * 1024)}


@dataclass(frozen=True)
class Passes:
    """Aggregates a DataFrame of ``blocks`` of training rows using ``tasks`` tasks.

    Partial sums are combined by tree aggregation, with at most about ``fan_in`` inputs per merge.
    """

    blocks: DataFrame
    tasks: int
    fan_in: int = 16

    @classmethod
    def of(cls, blocks: DataFrame, row_count: int) -> "Passes":
        """Create passes over materialized or cached ``blocks``, with tasks capped by ``row_count``.

        Tasks that would only queue for a core are not worth an extra stage to merge their sums.
        """
        max_tasks = max(2, math.ceil(row_count / _TASK_COST_IN_ROWS))
        num_tasks = max(1, min(blocks.rdd.getNumPartitions(), max_tasks))
        if num_tasks > cls.fan_in:
            num_cores = blocks.sparkSession.sparkContext.defaultParallelism
            num_tasks = min(num_tasks, max(cls.fan_in // num_cores, 1) * num_cores)
        return cls(blocks, num_tasks)

    def total(self, term: Callable[..., np.ndarray], **kwargs) -> np.ndarray:
        """Call ``term`` with each block's columns and ``kwargs``, and return the flattened sum."""
        num_tasks = self.tasks
        sums_df = _compute_partition_sums(
            self.blocks.coalesce(num_tasks), functools.partial(term, **kwargs)
        )
        while num_tasks > self.fan_in:
            num_tasks = math.ceil(num_tasks / self.fan_in)
            sums_df = _compute_partition_sums(sums_df.repartition(num_tasks), unpack)
        with with_defaults(self.blocks.sparkSession, _SMALL_BATCH_CONF):
            return sum(unpack(row.sums) for row in sums_df.collect())


def _compute_partition_sums(
    df: DataFrame, term: Callable[..., np.ndarray]
) -> DataFrame:
    return df.mapInArrow(functools.partial(add_up, term=term), _SUMS_SCHEMA)
