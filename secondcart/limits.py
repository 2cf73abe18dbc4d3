"""Size limits that control how work is partitioned into tasks.

Each can be overridden in the Spark configuration. None affects the result of an exact computation.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    """A positive integer limit read from the Spark session configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in ``spark``, or the default if unset."""
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, not {value}")
        return value


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


# Join keys with at most this many rows are never salted.
HOT_KEY_ROWS = ConfigLimit("spark.secondcart.joins.hotKeyRows", 100_000)

# Above this row count, ordered data is split into slices before a window function is applied.
SLICE_ROWS = ConfigLimit("spark.secondcart.ranking.sliceRows", 50_000)

# Maximum values per group that one task may sort to compute an exact quantile.
QUANTILE_BUFFER_VALUES = ConfigLimit("spark.secondcart.quantiles.bufferValues", 100_000)

# Maximum null patterns whose moments the iterative imputer may hold in memory.
IMPUTER_PATTERNS = ConfigLimit("spark.secondcart.imputer.patterns", 4_096)

# Nearest-neighbour search: target points per cell, maximum child cells per split, and maximum
# points or queries one task handles for a cell before that cell is distributed across tasks.
CELL_POINTS = ConfigLimit("spark.secondcart.neighbours.cellPoints", 4_096)
CELL_FANOUT = ConfigLimit("spark.secondcart.neighbours.fanout", 1_024)
TILE_ROWS = ConfigLimit("spark.secondcart.neighbours.tileRows", 32_768)

# Maximum synthetic rows that one task generates from a single source row.
COPIES_PER_TASK = ConfigLimit("spark.secondcart.oversampling.copiesPerTask", 10_000)

# Maximum measured size of a lookup table for an explicit broadcast.
BROADCAST_BYTES = ConfigLimit("spark.secondcart.broadcastBytes", 16 * 1024 * 1024)

# Maximum training rows per task in an iterative fit.
TRAINING_TASK_ROWS = ConfigLimit("spark.secondcart.training.taskRows", 500_000)

# Minimum training rows at which neural network gradients are aggregated over packed blocks.
NETWORK_PACKED_ROWS = ConfigLimit("spark.secondcart.network.packedRows", 100_000)
