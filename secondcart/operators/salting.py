"""Salted lookup joins that distribute hot keys across tasks.

Adaptive query execution can split a skewed partition after the shuffle, but each split then
refetches the entire matching partition of the lookup table. For the largest joins it is cheaper to
detect hot keys first and replicate only their lookup rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondcart.concurrency import map_concurrently
from secondcart.limits import HOT_KEY_ROWS, get_shuffle_partitions
from secondcart.operators.joins import join_group_columns, look_up

# A hot key has at least 1 / _MAX_HOT_KEYS of the rows, which roughly caps the number of hot keys.
_MAX_HOT_KEYS = 200
_SAMPLED_PER_HOT_KEY = 100
_SALTS_PER_PARTITION = 4


@dataclass(frozen=True)
class HotKeys:
    """The values in each key column of a table that have too many rows for a single task."""

    values: Mapping[str, list]
    unique_column: str

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], unique_column: str) -> HotKeys:
        """Detect hot keys by sampling a materialized DataFrame. They affect only load balancing."""
        spark, row_count = df.sparkSession, df.count()
        relative_threshold = row_count / min(
            2 * get_shuffle_partitions(spark), _MAX_HOT_KEYS
        )
        threshold = max(HOT_KEY_ROWS.of(spark), relative_threshold)
        if row_count <= threshold:
            return cls(dict.fromkeys(keys, []), unique_column)
        fraction = min(1.0, _SAMPLED_PER_HOT_KEY / threshold)

        def find_hot_values(key: str) -> list:
            counts = df.select(key).sample(fraction, seed=0).groupBy(key).count()
            return [
                row[0]
                for row in counts.filter(
                    F.col("count") > threshold * fraction
                ).collect()
            ]

        return cls(
            dict(zip(keys, map_concurrently(spark, find_hot_values, keys))),
            unique_column,
        )

    def look_up(
        self, df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
    ) -> DataFrame:
        """Join rows from the sampled table to ``lookup_df`` on ``key``, salting any hot keys."""
        if not self.values[key]:
            return look_up(df, lookup_df, key, how)
        num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
        is_hot = F.col(key).isin(self.values[key]) | F.col(key).isNull()
        row_salt = F.when(
            is_hot, F.pmod(F.hash(self.unique_column), F.lit(num_salts))
        ).otherwise(0)
        all_salts = F.explode(
            F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
        )
        replicated_lookup = lookup_df.filter(F.col(key).isNotNull()).withColumn(
            "_salt", all_salts
        )
        salted = df.withColumn("_salt", row_salt)
        return join_group_columns(salted, replicated_lookup, [key, "_salt"], how).drop(
            "_salt"
        )
