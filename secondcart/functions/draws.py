"""Deterministic pseudo-random values derived from a hash of the row key.

Unlike ``rand()``, they are stable across repartitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def uniform_draw(seed: int, salt: str, *key_columns: Column | str) -> Column:
    """Return a uniform value in [0, 1). Different salts produce independent draws."""
    row_hash = F.xxhash64(F.lit(f"{salt}/{seed}"), *key_columns)
    return F.shiftrightunsigned(row_hash, 64 - _MANTISSA_BITS) / float(
        2**_MANTISSA_BITS
    )
