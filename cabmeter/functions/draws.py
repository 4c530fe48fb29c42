"""Deterministic, seeded random values derived from a row's key.

``rand`` and ``randomSplit`` depend on partitioning, which changes with the size of the cluster.
Hashing a key instead makes the values reproducible across task retries, recomputation and reruns.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, shiftrightunsigned, xxhash64

_FRACTION_BITS = 53


def uniform(key: Column, seed: int, salt: str) -> Column:
    """Return a uniform value in [0, 1). Different salts give independent values, even with the same seed."""
    key_hash = xxhash64(key, lit(f"{salt}:{seed}"))
    return shiftrightunsigned(key_hash, 64 - _FRACTION_BITS) / float(2**_FRACTION_BITS)


def value_key(columns: Sequence[str]) -> Column:
    """Return a null-safe hash key of the columns. Rows with equal values get the same key."""
    # xxhash64 skips nulls, so add null flags to distinguish (null, 7) from (7, null).
    return xxhash64(*columns, *(isnull(name) for name in columns))


def position_key() -> Column:
    """Return a hash key of a row's Parquet file and row index. Duplicate rows get distinct keys."""
    return xxhash64("_metadata.file_name", "_metadata.file_size", "_metadata.row_index")
