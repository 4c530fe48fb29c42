"""Lookup joins and upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    concat_ws,
    count,
    lit,
    max_by,
    octet_length,
    struct,
)

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 64 * 2**20

# Spark estimates a table's size from its files. Up to this size, it is safe to broadcast even when decompressed.
PLAINLY_SMALL_BYTES = 2 * 2**20


def broadcast_if_small(lookup: DataFrame, known_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint if the lookup is small enough, to avoid shuffling the other side of the join.

    The size is measured unless Spark's estimate is at most ``PLAINLY_SMALL_BYTES`` or the caller passes
    ``known_rows``, which assumes narrow rows. A larger lookup is returned without a hint and uses a shuffle join,
    where adaptive query execution splits skewed partitions.
    """
    if known_rows is None and _estimate_size_bytes(lookup) <= PLAINLY_SMALL_BYTES:
        return broadcast(lookup)
    row_count, size_bytes = (
        _measure_size(lookup) if known_rows is None else (known_rows, 0)
    )
    return (
        broadcast(lookup)
        if row_count <= MAX_BROADCAST_ROWS and size_bytes <= MAX_BROADCAST_BYTES
        else lookup
    )


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by ``explain("cost")``, without triggering a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _measure_size(lookup: DataFrame) -> tuple[int, int]:
    string_cols = [name for name, dtype in lookup.dtypes if dtype == "string"]
    row_bytes = 8 * len(lookup.columns) + octet_length(concat_ws("", *string_cols))
    row_count, size_bytes = lookup.agg(count("*"), F.sum(row_bytes)).first()
    return row_count, size_bytes or 0


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the row with the highest ``order`` per key, dropping that column. Null is a valid key.

    Uses an aggregate rather than a window, so a hot key is reduced to one row per task before the shuffle.
    """
    output_cols = [name for name in rows.columns if name != order]
    values = struct(*(name for name in output_cols if name not in keys))
    latest = rows.groupBy(*keys).agg(max_by(values, order).alias("latest"))
    return latest.select(*keys, "latest.*").select(*output_cols)


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``updates`` into ``target``, replacing rows with matching keys and inserting the rest."""
    combined = target.withColumn("is_change", lit(False)).unionByName(
        updates.withColumn("is_change", lit(True))
    )
    return latest_per_key(combined, keys, "is_change")
