"""Seeded random ranking within groups of any size."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, count, pmod, struct, to_json, xxhash64

from cabmeter.operators.joins import broadcast_if_small
from cabmeter.operators.ranks import with_group_rank
from cabmeter.schemas import quoted
from cabmeter.sources.scratch import materialize

# A bucket won't reach this multiple of its target size by chance, only when many rows share the same ``draw``.
_SKEW_THRESHOLD = 8


def choose_bucket_size(total_rows: int) -> int:
    """Choose a bucket size that keeps both rows per bucket and bucket count near the square root of the row count."""
    return math.isqrt(total_rows) + 1


def shuffled_ranks(df: DataFrame, total_rows: int) -> DataFrame:
    """Apply ``with_group_rank`` in the pseudo-random order given by the ``draw`` column, breaking ties by ``row``.

    The order depends only on the values, not on file layout or partitioning. Any number of rows may share a
    ``draw`` value or be exact duplicates.
    """
    bucket_size = choose_bucket_size(total_rows)
    order_by = ["draw", xxhash64(to_json("row"))]
    bucket_counts = df.groupBy("group").agg(
        ceil(count("*") / bucket_size).alias("bucket")
    )
    joined = df.join(
        broadcast_if_small(materialize(bucket_counts, "bucket-counts")), "group"
    )
    return with_group_rank(
        joined.withColumn("bucket", pmod("draw", "bucket")),
        order_by,
        crowd=_SKEW_THRESHOLD * bucket_size,
    )


def pack_row_struct(df: DataFrame, *excluded_cols: str) -> Column:
    """Pack all columns except ``excluded_cols`` into a ``row`` struct to avoid name clashes with temporary columns."""
    return struct(
        *(quoted(name) for name in df.columns if name.lower() not in excluded_cols)
    ).alias("row")
