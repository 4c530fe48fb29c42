"""Exact ranks within groups of any size.

A window function sends a whole group to one task. To avoid that, each group is split into ordered buckets: cumulative
bucket sizes give each bucket's rank offset, and the window ranks rows within a single bucket. Buckets skewed by a hot
key or by many equal rows are range-partitioned into sub-buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from cabmeter.operators.joins import broadcast_if_small
from cabmeter.sources.files import child
from cabmeter.sources.scratch import materialize, create_temp_folder
from cabmeter.sources.tables import write_table

SKEW_THRESHOLD = 2**20

_BUCKET_KEYS = ["group", "bucket"]
_SUB_BUCKET_KEYS = [*_BUCKET_KEYS, "bucket_stretch"]


def with_group_rank(
    df: DataFrame, order_by: Sequence[Column | str], crowd: int = SKEW_THRESHOLD
) -> DataFrame:
    """Add a zero-based ``rank`` and ``group_size``. Requires non-null ``group`` and ``bucket`` columns.

    Within a group, rows are ordered by bucket and then by ``order_by``. Ties get consecutive ranks. ``crowd`` is the
    skew threshold: it approximately caps the rows per window partition and does not affect the ranks.
    """
    group_size = F.sum("count").over(Window.partitionBy("group")).alias("group_size")
    counts = df.groupBy(_BUCKET_KEYS).count()
    offsets = counts.select(
        *_BUCKET_KEYS,
        _start(_BUCKET_KEYS).alias("rank"),
        group_size,
        col("count").alias("bucket_size"),
    )
    offsets = materialize(offsets, "bucket-starts")
    is_skewed = col("bucket_size") > crowd
    joined = df.join(broadcast_if_small(offsets), _BUCKET_KEYS)
    ranked = _add_row_number_to_rank(joined.filter(~is_skewed), _BUCKET_KEYS, order_by)
    if (
        skewed_row_count := offsets.filter(is_skewed)
        .agg(F.sum("bucket_size"))
        .first()[0]
    ):
        sub_buckets = _split_into_sub_buckets(
            joined.filter(is_skewed), order_by, skewed_row_count // crowd + 1
        )
        ranked = ranked.union(
            _add_row_number_to_rank(sub_buckets, _SUB_BUCKET_KEYS, order_by).to(
                ranked.schema.toNullable()
            )
        )
    return ranked.drop("bucket_size")


def _start(keys: list[str]) -> Column:
    """Return the exclusive running sum of ``count``, ordered by the last key and partitioned by the others."""
    return F.sum("count").over(Window.partitionBy(keys[:-1]).orderBy(keys[-1])) - col(
        "count"
    )


def _add_row_number_to_rank(
    df: DataFrame, keys: list[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return df.withColumn(
        "rank",
        col("rank")
        + row_number().over(Window.partitionBy(keys).orderBy(*order_by))
        - 1,
    )


def _split_into_sub_buckets(
    df: DataFrame, order_by: Sequence[Column | str], num_partitions: int
) -> DataFrame:
    """Range-partition rows into sub-buckets of similar size, and add each sub-bucket's offset to ``rank``.

    Unique row IDs let equal rows be split across sub-buckets. The IDs and sub-bucket assignments are nondeterministic,
    so each is materialized before use to keep it stable across task retries.
    """
    with create_temp_folder(df.sparkSession, "crowds") as folder:
        with_ids = df.withColumn("bucket_serial", monotonically_increasing_id())
        staged = write_table(with_ids, child(folder, "rows"), overwrite=False)
        partitioned = staged.repartitionByRange(
            num_partitions, *_BUCKET_KEYS, *order_by, "bucket_serial"
        )
        bucketed = materialize(
            partitioned.withColumn("bucket_stretch", spark_partition_id()), "stretches"
        )
    offsets = (
        bucketed.groupBy(_SUB_BUCKET_KEYS)
        .count()
        .select(*_SUB_BUCKET_KEYS, _start(_SUB_BUCKET_KEYS).alias("bucket_rank"))
    )
    joined = bucketed.join(
        broadcast_if_small(materialize(offsets, "stretch-starts")), _SUB_BUCKET_KEYS
    )
    return joined.withColumn("rank", col("rank") + col("bucket_rank"))
