"""Sharding by proportional stratified interleaving, using only DataFrame operations.

The rows of each source are randomly ordered and spaced evenly between 0 and 1. Sorting all rows by that fraction
interleaves the sources proportionally, so every contiguous range, and hence every shard, has the overall source mix.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, floor, lit, pmod, to_json, xxhash64

from cabmeter.llm.support.ranks import (
    choose_bucket_size,
    shuffled_ranks,
    pack_row_struct,
)
from cabmeter.operators.ranks import with_group_rank
from cabmeter.sources.tables import write_table

_PHASES = 2**20


def assign_shards(
    df: DataFrame,
    num_shards: int,
    seed: int = 0,
    source_col: str = "source",
    key_col: str = "doc_id",
) -> DataFrame:
    """Add a zero-based ``shard`` column and ``slot``, the row's consecutive zero-based position within its shard.

    Shard row counts differ by at most one, and every source is distributed evenly across shards. The result
    depends only on the data and the seed. A null source is its own stratum, rows with null or duplicate keys each
    get a slot, and existing ``shard`` or ``slot`` columns are replaced. With fewer rows than shards, some shards
    are empty. The input is scanned more than once, so it must not change between scans.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    total_rows = df.count()
    hashed = df.select(
        pack_row_struct(df, "shard", "slot"),
        to_json(array(source_col)).alias("group"),
        xxhash64(lit(seed), key_col).alias("draw"),
    )
    # Give each source its own offset. Otherwise all small sources would cluster in the middle shards.
    offset = (pmod(xxhash64(lit(seed), "group"), lit(_PHASES)) + 0.5) / _PHASES
    fraction = (col("rank") + offset) / col("group_size")
    bucketed = shuffled_ranks(hashed, total_rows).select(
        "row",
        fraction.alias("fraction"),
        col("group").alias("source"),
        lit(0).alias("group"),
        floor(fraction * choose_bucket_size(total_rows)).alias("bucket"),
    )
    ranked = with_group_rank(bucketed, ["fraction", "source"])
    sharded = ranked.withColumn("shard", expr(f"rank * {num_shards} DIV group_size"))
    first_rank = expr(f"(shard * group_size + {num_shards - 1}) DIV {num_shards}")
    return sharded.select(
        "row.*", col("shard").cast("int"), (col("rank") - first_rank).alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the rows partitioned by shard. Reading a shard's files in name order yields its rows in slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    return write_table(sorted_df, path, partition_by=["shard"])
