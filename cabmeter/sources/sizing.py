"""Spark sessions whose partition counts scale with input size."""

from pyspark.sql import SparkSession

from cabmeter.session import create_isolated_session
from cabmeter.sources.files import get_size_bytes

# Trips take over ten times as much space in a task's hash table as they do in Parquet.
TASK_BYTES = 12 * 2**20


def create_small_partition_session(spark: SparkSession, *paths: str) -> SparkSession:
    """Return a session tuned for reading these tables and grouping them by nearly unique keys.

    Each task of such an aggregation holds all its rows in memory, so scans and shuffles get at least one partition
    per ``TASK_BYTES`` of input. A scan can't be split more finely than its Parquet row groups.
    """
    num_partitions = (
        sum(get_size_bytes(spark, path) for path in paths) // TASK_BYTES + 1
    )
    conf_keys = ("spark.sql.files.minPartitionNum", "spark.sql.shuffle.partitions")
    default_parallelism = spark.sparkContext.defaultParallelism
    overrides = {
        key: str(num_partitions)
        for key in conf_keys
        if num_partitions > int(spark.conf.get(key, None) or default_parallelism)
    }
    return create_isolated_session(spark, overrides) if overrides else spark
