"""Isolated Spark sessions that apply workload-specific configuration without modifying the caller's session."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cabmeter.session import create_isolated_session

# These sessions add no artifacts, so disable isolation to avoid reloading and recompiling code on the executors.
_NO_ARTIFACT_ISOLATION_CONF = {"spark.sql.artifact.isolation.enabled": "false"}


def with_early_cleanup(df: DataFrame, min_partitions: int) -> DataFrame:
    """Move the DataFrame to a session that deletes each job's shuffle files as soon as the job ends.

    Intended for jobs that each write out their result. Shuffles use at least ``min_partitions`` partitions, and output
    is zstd-compressed in small row groups to limit heap usage. Results are scanned in full, so Parquet statistics are
    disabled, and each task reads several small files. Arrow batches sent to Python are limited to a few megabytes.
    """
    current_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    conf = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.shuffle.partitions": str(max(current_partitions, min_partitions)),
        "spark.sql.parquet.compression.codec": "zstd",
        "parquet.compression.codec.zstd.level": "1",
        "parquet.column.statistics.enabled": "false",
        "parquet.size.statistics.enabled": "false",
        "parquet.block.size": str(32 * 2**20),
        "parquet.enable.dictionary": "false",
        "spark.sql.files.openCostInBytes": "64k",
        "spark.sql.parquet.columnarReaderBatchSize": "1024",
        "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
    }
    return _move_to_new_session(df, conf)


def with_small_batches(docs: DataFrame) -> DataFrame:
    """Limit the DataFrame's Parquet and Arrow batches to a few megabytes, as Spark's defaults assume small rows."""
    conf = {
        "spark.sql.parquet.columnarReaderBatchSize": "256",
        "spark.sql.execution.arrow.maxBytesPerBatch": "1900k",
    }
    return _move_to_new_session(docs, conf)


def create_short_row_session(spark: SparkSession) -> SparkSession:
    """Create a session for many rows of at most a few kilobytes, with Arrow batches limited by row count only.

    With any lower byte limit, Spark recomputes the batch size after every row. When rows hold entire files, the batch
    size is bounded by the input partition size.
    """
    arrow_prefix = "spark.sql.execution.arrow"
    conf = {
        f"{arrow_prefix}.maxRecordsPerBatch": "8192",
        f"{arrow_prefix}.maxBytesPerBatch": str(2**31 - 1),
    }
    conf["spark.sql.files.maxPartitionBytes"] = str(
        min(spark._jconf.filesMaxPartitionBytes(), 32 * 2**20)
    )
    return create_isolated_session(spark, {**_NO_ARTIFACT_ISOLATION_CONF, **conf})


def _move_to_new_session(df: DataFrame, conf: Mapping[str, str]) -> DataFrame:
    view_name = f"cabmeter_{uuid.uuid4().hex}"
    spark = df.sparkSession
    df.createGlobalTempView(view_name)
    try:
        isolated_session = create_isolated_session(
            spark, {**_NO_ARTIFACT_ISOLATION_CONF, **conf}
        )
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
