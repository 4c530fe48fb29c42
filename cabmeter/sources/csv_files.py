"""CSV I/O: the lossless monthly export, and readers that load text files with line numbers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, when

from cabmeter.schemas import DROPOFF, FILE_LINES_SCHEMA, PICKUP, TRIPS_SCHEMA, to_ddl
from cabmeter.sources.files import check_safe_to_overwrite, child
from cabmeter.sources.scratch import create_scratch_folder
from cabmeter.sources.tables import read_table, write_table

# Quoted fields may contain newlines, so files can't be split across tasks. This limit keeps them near 500 MB.
ROWS_PER_CSV_FILE = 5_000_000

_EXPORT_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def is_csv(path: str) -> bool:
    """Return whether a path or glob pattern refers to CSV files rather than a Parquet table."""
    return path.lower().endswith((".csv", ".csv.gz"))


def write_monthly_csv(trips: DataFrame, path: str) -> None:
    """Write trips as CSV with headers and no index, partitioned by ``file_month``, overwriting any previous export.

    Integer passenger counts are written without a decimal part, as the trainer and the feed expect.
    """
    check_safe_to_overwrite(path, trips)
    count = col("passenger_count")
    count_int = count.try_cast("int")
    count_str = when(count == count_int, count_int.cast("string")).otherwise(
        count.cast("string")
    )
    writer = (
        trips.select(*TRIPS_SCHEMA)
        .withColumn("passenger_count", count_str)
        .write.options(
            **_EXPORT_OPTIONS,
            emptyValue="",
            partitionOverwriteMode="static",
            maxRecordsPerFile=ROWS_PER_CSV_FILE,
        )
    )
    writer.mode("overwrite").partitionBy("file_month").csv(path)


def read_monthly_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_monthly_csv``. A record that doesn't match the schema fails the query."""
    # Casting parses timestamps several times faster than the CSV parser's formatter.
    ts_cols = dict.fromkeys((PICKUP, DROPOFF), "string")
    reader = spark.read.schema(to_ddl(TRIPS_SCHEMA | ts_cols)).options(
        **_EXPORT_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(path).withColumns(
        {name: col(name).cast(TRIPS_SCHEMA[name]) for name in ts_cols}
    )


def read_csv_lines(
    spark: SparkSession, path: str, schema: Mapping[str, str] = FILE_LINES_SCHEMA
) -> DataFrame:
    """Read numbered lines from raw files if the path has a CSV extension, otherwise from a table of lines."""
    return (
        read_numbered_lines(spark, path).select(*schema)
        if is_csv(path)
        else read_table(spark, path, schema)
    )


def read_numbered_lines(
    spark: SparkSession, path: str | list[str], scratch_dir: str | None = None
) -> DataFrame:
    """Read text files as ``file_name``, ``line_no`` (1-based) and ``line_text``.

    Large files are split across tasks. Each task assigns consecutive IDs to the lines in its block, and
    cumulative line counts give each block's offset, so the lines are never sorted or collected.
    They are materialized once. Pass ``scratch_dir`` to be able to delete them before the application exits.
    """
    scratch_dir = scratch_dir or create_scratch_folder(spark, "lines")
    block_keys = ["file_name", "block_start"]
    text_df = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line_text"),
    )
    # The generated IDs depend on partitioning, so materialize them to keep both uses consistent.
    lines_df = write_table(text_df, child(scratch_dir, "lines"), overwrite=False)
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    offsets_df = (
        lines_df.groupBy(*block_keys)
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(*block_keys, (cumulative_lines - col("last_serial")).alias("offset"))
    )
    joined_df = lines_df.join(
        write_table(offsets_df, child(scratch_dir, "offsets"), overwrite=False),
        block_keys,
    )
    return joined_df.withColumn("line_no", col("serial") + col("offset")).select(
        *FILE_LINES_SCHEMA
    )
