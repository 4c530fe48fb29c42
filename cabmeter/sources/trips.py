"""Readers for the monthly trip files and the zone lookup table."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    nullif,
    raise_error,
    regexp_extract,
)

from cabmeter.functions.draws import position_key
from cabmeter.schemas import (
    DELIVERIES_SCHEMA,
    RECORD_KEY,
    TRIP_FIELDS,
    TRIPS_SCHEMA,
    ZONES_SCHEMA,
    to_ddl,
)
from cabmeter.sources.csv_files import is_csv
from cabmeter.sources.layouts import read_with_schema_alignment
from cabmeter.sources.snapshots import read_snapshot
from cabmeter.sources.tables import read_table

_LAST_MONTH_PATTERN = r".*(?<!\d)(\d{4}-(?:0[1-9]|1[0-2]))(?!\d)"


def extract_month_from_path() -> Column:
    """Extract the month from a path such as ``trips_2021-03.parquet``, for files without a ``file_month`` column."""
    file_path = col("_metadata.file_path")
    month = nullif(regexp_extract(file_path, _LAST_MONTH_PATTERN, 1), lit("")).cast(
        "date"
    )
    missing_month_error = raise_error(
        format_string(
            "%s has no file_month column and no yyyy-MM in its path", file_path
        )
    )
    return coalesce(month, missing_month_error)


def read_trips(
    spark: SparkSession,
    path: str,
    needed: Collection[str] = (),
    keyed: bool = False,
    only: Collection[str] | None = None,
) -> DataFrame:
    """Read the trip fields and ``file_month`` from a path or glob, restricted to the files in ``only`` if given.

    If ``needed`` is given, only those trip fields are read, and the read fails fast if any file is missing one.
    Otherwise, the failure is deferred until a query uses the field. ``keyed`` adds ``record_key``, a hash of each
    record's position in its file, so that duplicate records are sampled independently.
    """
    columns = {
        name: TRIPS_SCHEMA[name] for name in (*(needed or TRIP_FIELDS), "file_month")
    }
    fallbacks = {"file_month": extract_month_from_path()}
    if keyed:
        columns[RECORD_KEY], fallbacks[RECORD_KEY] = "bigint", position_key()
    return read_with_schema_alignment(spark, path, columns, needed, fallbacks, only)


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read later deliveries of monthly files, including their ``edition`` column."""
    return read_with_schema_alignment(spark, path, DELIVERIES_SCHEMA)


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup from a ``.csv`` file with a header, from Parquet, or from its latest snapshot."""
    if is_csv(path):
        return spark.read.csv(
            path, schema=to_ddl(ZONES_SCHEMA), header=True, escape='"', mode="FAILFAST"
        )
    snapshot = read_snapshot(spark, path)
    return snapshot.rows if snapshot else read_table(spark, path, ZONES_SCHEMA)
