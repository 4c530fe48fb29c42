"""Inspect source file schemas and report drift from the declared trip schema."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, lit, struct

from cabmeter.schemas import TRIP_FIELDS, to_ddl
from cabmeter.sources.layouts import SchemaGroup, group_files_by_schema
from cabmeter.sources.tables import cast_declared_columns, create_local_dataframe
from cabmeter.sources.trips import extract_month_from_path

_DESCRIPTION_FIELDS = {
    "column_name": "string",
    "stored_name": "string",
    "position": "int",
    "stored_type": "string",
    "declared_type": "string",
    "status": "string",
}
_REPORT_SCHEMA = {
    "file_month": "date",
    **_DESCRIPTION_FIELDS,
    "row_count": "bigint",
    "value_count": "bigint",
}


def print_schemas(spark: SparkSession, path: str) -> None:
    """Print the column names and types of the Parquet files under ``path``, once per distinct schema."""
    for group in group_files_by_schema(spark, path):
        print(
            group.files[0],
            f"and {len(group.files) - 1} more" if len(group.files) > 1 else "",
        )
        for name, dtype in group.columns.items():
            print(f"  {name}: {dtype}")


def describe_trip_files(spark: SparkSession, trips_path: str) -> DataFrame:
    """Report the stored schema, declared type and non-null count for each month and column.

    ``status`` is ``missing``, ``surplus``, ``retyped`` or ``ok``. Schema mismatches never fail the job. If a month's
    files have different schemas, each variant of a column gets its own row.
    """
    reports = (
        _describe(spark, trips_path, group)
        for group in group_files_by_schema(spark, trips_path)
    )
    counts = (F.sum(name).alias(name) for name in ("row_count", "value_count"))
    combined_df = reduce(
        DataFrame.unionByName,
        reports,
        create_local_dataframe(spark, [], to_ddl(_REPORT_SCHEMA)),
    )
    return combined_df.groupBy("file_month", *_DESCRIPTION_FIELDS).agg(*counts)


def _describe(spark: SparkSession, path: str, group: SchemaGroup) -> DataFrame:
    df = spark.read.schema(to_ddl(group.columns)).parquet(path).filter(group.selects)
    month = cast_declared_columns(df, {"file_month": "date"}).get(
        "file_month", extract_month_from_path()
    )
    stored_fields = {
        name.lower(): (name, pos, dtype)
        for pos, (name, dtype) in enumerate(group.columns.items(), 1)
    }
    columns = [
        name for name in {**TRIP_FIELDS, **stored_fields} if name != "file_month"
    ]
    entries = array(
        *(
            _build_column_entry(name, *stored_fields.get(name, (None, None, None)))
            for name in columns
        )
    )
    monthly_stats = df.groupBy(month.alias("file_month")).agg(
        count("*").alias("row_count"), entries.alias("entries")
    )
    return monthly_stats.select("file_month", "row_count", inline("entries"))


def _build_column_entry(
    name: str, stored_name: str | None, position: int | None, stored_type: str | None
) -> Column:
    declared_type = TRIP_FIELDS.get(name)
    if stored_type and declared_type:
        status = "ok" if stored_type == declared_type else "retyped"
    else:
        status = "surplus" if stored_type else "missing"
    fields = zip(
        (name, stored_name, position, stored_type, declared_type, status),
        _DESCRIPTION_FIELDS.items(),
    )
    non_null_count = count(f"`{stored_name}`" if stored_name else lit(None)).alias(
        "value_count"
    )
    return struct(
        *(lit(value).cast(dtype).alias(column) for value, (column, dtype) in fields),
        non_null_count,
    )
