"""Lossless format conversion jobs for trip and zone data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit, nullif

from cabmeter.operators.cleaning import ANALYSIS_PROFILE, CleaningProfile, failed_rules
from cabmeter.operators.parsing import route_trip_csv, route_zone_csv
from cabmeter.schemas import NUMBERED_LINES_SCHEMA, TRIP_FIELDS
from cabmeter.sources.csv_files import (
    read_csv_lines,
    read_monthly_csv,
    write_monthly_csv,
)
from cabmeter.sources.routed import OUTCOME, build_outcome_column
from cabmeter.sources.tables import write_table
from cabmeter.sources.trips import read_trips


def store_by_month(spark: SparkSession, trips_path: str, output: str) -> DataFrame:
    """Write trips as Parquet partitioned by ``file_month``, so each month can be read independently."""
    return write_table(
        read_trips(spark, trips_path, TRIP_FIELDS), output, ["file_month"]
    )


def export_csv(spark: SparkSession, trips_path: str, output: str) -> DataFrame:
    """Write all trips as CSV partitioned by month, then read them back and return them."""
    write_monthly_csv(read_trips(spark, trips_path, TRIP_FIELDS), output)
    return read_monthly_csv(spark, output)


def import_trip_csv(spark: SparkSession, csv_path: str, output: str) -> DataFrame:
    """Load trip CSV files (index column optional) into a table partitioned into parsed trips and malformed lines."""
    return write_table(
        route_trip_csv(read_csv_lines(spark, csv_path)), output, [OUTCOME]
    )


def import_zone_csv(spark: SparkSession, csv_path: str, output: str) -> DataFrame:
    """Load a single zone CSV file into a table partitioned into valid records and invalid lines."""
    return write_table(
        route_zone_csv(read_csv_lines(spark, csv_path, NUMBERED_LINES_SCHEMA)),
        output,
        [OUTCOME],
    )


def separate_rejects(
    spark: SparkSession,
    trips_path: str,
    output: str,
    profile: CleaningProfile = ANALYSIS_PROFILE,
) -> DataFrame:
    """Write trips partitioned by validation outcome. Rejected trips list their failed rules in ``reasons``."""
    trips = read_trips(spark, trips_path, TRIP_FIELDS)
    validated_df = trips.withColumn("reasons", nullif(failed_rules(profile), lit("")))
    return write_table(
        validated_df.select("*", build_outcome_column(isnull("reasons"))),
        output,
        [OUTCOME],
    )
