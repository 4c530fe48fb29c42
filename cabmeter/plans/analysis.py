"""Usage analysis jobs that read trip files and write reports."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cabmeter.operators.catalog import register_tables
from cabmeter.operators.cleaning import ANALYSIS_PROFILE, CleaningProfile
from cabmeter.operators.digest import (
    build_daily_summary,
    early_pickups,
    merge_summaries,
    build_usage_report,
)
from cabmeter.operators.summaries import BOUNDED_COLUMNS, with_zone_names
from cabmeter.sources.files import child
from cabmeter.sources.scratch import materialize
from cabmeter.sources.tables import write_table
from cabmeter.sources.trips import read_trips, read_zones


def analyze_usage(
    spark: SparkSession,
    trips_path: str,
    zones_path: str,
    output: str,
    profile: CleaningProfile = ANALYSIS_PROFILE,
) -> dict[str, DataFrame]:
    """Write the usage reports and column summaries to separate directories under ``output`` and return them.

    The raw, joined and cleaned trips remain registered for follow-up SQL queries. A single scan builds a
    small daily summary, from which the reports are computed concurrently to keep the cluster utilized.
    """
    trips = read_trips(spark, trips_path)
    zones = read_zones(spark, zones_path)
    register_tables(trips, zones, profile)
    daily_summary = materialize(build_daily_summary(trips, zones, profile), "digest")
    reports = {
        "usage": build_usage_report(daily_summary),
        "early_pickups": early_pickups(daily_summary),
        "raw_summary": merge_summaries(daily_summary, BOUNDED_COLUMNS),
        "clean_summary": with_zone_names(
            merge_summaries(daily_summary.filter("is_clean")), zones
        ),
    }
    with ThreadPoolExecutor(len(reports)) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(spark)(write_table),
                report,
                child(output, name),
            )
            for name, report in reports.items()
        }
    return {name: future.result() for name, future in futures.items()}


def answer_sql(
    spark: SparkSession,
    trips_path: str,
    zones_path: str,
    statement: str,
    profile: CleaningProfile = ANALYSIS_PROFILE,
) -> DataFrame:
    """Run a SQL statement against the ``trips``, ``zone``, ``comb`` and ``cleaned`` tables.

    The statement may call ``get_weekday(date)`` and ``parse_payment_type(code)``.
    """
    register_tables(
        read_trips(spark, trips_path), read_zones(spark, zones_path), profile
    )
    return spark.sql(statement)
