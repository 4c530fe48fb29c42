"""Incrementally updated summary of trip counts and revenue per day and pickup location."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, to_date

from cabmeter.functions.times import format_month
from cabmeter.operators.cleaning import ANALYSIS_PROFILE, CleaningProfile
from cabmeter.operators.usage import revenue, trip_count
from cabmeter.schemas import PICKUP
from cabmeter.sources.files import pin_settings
from cabmeter.sources.layouts import list_file_sizes
from cabmeter.sources.scratch import materialize
from cabmeter.sources.snapshots import (
    merge_into_partitions,
    get_partition_names,
    read_snapshot,
)
from cabmeter.sources.trips import read_trips

log = logging.getLogger(__name__)


def update_daily_counts(
    spark: SparkSession,
    trips_path: str,
    summary_path: str,
    profile: CleaningProfile = ANALYSIS_PROFILE,
) -> DataFrame:
    """Merge unprocessed monthly files into the stored summary and return it.

    The snapshot metadata tracks loaded files and months. Only new files are read, and a month redelivered under a
    different file name is skipped. New data and metadata are committed atomically, so an interrupted run can't
    double-count a file. Only the partitions for the new trips' pickup months are rewritten.
    """
    pin_settings(spark, summary_path, rules=profile.describe())
    snapshot = read_snapshot(spark, summary_path)
    loaded_files, loaded_months = (
        (snapshot.notes["files"], snapshot.notes["months"]) if snapshot else ({}, [])
    )
    new_files = {
        file: size
        for file, size in list_file_sizes(spark, trips_path).items()
        if loaded_files.get(file) != size
    }
    if snapshot and not new_files:
        return snapshot.rows

    counts = materialize(
        _counts_per_file(read_trips(spark, trips_path, only=new_files), profile),
        "file-counts",
    )
    file_month = col("last_file_month").cast("string")
    incoming_months = set(get_partition_names(counts, file_month))
    if duplicate_months := sorted(incoming_months.intersection(loaded_months)):
        log.warning(
            "These months are loaded already, so their new files are skipped: %s",
            ", ".join(duplicate_months),
        )
    new_counts = counts.filter(
        col("is_clean") & ~file_month.isin(duplicate_months)
    ).drop("is_clean")
    partition_key = coalesce(format_month(col("pickup_date")), lit("undated"))
    metadata = {
        "files": loaded_files | new_files,
        "months": sorted(incoming_months.union(loaded_months)),
    }
    return merge_into_partitions(
        new_counts, partition_key, _merge, summary_path, snapshot, **metadata
    ).rows


def _counts_per_file(trips: DataFrame, profile: CleaningProfile) -> DataFrame:
    """Aggregate trips, keeping invalid ones in separate groups so a file with no clean trips is still tracked."""
    return trips.groupBy(
        col("file_month").alias("last_file_month"),
        profile.condition().alias("is_clean"),
        to_date(PICKUP).alias("pickup_date"),
        "pulocationid",
    ).agg(trip_count(), revenue())


def _merge(counts: DataFrame) -> DataFrame:
    return counts.groupBy("pickup_date", "pulocationid").agg(
        F.sum("trips").alias("trips"),
        F.sum("revenue").alias("revenue"),
        F.max("last_file_month").alias("last_file_month"),
    )
