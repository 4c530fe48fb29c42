"""Streaming pickup counts per zone over sliding one-hour windows.

A watermark on pickup time would let a single meter with its clock years ahead close every window, while a
watermark on arrival time would make results depend on message order. The stream therefore keeps no window state.
Each micro-batch adds its 15-minute counts to a date-partitioned table, and windows are summed from those counts.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    grouping,
    isnotnull,
    isnull,
    lit,
    to_date,
    when,
)

from cabmeter.functions.times import duration, midnight, slot_start
from cabmeter.operators.parsing import parse_trip_messages
from cabmeter.operators.usage import trip_count
from cabmeter.operators.zones import PICKUP_ZONE, join_zone_attribute
from cabmeter.schemas import PICKUP
from cabmeter.sources.reports import write_report
from cabmeter.sources.snapshots import read_snapshot
from cabmeter.sources.trips import read_zones
from cabmeter.streaming.job import StreamJob
from cabmeter.streaming.sinks import CountingSink

STALE_AFTER_HOURS = 24
WINDOW_MINUTES = 60
SLIDE_MINUTES = 15

FRESH = "fresh"
_TIMELINESS_STATUSES = (FRESH, "stale", "ahead", "unreadable")
_TOTALS_PARTITION = "totals"


def timeliness() -> Column:
    """Classify each message by the delay between pickup and arrival, independently of other messages."""
    age = col("sent_at") - col(PICKUP)
    return (
        when(age.isNull(), "unreadable")
        .when(age < duration(), "ahead")
        .when(age > duration(hours=STALE_AFTER_HOURS), "stale")
        .otherwise(FRESH)
    )


def count_slots(trips: DataFrame) -> DataFrame:
    """Count fresh pickups per 15-minute slot and location. Null-``slot`` rows hold message totals per ``timeliness``."""
    is_fresh = col("timeliness") == FRESH
    slots = trips.withColumn("timeliness", timeliness()).select(
        "timeliness",
        when(is_fresh, slot_start(col(PICKUP), SLIDE_MINUTES)).alias("slot"),
        when(is_fresh, col("pulocationid")).alias("pulocationid"),
    )
    grouped = slots.groupingSets([slots.columns, ["timeliness"]], *slots.columns)
    counts = grouped.agg(trip_count(), (grouping("slot") == 1).alias("is_total"))
    return counts.filter(is_fresh | col("is_total")).drop("is_total")


def _add_up(slot_counts: DataFrame) -> DataFrame:
    return slot_counts.groupBy("timeliness", "slot", "pulocationid").agg(
        F.sum("trips").alias("trips")
    )


def _partition_key() -> Column:
    return coalesce(to_date("slot").cast("string"), lit(_TOTALS_PARTITION))


def compute_windowed_demand(slot_counts: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate the stored slot counts into pickups per sliding window and location, and join the zone name."""
    window = F.window("slot", f"{WINDOW_MINUTES} minutes", f"{SLIDE_MINUTES} minutes")
    demand = (
        slot_counts.filter(isnotnull("slot"))
        .groupBy(window, "pulocationid")
        .agg(F.sum("trips").alias("trips"))
    )
    demand_with_zone = join_zone_attribute(demand, zones, "zone", PICKUP_ZONE)
    return demand_with_zone.select(
        col("window.start").alias("window_start"),
        "pulocationid",
        "pickup_zone",
        "trips",
    )


def count_by_timeliness(slot_counts: DataFrame) -> dict[str, int]:
    """Count messages by whether their pickup time is fresh, stale, future-dated or unparseable."""
    totals = (
        slot_counts.filter(isnull("slot")).groupBy("timeliness").agg(F.sum("trips"))
    )
    return dict.fromkeys(_TIMELINESS_STATUSES, 0) | dict(totals.collect())


def zone_demand_job(folder: str) -> StreamJob:
    """Build a job that counts fresh pickups per 15-minute slot and location, and messages per timeliness status."""
    sink = CountingSink(folder, count_slots, _partition_key, _add_up)
    return StreamJob(
        lambda messages: parse_trip_messages(messages, (PICKUP, "pulocationid")), sink
    )


def report_demand(
    spark: SparkSession, folder: str, zones_path: str, since: date | None = None
) -> DataFrame:
    """Return a zone demand job's one-hour window counts so far, and write a message timeliness report.

    With ``since``, partitions for earlier dates are pruned.
    """
    sink = zone_demand_job(folder).sink
    if snapshot := read_snapshot(spark, sink.table):
        counts = snapshot.rows_of(
            day
            for day in snapshot.parts
            if day != _TOTALS_PARTITION and day >= str(since or "")
        )
        totals = snapshot.rows_of([_TOTALS_PARTITION])
    else:
        counts = totals = sink.read(spark)
    write_report(spark, folder, count_by_timeliness(totals))
    windows = compute_windowed_demand(counts, read_zones(spark, zones_path))
    return windows.filter(col("window_start") >= midnight(since)) if since else windows
