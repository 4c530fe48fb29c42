"""Counts of concurrently occupied cabs.

Each pickup is a +1 event and each dropoff a -1 event. The running total is computed at three levels (minute, hour
and year), so no window partition holds more than one minute's distinct timestamps or one year's hours.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, when

from cabmeter.functions.times import duration, midnight, slot_start
from cabmeter.operators.cleaning import year_span
from cabmeter.schemas import DROPOFF, PICKUP

_HOUR_MICROSECONDS = 3600 * 10**6


def occupancy_by_hour(trips: DataFrame, year: int) -> DataFrame:
    """Compute active trips, mean and peak occupied cabs, and the peak timestamp for every hour of a year.

    Trips must start in that year and have a positive duration. Each occupies a cab over [pickup, dropoff).
    """
    deltas = _occupancy_deltas(trips, year).withColumn(
        "hour_start", slot_start(col("at"), 60)
    )
    remaining_micros = expr(
        "(hour_start + INTERVAL 1 HOUR - at) DIV INTERVAL 1 MICROSECOND"
    )
    spans = deltas.withColumns(
        {
            # A trip that ends exactly at the start of an hour is not active in that hour.
            "entering": when(col("at") == col("hour_start"), col("change")).otherwise(
                col("pickups")
            ),
            "cab_time": col("change") * remaining_micros,
            "peak": col("change"),
            "minute_start": slot_start(col("at"), 1),
        }
    )
    hourly = _merge_spans(
        _merge_spans(spans, "hour_start", "minute_start"), "hour_start"
    )
    initial_cabs = _cumulative_change_before(Window.partitionBy(F.year("hour_start")))
    return hourly.select(
        "hour_start",
        (initial_cabs + col("entering")).alias("trips_under_way"),
        (
            (initial_cabs * _HOUR_MICROSECONDS + col("cab_time")) / _HOUR_MICROSECONDS
        ).alias("mean_cabs"),
        (initial_cabs + col("peak")).alias("peak_cabs"),
        when(initial_cabs + col("peak") > 0, col("at")).alias("peak_at"),
    )


def _occupancy_deltas(trips: DataFrame, year: int) -> DataFrame:
    """Compute ``pickups`` and the net occupancy ``change`` at each event timestamp and hour boundary."""
    start, end = year_span(year)
    all_events = trips.selectExpr(
        f"stack(2, {PICKUP}, 1, {DROPOFF}, -1) AS (at, change)"
    )
    events = all_events.filter(col("at") < midnight(end))
    hours = trips.sparkSession.range((end - start).days * 24, numPartitions=1)
    hour_boundaries = hours.select(
        midnight(start) + duration(hours=1) * col("id"), lit(0)
    )
    agg_exprs = F.sum("change").alias("change"), count_if(col("change") > 0).alias(
        "pickups"
    )
    return events.union(hour_boundaries).groupBy("at").agg(*agg_exprs)


def _cumulative_change_before(window: Window) -> Column:
    return F.sum("change").over(window.orderBy("at")) - col("change")


def _merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge consecutive time spans by key. ``peak`` is relative to a span's start; ``at`` is when it first occurs."""
    window = Window.partitionBy(*keys)
    adjusted = spans.withColumn("peak", col("peak") + _cumulative_change_before(window))
    peaks = adjusted.withColumn(
        "at", when(col("peak") == F.max("peak").over(window), col("at"))
    )
    sums = (F.sum(name).alias(name) for name in ("change", "entering", "cab_time"))
    return peaks.groupBy(*keys).agg(
        *sums, F.max("peak").alias("peak"), F.min("at").alias("at")
    )
