"""Trip aggregations by time period and payment type.

None of these reports needs zone names, so they read trips without the zone joins. Spark doesn't know
that location IDs are unique, so it can't eliminate an unused left join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    hour,
    lag,
    lit,
    median,
    stddev_samp,
    to_date,
    try_divide,
    when,
)

from cabmeter.functions.payments import payment_label
from cabmeter.functions.times import (
    explode_date_range,
    month_start,
    weekday_name,
    weekday_number,
)
from cabmeter.operators.cleaning import year_span
from cabmeter.schemas import PICKUP


def trip_count() -> Column:
    """Return an aggregate expression for the row count, aliased as ``trips``."""
    return count("*").alias("trips")


def revenue() -> Column:
    """Return an aggregate expression for the sum of ``total_amount``, aliased as ``revenue``."""
    return F.sum("total_amount").alias("revenue")


def count_trips_per_month(trips: DataFrame) -> DataFrame:
    """Count trips per pickup month, latest first. Trips with no pickup time are grouped under a null month."""
    counts = trips.groupBy(month_start(PICKUP).alias("month")).agg(trip_count())
    return counts.withColumn("month", col("month").cast("timestamp_ntz")).orderBy(
        desc("month")
    )


def aggregate_trips_per_day(trips: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count trips per pickup date, adding the weekday and any extra aggregates. Supports streaming DataFrames."""
    counts = trips.groupBy(to_date(PICKUP).alias("pickup_date")).agg(
        trip_count(), *extra_aggs
    )
    return counts.select(
        "pickup_date",
        weekday_name("pickup_date").alias("day_of_week"),
        *counts.columns[1:]
    )


def aggregate_trips_per_hour(trips: DataFrame) -> DataFrame:
    """Compute the trip count, mean distance and mean total amount per pickup hour."""
    return trips.groupBy(hour(PICKUP).alias("pickup_time")).agg(
        trip_count(),
        avg("trip_distance").alias("mean_trip_distance"),
        avg("total_amount").alias("mean_total_amount"),
    )


def weekday_medians(trips: DataFrame) -> DataFrame:
    """Return the median daily trip count per weekday, Sunday first. The median is computed over one value per date."""
    return (
        aggregate_trips_per_day(trips)
        .groupBy("day_of_week", weekday_number("pickup_date").alias("sort_dow"))
        .agg(median("trips").alias("trips"))
        .select("day_of_week", "trips", "sort_dow")
        .orderBy("sort_dow")
    )


def daily_trend(trips: DataFrame, year: int) -> DataFrame:
    """Return the trip count, 7-day moving average, week-over-week ratio and running total for each date in ``year``."""
    date_spine = trips.sparkSession.range(1, numPartitions=1).select(
        explode_date_range(*year_span(year)).alias("pickup_date"),
        lit(0).cast("bigint").alias("trips"),
    )
    pickups = trips.select(to_date(PICKUP).alias("pickup_date"), lit(1).alias("trips"))
    daily_counts = (
        date_spine.unionByName(pickups.filter(F.year("pickup_date") == year))
        .groupBy("pickup_date")
        .agg(F.sum("trips").alias("trips"))
    )
    date_window = Window.partitionBy(F.year("pickup_date")).orderBy("pickup_date")
    rolling_window = date_window.rowsBetween(-6, Window.currentRow)
    return daily_counts.withColumns(
        {
            "mean_7_days": when(
                count("*").over(rolling_window) == 7, avg("trips").over(rolling_window)
            ),
            "week_ratio": try_divide("trips", lag("trips", 7).over(date_window)),
            "running_trips": F.sum("trips").over(date_window),
        }
    )


def payment_stats(trips: DataFrame, strict: bool = False) -> DataFrame:
    """Compute the trip count and the fare mean and stddev per payment type. Supports streaming DataFrames.

    If ``strict`` is set, an unknown payment code fails the query.
    """
    stats = trips.groupBy("payment_type").agg(
        trip_count(),
        avg("fare_amount").alias("mean_fare_amount"),
        stddev_samp("fare_amount").alias("stdev_fare_amount"),
    )
    label = payment_label(col("payment_type"), strict).alias("payment_label")
    return stats.select("payment_type", label, *stats.columns[1:])


def payment_mix(trips: DataFrame) -> DataFrame:
    """Compute each payment label's share of monthly trips, along with its revenue and mean tip."""
    monthly_stats = trips.groupBy(
        month_start(PICKUP).alias("pickup_month"),
        payment_label(col("payment_type")).alias("payment_label"),
    ).agg(trip_count(), revenue(), avg("tip_amount").alias("mean_tip_amount"))
    share = (
        col("trips") / F.sum("trips").over(Window.partitionBy("pickup_month"))
    ).alias("share")
    return monthly_stats.select(
        "pickup_month", "payment_label", "trips", share, "revenue", "mean_tip_amount"
    )
