"""Forecasts of taxi demand and supply by location and time."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    datediff,
    inline,
    isnotnull,
    median,
    posexplode,
    struct,
    to_date,
    when,
    zeroifnull,
)

from cabmeter.functions.times import (
    WEEKDAYS,
    duration,
    explode_date_range,
    midnight,
    slot_start,
    weekday_number,
)
from cabmeter.operators.joins import broadcast_if_small
from cabmeter.operators.routes import ROUTE_KEYS
from cabmeter.operators.usage import trip_count
from cabmeter.schemas import DROPOFF, PICKUP
from cabmeter.sources.scratch import materialize

RECENT_WEEKS = 4

MARKET_KEYS = ["market_hour", "locationid"]
TRAFFIC_COLUMNS = ("pickups", "dropoffs", "reported_pickups", "reported_dropoffs")


def forecast_pickups(
    trips: DataFrame, history_start: date, forecast_start: date, forecast_end: date
) -> DataFrame:
    """Forecast daily pickups per location from ``forecast_start`` up to ``forecast_end``, using the preceding days.

    Most locations have too few trips to estimate their own trend, so a citywide forecast is allocated by each
    location's historical share. The output also includes the actual counts and the location's daily mean as
    a baseline.
    """
    day = col("pickup_date")
    counts_df = trips.groupBy("pulocationid", to_date(PICKUP).alias("pickup_date")).agg(
        trip_count()
    )
    daily_df = materialize(counts_df.filter(isnotnull("pulocationid")), "daily-pickups")
    history_df = daily_df.filter(
        (day >= midnight(history_start)) & (day < midnight(forecast_start))
    )
    factors_df = broadcast_if_small(
        _forecast_citywide_factors(history_df, forecast_start), known_rows=len(WEEKDAYS)
    )
    baseline = col("past_trips") / (forecast_start - history_start).days
    return (
        history_df.groupBy("pulocationid")
        .agg(F.sum("trips").alias("past_trips"))
        .withColumn("pickup_date", explode_date_range(forecast_start, forecast_end))
        .withColumn("weekday", weekday_number(day))
        .join(factors_df, "weekday", "left")
        .join(
            daily_df.filter(day >= midnight(forecast_start)),
            ["pulocationid", "pickup_date"],
            "left",
        )
        .select(
            "pulocationid",
            "pickup_date",
            zeroifnull("trips").alias("actual_trips"),
            baseline.alias("baseline_trips"),
            coalesce(col("past_trips") * col("trips_per_past_trip"), baseline).alias(
                "forecast_trips"
            ),
        )
    )


def _forecast_citywide_factors(
    history_df: DataFrame, forecast_start: date
) -> DataFrame:
    """Return the expected citywide trips per weekday as a fraction of all historical trips.

    Expected trips are the recent weekly volume times the weekday's share of a week. Both are medians over weeks,
    which makes them robust to holidays, outages and bursts of duplicate records.
    """
    days_back = datediff(to_date(midnight(forecast_start)), "pickup_date")
    daily_df = (
        history_df.groupBy("pickup_date")
        .agg(F.sum("trips").alias("trips"))
        .withColumn("weeks_back", ceil(days_back / 7))
        .withColumn("week_trips", F.sum("trips").over(Window.partitionBy("weeks_back")))
    )
    weekly_volume = median(when(col("weeks_back") <= RECENT_WEEKS, col("week_trips")))
    weekday_df = daily_df.groupBy(weekday_number("pickup_date").alias("weekday")).agg(
        (weekly_volume * median(col("trips") / col("week_trips"))).alias("expected"),
        F.sum("trips").alias("trips"),
    )
    summary_df = weekday_df.agg(
        collect_list(struct("weekday", "expected")).alias("days"),
        F.sum("trips").alias("trips"),
    )
    return summary_df.select(inline("days"), "trips").select(
        "weekday", (col("expected") / col("trips")).alias("trips_per_past_trip")
    )


def hourly_traffic(trips: DataFrame, ended_at: str = DROPOFF) -> DataFrame:
    """Compute the ``TRAFFIC_COLUMNS`` counts per ``market_hour`` and ``locationid``.

    Pickups measure demand. Dropoffs are a proxy for supply, since each frees a cab at that location. Trips are only
    reported once they end, so the reported counts cover trips that ended in the previous hour: the latest data
    available at the start of an hour.
    """
    available_at = col(ended_at) + duration(hours=1)
    events = zip(
        (col(PICKUP), col(ended_at), available_at, available_at), ROUTE_KEYS * 2
    )
    event_keys = (
        struct(
            slot_start(event_time, 60).alias("market_hour"),
            col(location_col).cast("bigint").alias("locationid"),
        )
        for event_time, location_col in events
    )
    counts = (
        count_if(col("pos") == index).alias(name)
        for index, name in enumerate(TRAFFIC_COLUMNS)
    )
    return (
        trips.select(posexplode(array(*event_keys)))
        .select("pos", "col.*")
        .dropna()
        .groupBy(*MARKET_KEYS)
        .agg(*counts)
    )
