"""Traffic by zone, borough and route.

The data is skewed: one location may account for a third of all trips. Every report therefore aggregates before
shuffling, and computes ranks or medians only over the aggregated rows.
"""

from collections import Counter
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    get,
    hll_sketch_agg,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_entries,
    row_number,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    to_date,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from cabmeter.functions.sketches import distinct_count
from cabmeter.functions.times import (
    HOURS_PER_WEEK,
    hour_of_week,
    format_month,
    weekday_name_from_number,
)
from cabmeter.operators.cleaning import year_span
from cabmeter.operators.medians import exact_percentiles
from cabmeter.operators.usage import trip_count
from cabmeter.operators.zones import BOTH_ZONES, join_zone_attribute
from cabmeter.schemas import PICKUP

ROUTE_KEYS = ("pulocationid", "dolocationid")

_TASKS_PER_UNION = 1024


def _drop_null_routes(trips: DataFrame) -> DataFrame:
    return trips.filter(isnotnull("pulocationid") & isnotnull("dolocationid"))


def count_trip_ends(trips: DataFrame) -> DataFrame:
    """Count ``pickups`` and ``dropoffs`` per ``locationid`` in a single scan."""
    endpoints = trips.unpivot([], list(ROUTE_KEYS), "end", "locationid").filter(
        isnotnull("locationid")
    )
    return endpoints.groupBy("locationid").agg(
        count_if(col("end") == "pulocationid").alias("pickups"),
        count_if(col("end") == "dolocationid").alias("dropoffs"),
    )


def traffic_balance(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return pickups, dropoffs and net inflow for every zone, including zones with no trips."""
    return (
        zones.select("locationid", "borough", "zone")
        .join(count_trip_ends(trips), "locationid", "left")
        .fillna(0, ["pickups", "dropoffs"])
        .withColumn("net_inflow", col("dropoffs") - col("pickups"))
    )


def busiest_routes(trips: DataFrame, zones: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top routes by trip count per pickup borough, with zone names, mean distance and mean total."""
    routes = (
        _drop_null_routes(trips)
        .groupBy(*ROUTE_KEYS)
        .agg(
            trip_count(),
            avg("trip_distance").alias("mean_trip_distance"),
            avg("total_amount").alias("mean_total_amount"),
        )
    )
    window = Window.partitionBy("pickup_borough").orderBy(desc("trips"), *ROUTE_KEYS)
    top_routes = (
        join_zone_attribute(
            routes, zones, "borough", {"pulocationid": "pickup_borough"}
        )
        .withColumn("place", row_number().over(window))
        .filter(col("place") <= top_n)
    )
    metric_cols = ("trips", "mean_trip_distance", "mean_total_amount")
    enriched = join_zone_attribute(top_routes, zones, "zone", BOTH_ZONES)
    return enriched.select(
        "pickup_borough", "place", *ROUTE_KEYS, *BOTH_ZONES.values(), *metric_cols
    )


def weekly_pickup_profile(trips: DataFrame, zones: DataFrame, year: int) -> DataFrame:
    """Compute total and median pickups per borough and hour of the week from one year of trips.

    The median covers all dates of the year with that weekday; a date without trips counts as zero.
    The collected lists are bounded in size: at most 53 dates per hour and 168 hours per borough.
    """
    per_date = (
        join_zone_attribute(trips, zones, "borough", {"pulocationid": "borough"})
        .groupBy("borough", hour_of_week(PICKUP).alias("slot"), to_date(PICKUP))
        .agg(trip_count())
    )
    per_slot = per_date.groupBy("borough", "slot").agg(
        sort_array(collect_list("trips"), asc=False).alias("counts")
    )
    slots = (
        per_slot.groupBy("borough")
        .agg(map_from_entries(collect_list(struct("slot", "counts"))).alias("week"))
        .withColumn("slot", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1))))
        .withColumn("counts", try_element_at("week", "slot"))
    )
    weekday = (col("slot") / 24).cast("int")
    num_dates = get(lit(_count_dates_per_weekday(year)), weekday)
    # Counts are in descending order, so out-of-bounds indexes correspond to dates with zero trips.
    upper, lower = (
        zeroifnull(get("counts", shiftright(n, 1))) for n in (num_dates - 1, num_dates)
    )
    total = aggregate("counts", lit(0).cast("bigint"), lambda acc, count: acc + count)
    return slots.select(
        "borough",
        weekday_name_from_number(weekday).alias("day_of_week"),
        (col("slot") % 24).alias("pickup_time"),
        zeroifnull(total).alias("trips"),
        ((upper + lower) / 2).alias("median_trips"),
    )


def _count_dates_per_weekday(year: int) -> list[int]:
    start, end = year_span(year)
    counts = Counter(
        (start + timedelta(days)).isoweekday() % 7 for days in range((end - start).days)
    )
    return [counts[weekday] for weekday in range(7)]


def route_fare_percentiles(trips: DataFrame) -> DataFrame:
    """Compute the trip count and the median and 90th-percentile total per route, without interpolation."""
    quantiles = {"median_total_amount": 0.5, "p90_total_amount": 0.9}
    return exact_percentiles(
        _drop_null_routes(trips), ROUTE_KEYS, "total_amount", quantiles
    ).withColumnRenamed("count", "trips")


def estimate_distinct_routes(trips: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct routes per day, month and year with HyperLogLog (about 1% error at the default precision).

    Only one sketch per day and task is shuffled, and each day's sketches are merged in two stages so that no task
    fetches them all. Monthly and yearly estimates come from unions of the daily sketches.
    """
    daily_sketches = (
        _drop_null_routes(trips)
        .withColumn("tasks", floor(spark_partition_id() / _TASKS_PER_UNION))
        .groupBy(to_date(PICKUP).alias("day"), "tasks")
        .agg(
            trip_count(),
            hll_sketch_agg(xxhash64(*ROUTE_KEYS), precision).alias("sketch"),
        )
        .groupBy("day")
        .agg(F.sum("trips").alias("trips"), hll_union_agg("sketch").alias("sketch"))
    )
    day = col("day")
    periods = {
        "day": day.cast("string"),
        "month": format_month(day),
        "year": F.year(day).cast("string"),
    }
    return (
        daily_sketches.withColumns(periods)
        .unpivot(["trips", "sketch"], list(periods), "grain", "period")
        .groupBy("grain", "period")
        .agg(
            F.sum("trips").alias("trips"),
            distinct_count(hll_union_agg("sketch")).alias("routes"),
        )
    )
