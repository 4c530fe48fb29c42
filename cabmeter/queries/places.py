"""Location queries: traffic and demand by zone, borough and route."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cabmeter.models.demand import forecast_pickups
from cabmeter.operators import routes
from cabmeter.operators.cleaning import DEFAULT_YEAR, clean, year_span
from cabmeter.operators.features import timed_rows
from cabmeter.operators.occupancy import occupancy_by_hour
from cabmeter.queries.folder import load_trips, load_zones
from cabmeter.queries.sql_parts import ZONE_JOINS, CLEAN_TRIPS


def zone_traffic_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pickup and dropoff counts per zone to identify cab shortages and surpluses."""
    return routes.traffic_balance(
        clean(load_trips(spark, data_dir)), load_zones(spark, data_dir)
    )


ZONE_TRAFFIC_BALANCE_SQL = f"""
SELECT *, dropoffs - pickups AS net_inflow
FROM (
    SELECT locationid, borough, zone,
           (SELECT count(*) FROM {CLEAN_TRIPS} WHERE pulocationid = locationid) AS pickups,
           (SELECT count(*) FROM {CLEAN_TRIPS} WHERE dolocationid = locationid) AS dropoffs
    FROM zones
)
"""


def top_routes_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest routes per pickup borough, with zone names, mean distance and mean total amount."""
    return routes.busiest_routes(
        clean(load_trips(spark, data_dir)), load_zones(spark, data_dir)
    )


TOP_ROUTES_BY_BOROUGH_SQL = f"""
SELECT pickup.borough AS pickup_borough,
       row_number() OVER (PARTITION BY pickup.borough ORDER BY trips DESC, pulocationid, dolocationid)::INT AS place,
       pulocationid, dolocationid, pickup.zone AS pickup_zone, dropoff.zone AS dropoff_zone,
       trips, mean_trip_distance, mean_total_amount
FROM (
    SELECT pulocationid, dolocationid, count(*) AS trips,
           avg(trip_distance) AS mean_trip_distance, avg(total_amount) AS mean_total_amount
    FROM {CLEAN_TRIPS} WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL GROUP BY ALL
) {ZONE_JOINS}
QUALIFY place <= 10
"""


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and median pickups by borough, weekday and hour."""
    return routes.weekly_pickup_profile(
        clean(load_trips(spark, data_dir)), load_zones(spark, data_dir), DEFAULT_YEAR
    )


WEEKDAY_HOUR_DEMAND_SQL = f"""
WITH counts AS (
    SELECT borough, date_trunc('hour', tpep_pickup_datetime) AS slot, count(*) AS trips
    FROM {CLEAN_TRIPS} LEFT JOIN zones ON locationid = pulocationid GROUP BY ALL
), grid AS (
    SELECT borough, unnest(range(TIMESTAMP '2021-01-01', TIMESTAMP '2022-01-01', INTERVAL 1 HOUR)) AS slot
    FROM (SELECT DISTINCT borough FROM counts)
)
SELECT grid.borough, dayname(grid.slot) AS day_of_week, hour(grid.slot)::INT AS pickup_time,
       sum(coalesce(trips, 0))::BIGINT AS trips, median(coalesce(trips, 0))::DOUBLE AS median_trips
FROM grid LEFT JOIN counts ON counts.borough IS NOT DISTINCT FROM grid.borough AND counts.slot = grid.slot
GROUP BY ALL
"""


def approx_route_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 90th-percentile total amount per route, as a fare guide robust to outliers."""
    return routes.route_fare_percentiles(clean(load_trips(spark, data_dir)))


def approx_routes_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct routes per day, month and year."""
    return routes.estimate_distinct_routes(clean(load_trips(spark, data_dir)))


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast December's daily pickups per location from the preceding months, and include the actual counts."""
    start_date, end_date = year_span(DEFAULT_YEAR)
    return forecast_pickups(
        clean(load_trips(spark, data_dir)),
        start_date,
        date(DEFAULT_YEAR, 12, 1),
        end_date,
    )


def occupied_cabs_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and peak number of concurrently occupied cabs per hour."""
    return occupancy_by_hour(timed_rows(load_trips(spark, data_dir)), DEFAULT_YEAR)


OCCUPIED_CABS_BY_HOUR_SQL = f"""
WITH rides AS (
    SELECT tpep_pickup_datetime AS began, tpep_dropoff_datetime AS ended FROM {CLEAN_TRIPS}
    WHERE ended > began AND ended < began + INTERVAL 180 MINUTE
), stretches AS (
    SELECT hour_start, greatest(began, hour_start) AS since, least(ended, hour_start + INTERVAL 1 HOUR) AS till
    FROM (SELECT *, unnest(range(date_trunc('hour', began), ended, INTERVAL 1 HOUR)) AS hour_start FROM rides)
), peaks AS (
    SELECT DISTINCT ON (hour_start) hour_start, count(*) AS peak_cabs, instant AS peak_at
    FROM (SELECT DISTINCT hour_start, since AS instant FROM stretches) JOIN stretches USING (hour_start)
    WHERE since <= instant AND instant < till GROUP BY hour_start, instant ORDER BY hour_start, peak_cabs DESC, instant
), totals AS (
    SELECT hour_start, count(*) AS trips, sum(date_diff('microsecond', since, till)) / 3600e6 AS cab_hours
    FROM stretches GROUP BY ALL
)
SELECT hour_start, coalesce(trips, 0) AS trips_under_way, coalesce(cab_hours, 0) AS mean_cabs,
       coalesce(peak_cabs, 0) AS peak_cabs, peak_at
FROM range(TIMESTAMP '2021-01-01', TIMESTAMP '2022-01-01', INTERVAL 1 HOUR) hours(hour_start)
LEFT JOIN totals USING (hour_start) LEFT JOIN peaks USING (hour_start)
"""
