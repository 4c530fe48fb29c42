"""Taxi usage queries: the analysis table, and trip volume over time and by payment type."""

from pyspark.sql import DataFrame, SparkSession

from cabmeter.operators import catalog, usage
from cabmeter.operators.cleaning import DEFAULT_YEAR, clean, year_span
from cabmeter.operators.zones import with_zones
from cabmeter.plans.analysis import analyze_usage
from cabmeter.queries.folder import table_path, load_trips, load_zones
from cabmeter.queries.sql_parts import (
    ZONE_JOINS,
    CLEAN_TRIPS,
    PROFILE_FILTERS,
    PAYMENT_LABEL,
)
from cabmeter.sources.scratch import create_scratch_folder


def trips_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich raw trips with pickup and dropoff dates, hours and zone names."""
    return with_zones(load_trips(spark, data_dir), load_zones(spark, data_dir))


TRIPS_WITH_ZONES_SQL = f"""
SELECT vendorid AS vender_id,
       tpep_pickup_datetime::DATE AS pickup_date, tpep_dropoff_datetime::DATE AS dropoff_date,
       hour(tpep_pickup_datetime)::INT AS pickup_time, hour(tpep_dropoff_datetime)::INT AS dropoff_time,
       passenger_count, trip_distance, fare_amount, tip_amount, tolls_amount, total_amount, payment_type,
       pickup.zone AS pickup_zone, dropoff.zone AS dropoff_zone
FROM trips {ZONE_JOINS}
"""


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analysis table with invalid trips removed, and register it as ``cleaned`` for SQL queries."""
    return catalog.register_tables(
        load_trips(spark, data_dir), load_zones(spark, data_dir)
    )["cleaned"]


CLEAN_TRIPS_SQL = f"{TRIPS_WITH_ZONES_SQL} WHERE {PROFILE_FILTERS['analysis']}"


def trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw trips per pickup month, newest first, to show coverage and out-of-range dates."""
    return usage.count_trips_per_month(load_trips(spark, data_dir))


TRIPS_BY_MONTH_SQL = """
SELECT date_trunc('month', tpep_pickup_datetime)::TIMESTAMP AS month, count(*) AS trips
FROM trips GROUP BY ALL ORDER BY month DESC
"""


def trips_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean trip counts per pickup date, with the weekday."""
    return usage.aggregate_trips_per_day(clean(load_trips(spark, data_dir)))


TRIPS_BY_DAY_SQL = f"""
SELECT pickup_date, dayname(pickup_date) AS day_of_week, count(*) AS trips FROM {CLEAN_TRIPS} GROUP BY ALL
"""


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean distance and mean total amount of clean trips per hour of the day."""
    return usage.aggregate_trips_per_hour(clean(load_trips(spark, data_dir)))


TRIPS_BY_HOUR_SQL = f"""
SELECT hour(tpep_pickup_datetime)::INT AS pickup_time, count(*) AS trips,
       avg(trip_distance) AS mean_trip_distance, avg(total_amount) AS mean_total_amount
FROM {CLEAN_TRIPS} GROUP BY ALL
"""


def weekday_median_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median daily count of clean trips for each weekday, ordered Sunday to Saturday."""
    return usage.weekday_medians(clean(load_trips(spark, data_dir)))


WEEKDAY_MEDIAN_TRIPS_SQL = f"""
SELECT day_of_week, median(trips)::DOUBLE AS trips, dayofweek(pickup_date)::INT AS sort_dow
FROM ({TRIPS_BY_DAY_SQL}) GROUP BY ALL ORDER BY sort_dow
"""


def daily_trips_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year's daily counts with a 7-day rolling mean and week-over-week ratio to remove seasonality."""
    return usage.daily_trend(clean(load_trips(spark, data_dir)), DEFAULT_YEAR)


DAILY_TRIPS_TREND_SQL = f"""
WITH days AS (
    SELECT pickup_date, coalesce(trips, 0) AS trips
    FROM (SELECT DATE '2021-01-01' + range::INT AS pickup_date FROM range(365))
    LEFT JOIN ({TRIPS_BY_DAY_SQL}) USING (pickup_date)
)
SELECT pickup_date, trips,
       CASE WHEN pickup_date >= DATE '2021-01-07'
            THEN avg(trips) OVER (ORDER BY pickup_date ROWS 6 PRECEDING) END AS mean_7_days,
       trips / nullif(lag(trips, 7) OVER (ORDER BY pickup_date), 0) AS week_ratio,
       (sum(trips) OVER (ORDER BY pickup_date))::BIGINT AS running_trips
FROM days
"""


def payment_fare_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean trip count, fare mean and fare standard deviation per payment type, with labels."""
    return usage.payment_stats(clean(load_trips(spark, data_dir)))


PAYMENT_FARE_STATS_SQL = f"""
SELECT payment_type, {PAYMENT_LABEL} AS payment_label, count(*) AS trips,
       avg(fare_amount) AS mean_fare_amount, stddev_samp(fare_amount) AS stdev_fare_amount
FROM {CLEAN_TRIPS} GROUP BY ALL
"""


def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment type's monthly share of clean trips, with its revenue and mean tip."""
    return usage.payment_mix(clean(load_trips(spark, data_dir)))


PAYMENT_MIX_BY_MONTH_SQL = f"""
SELECT pickup_month, payment_label, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_month) AS share,
       sum(total_amount) AS revenue, avg(tip_amount) AS mean_tip_amount
FROM (SELECT *, date_trunc('month', pickup_date)::DATE AS pickup_month, {PAYMENT_LABEL} AS payment_label
      FROM {CLEAN_TRIPS})
GROUP BY pickup_month, payment_label
"""


def sql_weekday_payment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean trips per date and payment label, using Spark SQL with the registered tables and functions."""
    catalog.register_tables(load_trips(spark, data_dir), load_zones(spark, data_dir))
    return catalog.daily_payments(spark, *year_span(DEFAULT_YEAR))


SQL_WEEKDAY_PAYMENT_REPORT_SQL = f"""
SELECT pickup_date, dayname(pickup_date) AS day_of_week, {PAYMENT_LABEL} AS payment_label, count(*) AS trips,
       count(*) FILTER (pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL) AS named_trips
FROM ({CLEAN_TRIPS_SQL}) GROUP BY ALL
"""


def trip_usage_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full usage analysis and return its main report, by month, day, weekday and payment type."""
    trips_path = table_path(data_dir, "trips")
    zones_path = table_path(data_dir, "zones")
    return analyze_usage(
        spark, trips_path, zones_path, create_scratch_folder(spark, "analysis")
    )["usage"]


TRIP_USAGE_ANALYSIS_SQL = f"""
SELECT 'payment' AS report, coalesce(payment_type::VARCHAR, 'none') AS item, trips::DOUBLE AS trips,
       mean_fare_amount, stdev_fare_amount
FROM ({PAYMENT_FARE_STATS_SQL})
UNION ALL SELECT 'month', coalesce(strftime(month, '%Y-%m'), 'none'), trips, NULL, NULL FROM ({TRIPS_BY_MONTH_SQL})
UNION ALL SELECT 'day', pickup_date::VARCHAR, trips, NULL, NULL FROM ({TRIPS_BY_DAY_SQL})
UNION ALL SELECT 'weekday', day_of_week, trips, NULL, NULL FROM ({WEEKDAY_MEDIAN_TRIPS_SQL})
"""
