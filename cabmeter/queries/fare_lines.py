"""Linear regression of total amount on trip distance: predictions and error analysis."""

from pyspark.sql import DataFrame, SparkSession

from cabmeter.models import distance_lines
from cabmeter.operators.cleaning import DISTANCE_PROFILE, clean
from cabmeter.queries.folder import load_trips, load_zones
from cabmeter.queries.sql_parts import ZONE_JOINS, DISTANCE_ROWS
from cabmeter.schemas import PICKUP

_LINE = """
    CASE WHEN count(DISTINCT trip_distance) > 1 THEN regr_intercept(total_amount, trip_distance) END AS intercept,
    CASE WHEN count(DISTINCT trip_distance) > 1 THEN regr_slope(total_amount, trip_distance) END AS slope"""
_PREDICTED_ROWS = f"""(
    SELECT *, intercept + slope * trip_distance AS prediction
    FROM {DISTANCE_ROWS} JOIN (SELECT {_LINE} FROM {DISTANCE_ROWS}) ON true
)"""


def _distance_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(load_trips(spark, data_dir), DISTANCE_PROFILE)


def what_if_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the total amount for four distances using a regression fitted on all trips."""
    return distance_lines.predict_totals_for_distances(_distance_rows(spark, data_dir))


WHAT_IF_FARES_SQL = f"""
SELECT trip_distance, intercept + slope * trip_distance AS prediction, intercept, slope
FROM (SELECT unnest([1.1, 5.5, 10.5, 30.0]::DOUBLE[]) AS trip_distance, *
      FROM (SELECT {_LINE} FROM {DISTANCE_ROWS}))
"""


def per_zone_fare_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a base price (intercept) and a price per mile (slope) for each pickup zone."""
    return distance_lines.fit_lines_per_zone(
        _distance_rows(spark, data_dir), load_zones(spark, data_dir)
    )


PER_ZONE_FARE_LINES_SQL = f"""
SELECT pulocationid, zone AS pickup_zone, count(*) AS trips, {_LINE},
       CASE WHEN count(DISTINCT trip_distance) > 1 AND count(DISTINCT total_amount) > 1
            THEN corr(total_amount, trip_distance) ** 2 END AS r2
FROM {DISTANCE_ROWS} LEFT JOIN zones ON locationid = pulocationid GROUP BY ALL
"""


def fare_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize actual total amounts per mile band to show where a linear model fits poorly."""
    return distance_lines.totals_per_mile_band(_distance_rows(spark, data_dir))


FARE_BY_DISTANCE_BAND_SQL = f"""
SELECT greatest(floor(trip_distance), -1)::INT AS miles, count(*) AS trips, avg(total_amount) AS mean_total_amount,
       stddev_samp(total_amount) AS stdev_total_amount, median(total_amount) AS median_total_amount
FROM {DISTANCE_ROWS} GROUP BY ALL
"""


def fare_error_by_borough_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction error per borough pair to show where the regression over- or underestimates fares."""
    return distance_lines.errors_per_borough_pair(
        _distance_rows(spark, data_dir), load_zones(spark, data_dir)
    )


FARE_ERROR_BY_BOROUGH_PAIR_SQL = f"""
SELECT pickup.borough AS pickup_borough, dropoff.borough AS dropoff_borough, count(*) AS trips,
       avg(total_amount) AS mean_total_amount, avg(prediction) AS mean_prediction,
       sqrt(avg((total_amount - prediction) ** 2)) AS rmse
FROM {_PREDICTED_ROWS} {ZONE_JOINS} GROUP BY ALL
"""


def overcharged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that cost far more than their distance predicts, to investigate disputes and faulty meters."""
    trip_columns = (
        "vendorid",
        PICKUP,
        "pulocationid",
        "dolocationid",
        "ratecodeid",
        "payment_type",
    )
    return distance_lines.find_high_fare_outliers(
        _distance_rows(spark, data_dir).select(
            *trip_columns, "trip_distance", "total_amount"
        )
    )


OVERCHARGED_TRIPS_SQL = f"""
SELECT vendorid, tpep_pickup_datetime, pulocationid, dolocationid, ratecodeid, payment_type, trip_distance,
       total_amount, prediction, total_amount - prediction AS excess
FROM {_PREDICTED_ROWS}
QUALIFY excess > 5 * sqrt(avg(excess ** 2) OVER ())
"""


def trimmed_distance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively drop outliers and refit the regression so that faulty records don't bias it."""
    return distance_lines.fit_trimmed_regression(_distance_rows(spark, data_dir))
