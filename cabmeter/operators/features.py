"""Feature definitions for each model.

Training, batch scoring and streaming all share these definitions to prevent training-serving skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, hour, isnotnull

from cabmeter.functions.numbers import truncated
from cabmeter.functions.times import duration, minutes_between, weekday_name
from cabmeter.operators.cleaning import (
    ANALYSIS_PROFILE,
    MODEL_PROFILE,
    STREAM_PROFILE,
    CleaningProfile,
    clean,
)
from cabmeter.schemas import DROPOFF, PICKUP

# Trip fields required by the full fare model and by the hour-and-distance price model.
FARE_FIELDS = (
    PICKUP,
    "passenger_count",
    "trip_distance",
    "pulocationid",
    "dolocationid",
    "total_amount",
)
PRICE_FIELDS = (PICKUP, "trip_distance", "total_amount")

# A duration at or above this limit indicates that the meter was left running.
MAX_RIDE_MINUTES = 180


def fare_features() -> dict[str, Column]:
    """Return the full fare model's features as expressions over the trip columns."""
    return {
        "passenger_count": truncated(col("passenger_count")),
        "pickup_location_id": col("pulocationid"),
        "dropoff_location_id": col("dolocationid"),
        "trip_distance": col("trip_distance"),
        "pickup_time": hour(PICKUP),
        "day_of_week": weekday_name(PICKUP),
    }


def model_rows(
    trips: DataFrame, *kept: str, profile: CleaningProfile = MODEL_PROFILE
) -> DataFrame:
    """Clean trips and select the full fare model's features and label, followed by the ``kept`` columns."""
    features = (value.alias(name) for name, value in fare_features().items())
    return clean(trips, profile).select(*features, "total_amount", *kept)


def with_trip_hour(trips: DataFrame) -> DataFrame:
    """Add ``trip_hour``, the only derived feature of the hour-and-distance models."""
    return trips.withColumn("trip_hour", hour(PICKUP))


def price_rows(
    trips: DataFrame, profile: CleaningProfile = STREAM_PROFILE
) -> DataFrame:
    """Return training data for the live price model: short, low-fare trips with a non-null pickup time."""
    return with_trip_hour(clean(trips, profile).filter(isnotnull(PICKUP)))


def timed_rows(
    trips: DataFrame, profile: CleaningProfile = ANALYSIS_PROFILE
) -> DataFrame:
    """Return cleaned trips with a valid duration, adding ``minutes`` and ``trip_hour``."""
    trip_duration = col(DROPOFF) - col(PICKUP)
    is_valid = (col(DROPOFF) > col(PICKUP)) & (
        trip_duration < duration(minutes=MAX_RIDE_MINUTES)
    )
    valid_trips = (
        clean(trips, profile)
        .filter(is_valid)
        .withColumn("minutes", minutes_between(PICKUP, DROPOFF))
    )
    return with_trip_hour(valid_trips)
