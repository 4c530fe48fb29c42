"""Train and evaluate the travel time model using a time-based split."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cabmeter.functions.times import midnight
from cabmeter.models.store import save_model
from cabmeter.models.travel_time import (
    compare_with_baselines,
    fit_travel_time,
    predict_minutes,
)
from cabmeter.operators.cleaning import ANALYSIS_PROFILE, CleaningProfile
from cabmeter.operators.features import timed_rows
from cabmeter.schemas import PICKUP
from cabmeter.sources.files import child
from cabmeter.sources.reports import TEST_PREDICTIONS, write_report
from cabmeter.sources.tables import write_table
from cabmeter.sources.trips import read_trips


def train_travel_time(
    spark: SparkSession,
    trips_path: str,
    model_path: str,
    test_from: date,
    profile: CleaningProfile = ANALYSIS_PROFILE,
) -> DataFrame:
    """Train on trips before ``test_from``, save the model, and return predictions for the remaining trips.

    The predictions are saved with the model, along with a report comparing their error to two simple baselines.
    """
    trips = timed_rows(read_trips(spark, trips_path), profile).filter(
        col("trip_distance") > 0
    )
    train_df = trips.filter(col(PICKUP) < midnight(test_from))
    test_df = trips.filter(col(PICKUP) >= midnight(test_from))
    model = fit_travel_time(train_df)
    save_model(spark, model, model_path, overwrite=True)
    scoring_df = test_df.select(
        PICKUP, "pulocationid", "dolocationid", "trip_distance", "minutes"
    )
    predictions = write_table(
        predict_minutes(scoring_df, model), child(model_path, TEST_PREDICTIONS)
    )
    write_report(spark, model_path, compare_with_baselines(train_df, predictions))
    return predictions
