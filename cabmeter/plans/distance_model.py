"""Baseline fare model: a linear regression of total amount on trip distance."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import to_json

from cabmeter.models.distance_lines import QUOTED_DISTANCES
from cabmeter.models.fares import DISTANCE_SPEC, evaluate
from cabmeter.models.store import save_model
from cabmeter.operators.cleaning import DISTANCE_PROFILE, CleaningProfile, clean
from cabmeter.operators.sampling import SPLIT_COLUMN, record_key, with_split
from cabmeter.operators.summaries import numeric_summaries
from cabmeter.sources.reports import write_report
from cabmeter.sources.trips import read_trips


def train_distance_model(
    spark: SparkSession,
    trips_path: str,
    model_path: str,
    profile: CleaningProfile = DISTANCE_PROFILE,
    distances: Sequence[float] = QUOTED_DISTANCES,
) -> DataFrame:
    """Clean and split the trips, fit and save the linear model, and return every row with its prediction.

    A report saved with the model contains statistics for both columns, the row count and error metrics
    for each split, and the predicted totals for ``distances``.
    """
    columns = ["trip_distance", "total_amount"]
    trips = read_trips(spark, trips_path, keyed=True)
    df = with_split(clean(trips, profile), record_key()).select(*columns, SPLIT_COLUMN)
    observation = Observation()
    evaluation = evaluate(
        df.observe(observation, to_json(numeric_summaries(columns)).alias("json")),
        DISTANCE_SPEC,
    )
    model = evaluation.model
    save_model(spark, model, model_path, overwrite=True)

    statistics = json.loads(observation.get["json"]) if model.fit.train_rows else []
    quotes = {
        miles: model.intercept + model.weight("trip_distance") * miles
        for miles in distances
    }
    write_report(
        spark,
        model_path,
        {**evaluation.report(), "columns": statistics, "quotes": quotes},
    )
    return model.transform(df)
