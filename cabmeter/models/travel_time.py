"""Trip duration models."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    exp,
    lit,
    log,
    log1p,
    regr_intercept,
    regr_slope,
)

from cabmeter.functions.numbers import clamp
from cabmeter.functions.sketches import quantile_sketch, quantiles
from cabmeter.functions.times import hour_of_week
from cabmeter.models.linear import LinearModel, ModelSpec, Penalty, error_aggregates
from cabmeter.models.training import build_trainer
from cabmeter.operators.features import MAX_RIDE_MINUTES
from cabmeter.operators.sampling import SPLIT_COLUMN, TEST, TRAIN, ride_key, with_split
from cabmeter.schemas import PICKUP

# Lightweight model for the live stream, using only hour and distance.
SIMPLE_TRAVEL_SPEC = ModelSpec("minutes", numbers=("trip_hour", "trip_distance"))

# Traffic has a multiplicative effect on duration, and long trips have a higher average speed than short ones,
# so log duration is modelled as a quadratic function of log distance.
TRAVEL_SPEC = ModelSpec(
    "log_minutes",
    numbers=("log_distance", "log_distance_squared"),
    categories=("pulocationid", "dolocationid", "hour_of_week"),
)

_PENALTIES = tuple(
    Penalty(0.5, reg_param) for reg_param in (0.0003, 0.001, 0.003, 0.01, 0.03)
)
_MIN_TRIP_MINUTES = 1 / 60
_SKETCH_SIZE = 256


def _with_features(trips: DataFrame) -> DataFrame:
    log_distance = log1p("trip_distance")
    return trips.withColumns(
        {
            "log_distance": log_distance,
            "log_distance_squared": log_distance * log_distance,
            "hour_of_week": hour_of_week(PICKUP),
        }
    )


def fit_travel_time(trips: DataFrame) -> LinearModel:
    """Fit the travel time model in one scan. Trips must have positive ``minutes`` and distance.

    A 20% holdout set selects the regularisation strength, which controls shrinkage for rare locations.
    The final model is then refitted on all trips.
    """
    features_df = with_split(_with_features(trips), ride_key()).withColumn(
        TRAVEL_SPEC.target, log("minutes")
    )
    trainer = build_trainer(features_df, TRAVEL_SPEC, col(SPLIT_COLUMN))
    candidates = trainer.fit_each(_PENALTIES, [TRAIN])
    best_model = min(
        candidates, key=lambda model: trainer.errors(model, [TEST]).mse or 0
    )
    return trainer.fit(trainer.parts, best_model.penalty)


def predict_minutes(trips: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``predicted_minutes``, the typical duration of such a trip, clamped to a positive, plausible range."""
    scored_df = model.transform(_with_features(trips))
    log_minutes = clamp(
        col("prediction"), math.log(_MIN_TRIP_MINUTES), math.log(MAX_RIDE_MINUTES)
    )
    return scored_df.select(*trips.columns, exp(log_minutes).alias("predicted_minutes"))


def compare_with_baselines(
    train_df: DataFrame, scored_df: DataFrame
) -> dict[str, float | None]:
    """Compute the mean absolute error of the model, the training median and a linear regression on distance."""
    median, intercept, slope = train_df.agg(
        quantiles(quantile_sketch("minutes", _SKETCH_SIZE), 0.5)[0],
        regr_intercept("minutes", "trip_distance"),
        regr_slope("minutes", "trip_distance"),
    ).first()
    predictions = {
        "model": col("predicted_minutes"),
        "median": lit(median),
        "line": lit(intercept) + lit(slope) * col("trip_distance"),
    }
    errors = (
        error_aggregates("minutes", name)["mae"].alias(f"{name}_mae")
        for name in predictions
    )
    return (
        scored_df.withColumns(predictions)
        .agg(count("*").alias("rows"), *errors)
        .first()
        .asDict()
    )
