"""Walk-forward backtest of monthly retraining, with each month scored out of sample."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from cabmeter.functions.times import month_start
from cabmeter.models.fares import PRICE_SPEC
from cabmeter.models.linear import error_aggregates
from cabmeter.models.training import build_trainer
from cabmeter.operators.features import with_trip_hour
from cabmeter.operators.joins import broadcast_if_small
from cabmeter.schemas import PICKUP
from cabmeter.sources.tables import create_local_dataframe

_FIT_SCHEMA = "test_month date, train_rows bigint, intercept double, hour_weight double, distance_weight double"


def backtest_months(trips: DataFrame) -> DataFrame:
    """Evaluate each pickup month against a regression of total on hour and distance fitted on all earlier months.

    Takes two scans regardless of the number of months: one for the monthly moments and one for the errors.
    Months whose training data has no unique solution are omitted.
    """
    features_df = with_trip_hour(trips).withColumn("test_month", month_start(PICKUP))
    trainer = build_trainer(features_df, PRICE_SPEC, col("test_month"))
    models = {
        month: trainer.fit(trainer.parts[:index])
        for index, month in enumerate(trainer.parts)
    }
    weights = [
        (
            month,
            model.fit.train_rows,
            model.intercept,
            model.weight("trip_hour"),
            model.weight("trip_distance"),
        )
        for month, model in models.items()
        if model.fit.is_unique
    ]
    weights_df = create_local_dataframe(trips.sparkSession, weights, _FIT_SCHEMA)
    prediction = expr(
        "intercept + hour_weight * trip_hour + distance_weight * trip_distance"
    )
    metrics = error_aggregates(PRICE_SPEC.target, "prediction")
    return (
        features_df.join(
            broadcast_if_small(weights_df, known_rows=len(weights)), "test_month"
        )
        .withColumn("prediction", prediction)
        .groupBy(*weights_df.columns)
        .agg(count("*").alias("test_rows"), metrics["rmse"], metrics["mae"])
        .select(
            "test_month",
            "train_rows",
            "test_rows",
            *weights_df.columns[2:],
            "rmse",
            "mae"
        )
    )
