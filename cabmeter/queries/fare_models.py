"""Training, tuning, saving and applying the fare and travel time models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cabmeter.models.backtest import backtest_months
from cabmeter.models.fares import (
    FARE_SPEC,
    DEFAULT_PENALTY,
    compare_models,
    errors_per_mile_band,
    build_weight_table,
)
from cabmeter.models.store import load_model, save_model, write_penalty
from cabmeter.models.training import fit_model
from cabmeter.models.tuning import compute_regularization_path
from cabmeter.operators.cleaning import DEFAULT_YEAR, MODEL_PROFILE, clean
from cabmeter.operators.features import model_rows
from cabmeter.operators.sampling import (
    SPLIT_COLUMN,
    TEST,
    TRAIN,
    record_key,
    with_split,
)
from cabmeter.plans import fare_model
from cabmeter.plans.distance_model import train_distance_model
from cabmeter.plans.refresh import RefreshPaths, refresh
from cabmeter.plans.scoring import score_deliveries
from cabmeter.plans.serving_models import FARE_CONFIG, fit_and_save
from cabmeter.plans.travel_time import train_travel_time
from cabmeter.queries.folder import saved_model, table_path, load_trips
from cabmeter.queries.sql_parts import (
    FITTED_VALUE,
    PROFILE_FILTERS,
    hour_and_distance_fit_sql,
)
from cabmeter.sources.scratch import create_scratch_folder


def distance_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the distance-only fare model and return predictions for the train and test sets."""
    return train_distance_model(
        spark,
        table_path(data_dir, "trips"),
        create_scratch_folder(spark, "distance-model"),
    )


def full_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an unregularized model on locations, weekday and three numeric features, and score both stored splits."""
    paths = RefreshPaths(create_scratch_folder(spark, "full-model"))
    splits = fare_model.prepare(
        spark, table_path(data_dir, "trips"), paths.sets, overwrite=False
    )
    return fare_model.train(spark, paths.sets, paths.model).model.transform(splits)


def tune_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate 25 elastic-net settings on 10% of the train set and report their errors and the best setting."""
    paths = RefreshPaths(create_scratch_folder(spark, "tuning"))
    fare_model.prepare(spark, table_path(data_dir, "trips"), paths.sets)
    return fare_model.tune(spark, paths.sets, paths.record).to_table(spark)


def train_tuned_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the elastic-net fare model with the default hyperparameters and score the train and test sets."""
    paths = RefreshPaths(create_scratch_folder(spark, "tuned-model"))
    splits = fare_model.prepare(spark, table_path(data_dir, "trips"), paths.sets)
    write_penalty(spark, DEFAULT_PENALTY, paths.record)
    return fare_model.train(
        spark, paths.sets, paths.model, paths.record
    ).model.transform(splits)


def spark_ml_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the tuned fare model as a Spark ML ``PipelineModel`` and return its test set predictions."""
    paths = RefreshPaths(create_scratch_folder(spark, "spark-ml-model"))
    fare_model.prepare(spark, table_path(data_dir, "trips"), paths.sets)
    write_penalty(spark, DEFAULT_PENALTY, paths.record)
    return fare_model.train_spark_ml(spark, paths.sets, paths.model, paths.record)


def refresh_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily retraining job on raw trips and return one row of split sizes, hyperparameters and errors."""
    output_dir = create_scratch_folder(spark, "refresh")
    return refresh(
        spark,
        table_path(data_dir, "trips"),
        output_dir,
        run_id=date.today().isoformat(),
    )


def fare_model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each model input row with the tuned model before and after a save/load round trip."""
    model_inputs = model_rows(
        with_split(load_trips(spark, data_dir, keyed=True), record_key()), SPLIT_COLUMN
    )
    model = fit_model(
        model_inputs.filter(model_inputs[SPLIT_COLUMN] == TRAIN),
        FARE_SPEC,
        DEFAULT_PENALTY,
    )
    model_path = create_scratch_folder(spark, "saved-model")
    save_model(spark, model, model_path)
    reloaded_model = load_model(spark, model_path, FARE_SPEC, DEFAULT_PENALTY)
    return reloaded_model.transform(
        model.transform(model_inputs), "reloaded_prediction"
    )


def compare_fare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the training and held-out errors of the three fare models."""
    return compare_models(
        with_split(load_trips(spark, data_dir, keyed=True), record_key())
    )


def fare_error_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tuned model's held-out error per mile band to show where its predictions are reliable."""
    model_inputs = model_rows(
        with_split(load_trips(spark, data_dir, keyed=True), record_key()), SPLIT_COLUMN
    )
    return errors_per_mile_band(
        model_inputs, is_held_out=model_inputs[SPLIT_COLUMN] == TEST
    )


def score_delivered_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest edition of each delivered month with the saved full fare model."""
    deliveries_path = table_path(data_dir, "trip_deliveries")
    model_path = saved_model(spark, data_dir, FARE_CONFIG)
    return score_deliveries(
        spark, deliveries_path, model_path, create_scratch_folder(spark, "scored")
    )


def elastic_net_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuned model's coefficients: the price effect of each location, weekday, mile, passenger and hour."""
    model_path = create_scratch_folder(spark, "elastic-net")
    return build_weight_table(
        spark,
        fit_and_save(
            spark,
            table_path(data_dir, "trips"),
            model_path,
            FARE_CONFIG,
            DEFAULT_PENALTY,
        ),
    )


def regularization_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trade-off between fit and sparsity for the 25 tuning settings, using all model input rows."""
    return compute_regularization_path(
        model_rows(load_trips(spark, data_dir)), FARE_SPEC
    )


def monthly_fare_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's error for an hour-and-distance model trained on all earlier months."""
    return backtest_months(clean(load_trips(spark, data_dir), MODEL_PROFILE))


MONTHLY_FARE_BACKTEST_SQL = f"""
WITH dated AS (
    SELECT *, date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month FROM trips WHERE {PROFILE_FILTERS["model"]}
), earlier AS (
    FROM dated JOIN (SELECT DISTINCT pickup_month AS test_month FROM dated) ON pickup_month < test_month
)
SELECT pickup_month AS test_month, train_rows, count(*) AS test_rows, intercept, hour_weight, distance_weight,
       sqrt(avg(({FITTED_VALUE} - total_amount) ** 2)) AS rmse, avg(abs({FITTED_VALUE} - total_amount)) AS mae
FROM dated JOIN {hour_and_distance_fit_sql("earlier", key="test_month")} ON fit_key = pickup_month
WHERE intercept IS NOT NULL GROUP BY ALL
"""


def travel_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict travel times for December's trips with a model trained on the earlier months."""
    output_dir = create_scratch_folder(spark, "travel-time")
    return train_travel_time(
        spark,
        table_path(data_dir, "trips"),
        output_dir,
        test_from=date(DEFAULT_YEAR, 12, 1),
    )
