"""Fare and price models: specifications, evaluation, scoring and comparison."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, struct, try_divide

from cabmeter.functions.numbers import whole_miles
from cabmeter.models.linear import (
    NO_PENALTY,
    ErrorMetrics,
    LinearModel,
    ModelSpec,
    Penalty,
    error_aggregates,
)
from cabmeter.models.training import fit_model, build_trainer
from cabmeter.operators.cleaning import DISTANCE_PROFILE, clean
from cabmeter.operators.features import fare_features, model_rows
from cabmeter.operators.sampling import SPLIT_COLUMN, TEST, TRAIN
from cabmeter.operators.usage import trip_count
from cabmeter.sources.tables import create_local_dataframe

DISTANCE_SPEC = ModelSpec("total_amount", numbers=("trip_distance",))
PRICE_SPEC = ModelSpec("total_amount", numbers=("trip_hour", "trip_distance"))
FARE_SPEC = ModelSpec(
    "total_amount",
    numbers=("passenger_count", "trip_distance", "pickup_time"),
    categories=("pickup_location_id", "dropoff_location_id", "day_of_week"),
)

# Default hyperparameters of the fare model, for runs that skip tuning.
DEFAULT_PENALTY = Penalty(alpha=0.3, reg_param=0.01)


@dataclass(frozen=True)
class Evaluation:
    """A model and its error metrics on the train and test splits."""

    model: LinearModel
    errors: Mapping[str, ErrorMetrics]

    def report(self) -> dict:
        """Return hyperparameters, convergence status and per-split row counts and metrics for a job report."""
        convergence = {
            "converged": self.model.fit.converged,
            "iterations": self.model.fit.iterations,
        }
        split_metrics = {
            split: metrics.as_dict() for split, metrics in self.errors.items()
        }
        return asdict(self.model.penalty) | convergence | split_metrics


def evaluate_penalties(
    df: DataFrame, spec: ModelSpec, penalties: Sequence[Penalty]
) -> list[Evaluation]:
    """Fit one model per penalty on the train split and evaluate it on both splits, in a single scan."""
    trainer = build_trainer(df, spec, col(SPLIT_COLUMN))
    return [
        Evaluation(
            model, {split: trainer.errors(model, [split]) for split in (TRAIN, TEST)}
        )
        for model in trainer.fit_each(penalties, [TRAIN])
    ]


def evaluate(
    df: DataFrame, spec: ModelSpec, penalty: Penalty = NO_PENALTY
) -> Evaluation:
    """Run ``evaluate_penalties`` for a single penalty."""
    return evaluate_penalties(df, spec, [penalty])[0]


def score_trips(
    trips: DataFrame, model: LinearModel, output_col: str = "prediction"
) -> DataFrame:
    """Add the full fare model's prediction to raw trips, leaving existing columns unchanged."""
    feature_cols = (expr.alias(name) for name, expr in fare_features().items())
    features_df = trips.select(struct(*trips.columns).alias("trip"), *feature_cols)
    return model.transform(features_df, output_col).select("trip.*", output_col)


def compare_models(
    split_trips: DataFrame, tuned_penalty: Penalty = DEFAULT_PENALTY
) -> DataFrame:
    """Return error metrics for the distance-only, full and tuned models on both splits of raw trips."""
    distance_eval = evaluate(clean(split_trips, DISTANCE_PROFILE), DISTANCE_SPEC)
    full_eval, tuned_eval = evaluate_penalties(
        model_rows(split_trips, SPLIT_COLUMN), FARE_SPEC, [NO_PENALTY, tuned_penalty]
    )
    rows = []
    for name, evaluation in (
        ("distance", distance_eval),
        ("full", full_eval),
        ("tuned", tuned_eval),
    ):
        eligible_count = sum(metrics.rows for metrics in evaluation.errors.values())
        for split, metrics in evaluation.errors.items():
            rows.append(
                (
                    name,
                    split,
                    eligible_count,
                    metrics.rows,
                    metrics.mse,
                    metrics.rmse,
                    metrics.r2,
                )
            )
    metrics_ddl = (
        "eligible_trips bigint, trips bigint, mse double, rmse double, r2 double"
    )
    return create_local_dataframe(
        split_trips.sparkSession, rows, f"model string, split string, {metrics_ddl}"
    )


def errors_per_mile_band(
    features_df: DataFrame, is_held_out: Column, penalty: Penalty = DEFAULT_PENALTY
) -> DataFrame:
    """Fit the fare model on the training rows and compute holdout error metrics per one-mile band.

    ``bias`` is positive where the model overpredicts; ``relative_mae`` is the MAE divided by the mean total.
    """
    model = fit_model(features_df.filter(~is_held_out), FARE_SPEC, penalty)
    metrics = error_aggregates(FARE_SPEC.target, "prediction")
    return (
        model.transform(features_df.filter(is_held_out))
        .groupBy(whole_miles(col("trip_distance")).alias("miles"))
        .agg(
            trip_count(),
            avg("total_amount").alias("mean_total_amount"),
            avg(col("prediction") - col("total_amount")).alias("bias"),
            metrics["mae"],
            metrics["rmse"],
        )
        .withColumn("relative_mae", try_divide("mae", "mean_total_amount"))
    )


def build_weight_table(spark: SparkSession, model: LinearModel) -> DataFrame:
    """Return a DataFrame of the model's intercept and weights, including zero weights."""
    rows = [
        ("intercept", "", model.intercept),
        *((*term, weight) for term, weight in model.weights.items()),
    ]
    return create_local_dataframe(
        spark, rows, "feature string, label string, weight double"
    )
