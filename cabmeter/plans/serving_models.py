"""Train serving models on all trips, with no holdout set."""

from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from cabmeter.models.fares import FARE_SPEC, PRICE_SPEC
from cabmeter.models.linear import NO_PENALTY, LinearModel, ModelSpec, Penalty
from cabmeter.models.store import save_model
from cabmeter.models.training import fit_model
from cabmeter.models.travel_time import SIMPLE_TRAVEL_SPEC
from cabmeter.operators.features import model_rows, price_rows, timed_rows
from cabmeter.sources.reports import write_report
from cabmeter.sources.trips import read_trips


@dataclass(frozen=True)
class TrainingConfig:
    """A model spec and the transformation that builds its training data from raw trips."""

    spec: ModelSpec
    rows: Callable[[DataFrame], DataFrame]


FARE_CONFIG = TrainingConfig(FARE_SPEC, model_rows)
PRICE_CONFIG = TrainingConfig(PRICE_SPEC, price_rows)
MINUTES_CONFIG = TrainingConfig(SIMPLE_TRAVEL_SPEC, timed_rows)
TRAINING_CONFIGS = {
    "fare": FARE_CONFIG,
    "price": PRICE_CONFIG,
    "minutes": MINUTES_CONFIG,
}


def fit_and_save(
    spark: SparkSession,
    trips_path: str,
    model_path: str,
    recipe: TrainingConfig,
    penalty: Penalty = NO_PENALTY,
) -> LinearModel:
    """Fit a model in a single scan and save it with a training summary, overwriting any existing model."""
    model = fit_model(recipe.rows(read_trips(spark, trips_path)), recipe.spec, penalty)
    save_model(spark, model, model_path, overwrite=True)
    write_report(spark, model_path, asdict(model.fit))
    return model
