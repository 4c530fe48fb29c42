"""The three stages of the fare model training pipeline: prepare, tune and train.

Stages communicate only through files, so each can run as a separate job.
"""

import logging
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cabmeter.models.fares import FARE_SPEC, Evaluation
from cabmeter.models.linear import NO_PENALTY, Penalty, compute_error_metrics
from cabmeter.models.spark_ml import build_model_pipeline
from cabmeter.models.store import read_penalty, save_model, write_penalty
from cabmeter.models.training import build_trainer
from cabmeter.models.tuning import (
    NUM_FOLDS,
    PENALTY_GRID,
    CrossValidationResult,
    cross_validate,
)
from cabmeter.operators.cleaning import MODEL_PROFILE, CleaningProfile
from cabmeter.operators.features import FARE_FIELDS, model_rows
from cabmeter.operators.sampling import (
    SAMPLE_FRACTION,
    SEED,
    SPLIT_COLUMN,
    TEST,
    TRAIN,
    fold_number,
    record_key,
    sample,
    with_split,
)
from cabmeter.schemas import MODEL_ROWS_SCHEMA, RECORD_KEY, to_ddl
from cabmeter.sources.files import child, exists
from cabmeter.sources.reports import TEST_PREDICTIONS, write_report
from cabmeter.sources.tables import read_table, write_table
from cabmeter.sources.trips import read_trips

log = logging.getLogger(__name__)

SPARK_ML_MODEL = "spark_ml"

_STORED = {**MODEL_ROWS_SCHEMA, RECORD_KEY: "bigint"}
_SHOWN_WITH_PREDICTION = ("trip_distance", "day_of_week", "total_amount", "prediction")


def prepare(
    spark: SparkSession,
    trips_path: str,
    sets_path: str,
    profile: CleaningProfile = MODEL_PROFILE,
    seed: int = SEED,
    overwrite: bool = True,
) -> DataFrame:
    """Clean trips, derive features, write an 80/20 train/test split, and return both splits read back from storage.

    The ``split=train`` and ``split=test`` partitions under ``sets_path`` are written in one scan and one commit,
    so they always come from the same run. Fails if the output exists and ``overwrite`` is false. Each row is
    stored with its record key so that later sampling doesn't depend on the file layout.
    """
    trips = with_split(
        read_trips(spark, trips_path, FARE_FIELDS, keyed=True), record_key(), seed=seed
    )
    features_df = model_rows(trips, RECORD_KEY, SPLIT_COLUMN, profile=profile)
    return write_table(features_df, sets_path, [SPLIT_COLUMN], overwrite).drop(
        RECORD_KEY
    )


def read_split(spark: SparkSession, sets_path: str, split: str) -> DataFrame:
    """Read one stored split without opening the other split's files."""
    partition_path = child(sets_path, f"{SPLIT_COLUMN}={split}")
    if exists(spark, partition_path):
        return read_table(spark, partition_path, _STORED)
    # An empty split has no partition directory.
    splits_df = spark.read.schema(to_ddl({**_STORED, SPLIT_COLUMN: "string"})).parquet(
        sets_path
    )
    return splits_df.filter(col(SPLIT_COLUMN) == split).select(*_STORED)


def tune(
    spark: SparkSession,
    sets_path: str,
    record_path: str,
    grid: Sequence[Penalty] = PENALTY_GRID,
    sample_share: float = SAMPLE_FRACTION,
    folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> CrossValidationResult:
    """Cross-validate the grid on a sample of the training set and write the best hyperparameters to ``record_path``."""
    sample_df = sample(
        read_split(spark, sets_path, TRAIN), record_key(), sample_share, seed
    )
    cv_result = cross_validate(
        sample_df, FARE_SPEC, fold_number(record_key(), folds, seed), grid
    )
    write_penalty(spark, cv_result.best, record_path)
    log.info(
        "Best of %d settings on %d rows: %s", len(grid), cv_result.rows, cv_result.best
    )
    return cv_result


def train(
    spark: SparkSession, sets_path: str, model_path: str, record_path: str | None = None
) -> Evaluation:
    """Fit the fare model on the training set and save it, overwriting any existing model.

    The penalty is read from ``record_path`` if given; otherwise the model is unregularized. Test set
    predictions and a report of the error metrics for both splits are saved with the model.
    """
    penalty = read_penalty(spark, record_path) if record_path else NO_PENALTY
    trainer = build_trainer(read_split(spark, sets_path, TRAIN), FARE_SPEC)
    model = trainer.fit(trainer.parts, penalty)
    save_model(spark, model, model_path, overwrite=True)

    scored_df = model.transform(read_split(spark, sets_path, TEST))
    predictions = write_table(
        scored_df.select(*_SHOWN_WITH_PREDICTION), child(model_path, TEST_PREDICTIONS)
    )
    metrics = {
        TRAIN: trainer.errors(model, trainer.parts),
        TEST: compute_error_metrics(predictions, FARE_SPEC.target),
    }
    evaluation = Evaluation(model, metrics)
    write_report(spark, model_path, evaluation.report())
    return evaluation


def train_spark_ml(
    spark: SparkSession, sets_path: str, model_path: str, record_path: str | None = None
) -> DataFrame:
    """Fit the fare model as a Spark ML ``PipelineModel``, for tools that require one, and score the test set.

    The model is saved with its encoders in the ``spark_ml`` directory, then reloaded for scoring.
    """
    penalty = read_penalty(spark, record_path) if record_path else NO_PENALTY
    train_df = read_split(spark, sets_path, TRAIN)
    save_path = child(model_path, SPARK_ML_MODEL)
    if train_df.isEmpty():
        raise ValueError(
            f"The train set in {sets_path} has no rows, and Spark ML needs some"
        )
    build_model_pipeline(FARE_SPEC, penalty).fit(train_df).write().overwrite().save(
        save_path
    )
    return (
        PipelineModel.load(save_path)
        .transform(read_split(spark, sets_path, TEST))
        .select(*_SHOWN_WITH_PREDICTION)
    )
