"""Incrementally train the price model on the trip feed.

The streaming state is a single row with the moments of all training messages so far. These sufficient statistics
give the exact least-squares fit over the full history without reprocessing any messages.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cabmeter.models.fares import PRICE_SPEC
from cabmeter.models.moments import moments_from_covariances, from_covariances
from cabmeter.models.solvers import solve
from cabmeter.models.store import save_model
from cabmeter.operators.features import PRICE_FIELDS, price_rows
from cabmeter.operators.parsing import parse_trip_messages
from cabmeter.schemas import to_ddl
from cabmeter.sources.files import child, read_json
from cabmeter.sources.reports import REPORT_FILE, write_report
from cabmeter.sources.tables import create_local_dataframe
from cabmeter.streaming.job import StreamJob
from cabmeter.streaming.sinks import Sink

_MODEL_SUMMARY_SCHEMA = {
    "train_rows": "bigint",
    "intercept": "double",
    "hour_weight": "double",
    "distance_weight": "double",
    "mse": "double",
}


@dataclass(frozen=True)
class ModelSink(Sink):
    """Refits the model after each micro-batch and saves it once the fit has a unique solution."""

    @property
    def model_path(self) -> str:
        """Path from which pricing jobs load the current model."""
        return child(self.folder, "model")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.outputMode("complete").foreachBatch(self._refit)

    def _refit(self, moments_df: DataFrame, _batch_id: int) -> None:
        (row,) = moments_df.collect()
        moments = from_covariances(PRICE_SPEC, row)
        (model,) = solve(PRICE_SPEC, moments)
        metrics = {"train_rows": moments.count}
        if model.fit.is_unique:
            save_model(moments_df.sparkSession, model, self.model_path, overwrite=True)
            metrics |= {
                "intercept": model.intercept,
                "hour_weight": model.weight("trip_hour"),
                "distance_weight": model.weight("trip_distance"),
                "mse": moments.errors(model).mse,
            }
        write_report(moments_df.sparkSession, self.model_path, metrics)

    def read(self, spark: SparkSession) -> DataFrame:
        metrics = read_json(spark, child(self.model_path, REPORT_FILE)) or {
            "train_rows": 0
        }
        return create_local_dataframe(
            spark,
            [[metrics.get(name) for name in _MODEL_SUMMARY_SCHEMA]],
            to_ddl(_MODEL_SUMMARY_SCHEMA),
        )


def running_moments(messages: DataFrame) -> DataFrame:
    """Aggregate the price model's training messages into a single row of moments."""
    return price_rows(parse_trip_messages(messages, PRICE_FIELDS)).agg(
        *moments_from_covariances(PRICE_SPEC)
    )


def learning_job(folder: str) -> StreamJob:
    """Build a job that refits and saves the price model as messages arrive. Reading its sink gives a one-row summary."""
    return StreamJob(running_moments, ModelSink(folder))
