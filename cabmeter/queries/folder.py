"""Helpers for accessing the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cabmeter.plans.serving_models import TrainingConfig, fit_and_save
from cabmeter.schemas import MESSAGES_SCHEMA
from cabmeter.sources.files import child
from cabmeter.sources.scratch import create_scratch_folder
from cabmeter.sources.tables import read_table
from cabmeter.sources.trips import read_trips, read_zones
from cabmeter.streaming.topics import FolderTopic


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return child(str(data_dir), f"{table_name}.parquet")


def load_trips(spark: SparkSession, data_dir: str, keyed: bool = False) -> DataFrame:
    """Load the raw trips, including their record keys if ``keyed`` is set."""
    return read_trips(spark, table_path(data_dir, "trips"), keyed=keyed)


def load_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zone lookup table."""
    return read_zones(spark, table_path(data_dir, "zones"))


def load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trip messages as a batch DataFrame."""
    return read_table(spark, table_path(data_dir, "trip_messages"), MESSAGES_SCHEMA)


def get_message_topic(data_dir: str) -> FolderTopic:
    """Return the trip messages as a topic for streaming jobs."""
    return FolderTopic(table_path(data_dir, "trip_messages"))


def saved_model(spark: SparkSession, data_dir: str, config: TrainingConfig) -> str:
    """Fit a model on all trips in ``data_dir``, save it to a scratch directory and return its path."""
    model_path = create_scratch_folder(spark, "model")
    fit_and_save(spark, table_path(data_dir, "trips"), model_path, config)
    return model_path
