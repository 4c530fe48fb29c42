"""Batch scoring of newly delivered trip files."""

from pyspark.sql import DataFrame, SparkSession

from cabmeter.models.fares import FARE_SPEC, score_trips
from cabmeter.models.store import load_model
from cabmeter.operators.editions import get_latest_editions, filter_by_editions
from cabmeter.schemas import PICKUP
from cabmeter.sources.tables import replace_partitions
from cabmeter.sources.trips import read_deliveries

_OUTPUT_COLUMNS = (
    "file_month",
    PICKUP,
    "pulocationid",
    "dolocationid",
    "passenger_count",
    "trip_distance",
    "total_amount",
)


def score_deliveries(
    spark: SparkSession, deliveries_path: str, model_path: str, output: str
) -> DataFrame:
    """Score each delivered month's latest edition with a saved fare model and write the results partitioned by month.

    No cleaning rules are applied. Existing partitions for months that aren't redelivered are left unchanged.
    """
    model = load_model(spark, model_path, FARE_SPEC)
    deliveries = read_deliveries(spark, deliveries_path)
    trips = filter_by_editions(deliveries, get_latest_editions(deliveries)).select(
        *_OUTPUT_COLUMNS
    )
    return replace_partitions(score_trips(trips, model), output, ["file_month"])
