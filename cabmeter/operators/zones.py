"""Join trips with the zone lookup table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hour, to_date

from cabmeter.operators.joins import broadcast_if_small
from cabmeter.schemas import DROPOFF, PICKUP

PICKUP_ZONE = {"pulocationid": "pickup_zone"}
BOTH_ZONES = {**PICKUP_ZONE, "dolocationid": "dropoff_zone"}

_MEASURES = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
)
ANALYSIS_NUMERIC_COLUMNS = (
    "vender_id",
    "pickup_time",
    "dropoff_time",
    *_MEASURES,
    "payment_type",
)


def join_zone_attribute(
    df: DataFrame, zones: DataFrame, attribute: str, column_map: Mapping[str, str]
) -> DataFrame:
    """Add a zone attribute for each location ID column. ``column_map`` maps ID columns to output columns.

    The join key is the location ID because zone names aren't unique. Rows with a null or unmatched ID get a null value.
    """
    lookup = broadcast_if_small(zones.select("locationid", attribute))
    columns = [*df.columns, *column_map.values()]
    for join_key, output_column in column_map.items():
        df = df.join(lookup.toDF(join_key, output_column), join_key, "left")
    return df.select(*columns)


def with_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the analysis table: each trip with its dates, hours, amounts, and pickup and dropoff zone names."""
    return select_analysis_columns(
        join_zone_attribute(trips, zones, "zone", BOTH_ZONES), *BOTH_ZONES.values()
    )


def select_analysis_columns(trips: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the analysis table columns that don't require a join, followed by ``extra_columns``."""
    return trips.select(
        col("vendorid").alias("vender_id"),
        to_date(PICKUP).alias("pickup_date"),
        to_date(DROPOFF).alias("dropoff_date"),
        hour(PICKUP).alias("pickup_time"),
        hour(DROPOFF).alias("dropoff_time"),
        *_MEASURES,
        "payment_type",
        *extra_columns,
    )
