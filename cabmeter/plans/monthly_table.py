"""Incrementally load monthly files and their corrections into the trip table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cabmeter.operators.editions import get_latest_editions, filter_by_editions
from cabmeter.sources.files import child, read_json, write_json
from cabmeter.sources.tables import replace_partitions
from cabmeter.sources.trips import read_deliveries, read_trips

FIRST_EDITION = 1

_LEDGER = "_editions.json"


def load_first_editions(
    spark: SparkSession, trips_path: str, table_path: str
) -> DataFrame:
    """Load the original trip files for any months not yet in the table."""
    return _apply_deliveries(
        read_trips(spark, trips_path).withColumn("edition", lit(FIRST_EDITION)),
        table_path,
    )


def load_deliveries(
    spark: SparkSession, deliveries_path: str, table_path: str
) -> DataFrame:
    """Insert new months, overwrite months that have a newer edition, and return the table read back from storage."""
    return _apply_deliveries(read_deliveries(spark, deliveries_path), table_path)


def _apply_deliveries(deliveries: DataFrame, table_path: str) -> DataFrame:
    """Write the partitions for new or updated months, then record their editions in the table's manifest.

    Other partitions are left untouched. The manifest is written last, so a rerun after a failure still
    treats the interrupted months as pending and fully overwrites them.
    """
    spark = deliveries.sparkSession
    manifest_path = child(table_path, _LEDGER)
    manifest = read_json(spark, manifest_path) or {}
    pending_editions = {
        month: edition
        for month, edition in get_latest_editions(deliveries).items()
        if str(month) not in manifest or edition > manifest[str(month)]
    }
    table = replace_partitions(
        filter_by_editions(deliveries, pending_editions), table_path, ["file_month"]
    )
    write_json(
        spark,
        manifest_path,
        manifest | {str(month): edition for month, edition in pending_editions.items()},
    )
    return table
