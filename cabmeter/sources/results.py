"""Read job output tables."""

from pyspark.sql import DataFrame, SparkSession

from cabmeter.sources.routed import OUTCOME, accepted, quarantined
from cabmeter.sources.snapshots import read_snapshot


def read_result(spark: SparkSession, path: str, quarantine: bool = False) -> DataFrame:
    """Read the current rows of an output table, or its quarantined rows if ``quarantine`` is set."""
    snapshot = read_snapshot(spark, path)
    df = snapshot.rows if snapshot else spark.read.parquet(path)
    if OUTCOME in df.columns:
        return quarantined(df) if quarantine else accepted(df)
    if quarantine:
        raise ValueError(f"The table at {path} has no quarantine")
    return df
