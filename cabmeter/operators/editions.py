"""Editions (versions) of monthly files. A higher edition supersedes earlier ones for the same month."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cabmeter.operators.joins import broadcast_if_small
from cabmeter.sources.tables import create_local_dataframe


def get_latest_editions(deliveries: DataFrame) -> dict[date, int]:
    """Return the highest delivered edition for each month."""
    return dict(deliveries.groupBy("file_month").agg(F.max("edition")).collect())


def filter_by_editions(
    deliveries: DataFrame, editions: Mapping[date, int]
) -> DataFrame:
    """Return the rows matching the given month and edition pairs. The month filter is pushed down to the scan."""
    editions_df = create_local_dataframe(
        deliveries.sparkSession, editions.items(), "file_month date, edition int"
    )
    return (
        deliveries.filter(col("file_month").isin(list(editions)))
        .join(
            broadcast_if_small(editions_df, known_rows=len(editions)),
            editions_df.columns,
            "left_semi",
        )
        .select(*deliveries.columns)
    )
