"""Build the traffic history and use it to compute baseline demand and supply for any day."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import replace
from datetime import date
from statistics import median_low

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_dt_interval, to_date, unix_date

from cabmeter.functions.times import format_month
from cabmeter.models.demand import MARKET_KEYS, TRAFFIC_COLUMNS, hourly_traffic
from cabmeter.operators.cleaning import ANALYSIS_PROFILE, clean
from cabmeter.operators.joins import broadcast_if_small
from cabmeter.sources.scratch import materialize
from cabmeter.sources.snapshots import (
    rebalance_by_partition,
    read_snapshot,
    overwrite_partitions,
)
from cabmeter.sources.tables import create_local_dataframe
from cabmeter.sources.trips import read_trips

log = logging.getLogger(__name__)

PATTERN_WEEKS = 8

# A day with at most this fraction of its expected pickups is an outage or an artifact of bad timestamps.
_MIN_VOLUME_FRACTION = 0.1
# Weeks below this fraction of the typical volume come from bad timestamps rather than seasonality.
_OUTLIER_FRACTION = 0.02
_NEIGHBOUR_DAYS = 14


def record_traffic(
    spark: SparkSession, trips_path: str, history_path: str
) -> DataFrame:
    """Write hourly traffic per location for all clean trips. Running pricing jobs pick up the new snapshot.

    All days are written. The ``days`` metadata entry lists those that are valid for forecasting.
    """
    traffic = materialize(
        hourly_traffic(
            clean(read_trips(spark, trips_path), replace(ANALYSIS_PROFILE, year=None))
        ),
        "traffic",
    )
    day = to_date("market_hour")
    daily_df = (
        traffic.filter(col("pickups") > 0)
        .groupBy(day.alias("day"))
        .agg(F.sum("pickups").alias("pickups"))
    )
    daily_counts = daily_df.select(
        unix_date("day"), col("day").cast("string"), "pickups"
    ).collect()
    valid_epoch_days = _find_valid_days(
        {epoch_day: count for epoch_day, _, count in daily_counts}
    )
    valid_dates = sorted(
        iso_date
        for epoch_day, iso_date, _ in daily_counts
        if epoch_day in valid_epoch_days
    )

    snapshot = read_snapshot(spark, history_path)
    month = format_month(day)
    df = rebalance_by_partition(traffic, month)
    return overwrite_partitions(
        df,
        month,
        history_path,
        snapshot,
        snapshot.parts if snapshot else (),
        days=valid_dates,
    ).rows


def _find_valid_days(pickups: Mapping[int, int]) -> set[int]:
    """Return the epoch days that are neither outages nor artifacts of bad timestamps.

    Each day is compared with a centered rolling median over calendar days, which is robust to single-day spikes.
    If the window is nearly empty, the typical volume across the full history is used instead.
    """
    offsets = range(-_NEIGHBOUR_DAYS, _NEIGHBOUR_DAYS + 1)
    medians = {
        day: median_low(pickups.get(day + offset, 0) for offset in offsets)
        for day in pickups
    }
    if total := sum(medians.values()):
        # Use a volume-weighted mean so that near-empty days have little effect.
        typical_volume = sum(median**2 for median in medians.values()) / total
    else:
        typical_volume = median_low(pickups.values() or [0])
    # A median is also unreliable if it is so low that a single trip would pass the volume check.
    min_reliable_median = max(
        _OUTLIER_FRACTION * typical_volume, 1 / _MIN_VOLUME_FRACTION
    )
    expected = {
        day: median if median >= min_reliable_median else typical_volume
        for day, median in medians.items()
    }
    return {
        day
        for day, count in pickups.items()
        if count > _MIN_VOLUME_FRACTION * expected[day]
    }


def compute_baseline_traffic(
    spark: SparkSession,
    history_path: str,
    days: Iterable[date],
    weeks: int = PATTERN_WEEKS,
) -> DataFrame:
    """For each of ``days``, average the hourly traffic over the previous ``weeks`` valid days with the same weekday."""
    history = read_snapshot(spark, history_path)
    if history is None:
        raise FileNotFoundError(f"{history_path} holds no record of traffic")
    valid_dates, lookback_rows = [
        date.fromisoformat(iso_date) for iso_date in history.notes["days"]
    ], []
    for day in days:
        matching_dates = [
            past
            for past in valid_dates
            if past < day and past.weekday() == day.weekday()
        ][-weeks:]
        lookback_rows += (
            (past, (day - past).days, len(matching_dates)) for past in matching_dates
        )
        if not matching_dates:
            log.warning(
                "No traffic is on record before %s, so its prices aren't adjusted", day
            )
    lookback_df = broadcast_if_small(
        create_local_dataframe(
            spark, lookback_rows, "past date, days_later int, weeks int"
        ),
        len(lookback_rows),
    )
    return (
        history.rows_of({f"{past:%Y-%m}" for past, _, _ in lookback_rows})
        .join(lookback_df, to_date("market_hour") == col("past"))
        .withColumn("market_hour", col("market_hour") + make_dt_interval("days_later"))
        .groupBy(*MARKET_KEYS)
        .agg(
            *(
                (F.sum(name) / F.max("weeks")).alias(f"usual_{name}")
                for name in TRAFFIC_COLUMNS
            )
        )
    )
