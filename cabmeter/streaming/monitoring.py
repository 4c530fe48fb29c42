"""Monitoring reports maintained as streaming aggregations.

Messages can arrive weeks late and must still be counted, so there is no watermark. The state holds one row
per key, such as a date or a payment type, so it grows over time but not with message volume.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, to_date, when

from cabmeter.functions.times import duration
from cabmeter.models.fares import PRICE_SPEC
from cabmeter.models.linear import LinearModel, error_aggregates
from cabmeter.operators.cleaning import (
    ANALYSIS_PROFILE,
    STREAM_PROFILE,
    CleaningProfile,
    clean,
)
from cabmeter.operators.features import PRICE_FIELDS, with_trip_hour
from cabmeter.operators.parsing import parse_trip_messages
from cabmeter.operators.usage import (
    payment_stats,
    aggregate_trips_per_day,
    revenue,
    trip_count,
)
from cabmeter.schemas import DROPOFF
from cabmeter.streaming.job import StreamJob
from cabmeter.streaming.pricing import make_model_transform
from cabmeter.streaming.sinks import UpsertSink

# Partial aggregation runs before the shuffle, so a few state partitions are enough at any volume.
# Each extra partition would add a checkpoint file to every micro-batch.
_SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}

_CLEANED_FIELDS = (*PRICE_FIELDS, "passenger_count")


def price_errors(messages: DataFrame, model: LinearModel) -> DataFrame:
    """Compare predicted prices with charged totals, by arrival date and whether the trip is in the model's range."""
    trips = with_trip_hour(
        parse_trip_messages(messages, PRICE_FIELDS).dropna(subset=list(PRICE_FIELDS))
    )
    error_metrics = error_aggregates("total_amount", "expected_price")
    return (
        model.transform(trips, "expected_price")
        .groupBy(
            to_date("sent_at").alias("sent_date"),
            STREAM_PROFILE.condition().alias("in_range"),
        )
        .agg(
            trip_count(),
            avg("expected_price").alias("mean_expected_price"),
            avg("total_amount").alias("mean_total_amount"),
            error_metrics["mae"],
            error_metrics["rmse"],
        )
    )


def arrival_delays(messages: DataFrame) -> DataFrame:
    """Count messages by arrival date, vendor and dropoff-to-arrival delay bucket."""
    delay = col("sent_at") - col(DROPOFF)
    delay_bucket = (
        when(delay.isNull(), "unknown")
        .when(delay < duration(), "ahead")
        .when(delay < duration(minutes=1), "minute")
        .when(delay < duration(hours=1), "hour")
        .when(delay < duration(hours=24), "day")
        .otherwise("later")
    )
    return (
        parse_trip_messages(messages, ("vendorid", DROPOFF))
        .groupBy(
            to_date("sent_at").alias("sent_date"),
            "vendorid",
            delay_bucket.alias("band"),
        )
        .agg(count("*").alias("messages"))
    )


def _build_report_job(
    folder: str, transform: Callable[[DataFrame], DataFrame], *keys: str
) -> StreamJob:
    return StreamJob(transform, UpsertSink(folder, keys), _SMALL_STATE_CONF)


def daily_trips_job(
    folder: str, profile: CleaningProfile = ANALYSIS_PROFILE
) -> StreamJob:
    """Build a job that maintains the count and revenue of cleaned trips per pickup date."""

    def build_report(messages: DataFrame) -> DataFrame:
        return aggregate_trips_per_day(
            clean(parse_trip_messages(messages, _CLEANED_FIELDS), profile), revenue()
        )

    return _build_report_job(folder, build_report, "pickup_date")


def payment_stats_job(
    folder: str, profile: CleaningProfile = ANALYSIS_PROFILE
) -> StreamJob:
    """Build a job that maintains the count and fare statistics of cleaned trips per payment type."""

    def build_report(messages: DataFrame) -> DataFrame:
        trips = parse_trip_messages(
            messages, (*_CLEANED_FIELDS, "payment_type", "fare_amount")
        )
        return payment_stats(clean(trips, profile))

    return _build_report_job(folder, build_report, "payment_type")


def price_error_job(folder: str, model_path: str) -> StreamJob:
    """Build a job that maintains daily error metrics for the saved price model."""
    return _build_report_job(
        folder,
        make_model_transform(price_errors, model_path, PRICE_SPEC),
        "sent_date",
        "in_range",
    )


def arrival_delay_job(folder: str) -> StreamJob:
    """Build a job that maintains daily message counts per vendor and delay bucket."""
    return _build_report_job(folder, arrival_delays, "sent_date", "vendorid", "band")
