"""Streaming price predictions from saved models.

Each model is loaded once at job startup and applied as column expressions. Messages that can't be priced
are quarantined in the same pass and the same commit.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from cabmeter.functions.times import month_start
from cabmeter.models.fares import FARE_SPEC, PRICE_SPEC, score_trips
from cabmeter.models.linear import LinearModel, ModelSpec
from cabmeter.models.store import list_versions, load_model, load_version
from cabmeter.models.travel_time import SIMPLE_TRAVEL_SPEC
from cabmeter.operators.features import with_trip_hour
from cabmeter.operators.parsing import parse_lines
from cabmeter.schemas import PICKUP
from cabmeter.streaming.ingest import route_messages
from cabmeter.streaming.job import StreamJob
from cabmeter.streaming.sinks import AppendSink, BatchSink, console_sink

# Required model inputs, mapped to the rejection reason used when they are missing.
_REASON_IF_MISSING = {
    PICKUP: "bad_pickup_time",
    "trip_distance": "no_distance",
    "passenger_count": "no_passenger_count",
}


def validate_messages(
    messages: DataFrame, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Parse pickup time, distance and any extra fields, and add a rejection ``reason`` column.

    The reason is null for valid messages. Otherwise it is the first parse error or the first missing required field.
    """
    fields = (PICKUP, "trip_distance", *extra_fields)
    missing_reasons = (
        when(isnull(name), reason)
        for name, reason in _REASON_IF_MISSING.items()
        if name in fields
    )
    parsed = parse_lines(messages, "payload", fields)
    return parsed.withColumns(
        {"reason": coalesce("reason", *missing_reasons), "pickup_ts": col(PICKUP)}
    )


def unpriceable_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that fail validation for the price model, with their rejection reasons."""
    rejected = validate_messages(messages).filter(isnotnull("reason"))
    return rejected.select(
        "message_id", "topic_partition", "sent_at", "reason", "payload"
    )


def price_messages(
    messages: DataFrame, model: LinearModel, carried: Sequence[str] = ()
) -> DataFrame:
    """Predict ``expected_price`` from hour and distance and route the messages, passing through ``carried`` columns."""
    priced = model.transform(
        with_trip_hour(validate_messages(messages)), "expected_price"
    )
    return route_messages(
        priced, *carried, "pickup_ts", "trip_distance", "trip_hour", "expected_price"
    )


def price_with_fare_model(messages: DataFrame, model: LinearModel) -> DataFrame:
    """Predict ``expected_price`` with the full fare model, exactly as in batch scoring, and route the messages."""
    fields = ("pulocationid", "dolocationid", "passenger_count")
    priced = score_trips(validate_messages(messages, fields), model, "expected_price")
    return route_messages(
        priced, "pickup_ts", *fields, "trip_distance", "expected_price"
    )


def estimate_minutes(messages: DataFrame, model: LinearModel) -> DataFrame:
    """Predict ``expected_minutes`` and route the messages. The actual dropoff time is not used."""
    predictions = model.transform(
        with_trip_hour(validate_messages(messages)), "expected_minutes"
    )
    return route_messages(predictions, "pickup_ts", "trip_distance", "expected_minutes")


def price_by_month(
    messages: DataFrame, versions: Mapping[date, LinearModel]
) -> DataFrame:
    """Price and route messages using the latest model version in effect for their arrival month.

    ``model_version`` identifies that version. The price is null if no version applies or its fit isn't unique.
    """
    version_quotes = (
        when(
            col("model_month") >= valid_from,
            struct(
                lit(valid_from).alias("model_version"),
                when(lit(model.fit.is_unique), model.numeric_part()).alias(
                    "expected_price"
                ),
            ),
        )
        for valid_from, model in sorted(versions.items(), reverse=True)
    )
    null_quote = lit(None).cast("struct<model_version: date, expected_price: double>")
    priced = (
        with_trip_hour(validate_messages(messages))
        .withColumn("model_month", month_start("sent_at"))
        .withColumn("quote", coalesce(*version_quotes, null_quote))
        .select("*", "quote.*")
    )
    return route_messages(
        priced,
        "model_month",
        "pickup_ts",
        "trip_distance",
        "expected_price",
        "model_version",
    )


def make_model_transform(
    apply_model: Callable[[DataFrame, LinearModel], DataFrame],
    model_path: str,
    spec: ModelSpec,
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that loads its model each time the job starts."""
    return lambda messages: apply_model(
        messages, load_model(messages.sparkSession, model_path, spec)
    )


def quarantine_job(folder: str) -> StreamJob:
    """Build a job that writes only the messages that can't be priced, for troubleshooting the feed."""
    return StreamJob(unpriceable_messages, AppendSink(folder, partition_by=()))


def pricing_job(
    folder: str, model_path: str, to_console: bool = False, number_runs: bool = False
) -> StreamJob:
    """Build a job that prices messages by hour and distance.

    With ``to_console``, every price is printed as well as stored. With ``number_runs``, each row records which
    run of the job wrote it.
    """
    sink = console_sink(folder) if to_console else AppendSink(folder)
    return StreamJob(
        make_model_transform(price_messages, model_path, PRICE_SPEC),
        sink,
        number_runs=number_runs,
    )


def fare_model_job(folder: str, model_path: str) -> StreamJob:
    """Build a job that prices messages with the full fare model, which includes location and weekday features."""
    return StreamJob(
        make_model_transform(price_with_fare_model, model_path, FARE_SPEC),
        AppendSink(folder),
    )


def travel_time_job(folder: str, model_path: str) -> StreamJob:
    """Build a job that estimates each trip's travel time."""
    return StreamJob(
        make_model_transform(estimate_minutes, model_path, SIMPLE_TRAVEL_SPEC),
        AppendSink(folder),
    )


def rollover_job(folder: str, versions_path: str) -> StreamJob:
    """Build a pricing job that uses monthly model versions. Each micro-batch loads new versions without a restart."""
    model_cache: dict[date, LinearModel] = {}

    def price_batch(batch: DataFrame) -> DataFrame:
        spark = batch.sparkSession
        for month in set(list_versions(spark, versions_path)) - set(model_cache):
            model_cache[month] = load_version(spark, versions_path, month, PRICE_SPEC)
        return price_by_month(batch, model_cache)

    return StreamJob(lambda messages: messages, BatchSink(folder, price_batch))
