"""Streaming ingestion jobs that parse, quarantine, archive and deduplicate trip messages."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2, unhex

from cabmeter.functions.times import month_start, read_time
from cabmeter.functions.trip_lines import line_field, strip_line_ending
from cabmeter.operators.parsing import parse_trip_messages, parse_lines
from cabmeter.schemas import (
    LINE_FIELDS,
    MESSAGES_SCHEMA,
    PICKUP,
    TRIP_FIELDS,
    TRIPS_SCHEMA,
)
from cabmeter.sources.routed import OUTCOME, route_rows
from cabmeter.streaming.job import StreamJob
from cabmeter.streaming.sinks import AppendSink

# Keep unbounded state on disk in RocksDB rather than on the heap, and checkpoint it as a changelog.
_LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def route_messages(validated_df: DataFrame, *columns: str) -> DataFrame:
    """Route messages by ``reason``: valid ones keep their id and ``columns``, the rest are quarantined unchanged."""
    return route_rows(validated_df, ["message_id", *columns], evidence=MESSAGES_SCHEMA)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse messages into typed rows and quarantine malformed ones. Time fields stay strings; ``pickup_ts`` is added."""
    parsed_df = parse_lines(messages, "payload", LINE_FIELDS, read=line_field)
    return route_messages(
        parsed_df.withColumn("pickup_ts", read_time(col(PICKUP))),
        *LINE_FIELDS,
        "pickup_ts"
    )


def archive_messages(messages: DataFrame) -> DataFrame:
    """Parse messages into the trip schema, with the arrival month as ``file_month``, and quarantine malformed ones."""
    typed_columns = {name: col(name).cast(dtype) for name, dtype in TRIP_FIELDS.items()}
    parsed_df = parse_lines(messages, "payload", TRIP_FIELDS)
    return route_messages(
        parsed_df.withColumns({**typed_columns, "file_month": month_start("sent_at")}),
        *TRIPS_SCHEMA
    )


def first_sightings(messages: DataFrame) -> DataFrame:
    """Deduplicate well-formed trip lines, keeping an arbitrary message id for each.

    Duplicates can arrive arbitrarily late, so there is no watermark: every line's digest stays in state indefinitely.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = batch["trip_line"]
            yield batch.take(pc.index_in(lines.unique(), lines))

    trips_df = parse_trip_messages(messages, (PICKUP, "total_amount")).select(
        strip_line_ending(col("payload")).alias("trip_line"),
        col(PICKUP).alias("pickup_ts"),
        "total_amount",
        "message_id",
    )
    # Streaming dropDuplicates shuffles every row. Deduplicate each Arrow batch first, so that a producer
    # stuck resending one line doesn't create a hot key that overloads a single task.
    return (
        trips_df.mapInArrow(deduplicate_within_batches, trips_df.schema)
        .withColumn("digest", unhex(sha2("trip_line", 256)))
        .dropDuplicates(["digest"])
        .drop("digest")
    )


def parsing_job(folder: str) -> StreamJob:
    """Build a job that writes typed trip rows and quarantines malformed messages."""
    return StreamJob(parse_messages, AppendSink(folder))


def archive_job(folder: str) -> StreamJob:
    """Build a job that archives the feed to a month-partitioned table that batch jobs can load with ``read_trips``."""
    return StreamJob(
        archive_messages, AppendSink(folder, partition_by=(OUTCOME, "file_month"))
    )


def deduplication_job(folder: str) -> StreamJob:
    """Build a job that writes the first occurrence of each trip and drops duplicates, including across restarts."""
    return StreamJob(
        first_sightings, AppendSink(folder, partition_by=()), _LARGE_STATE_CONF
    )
