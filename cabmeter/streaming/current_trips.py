"""Maintain the current trip table: live feed rides appear immediately and are superseded by monthly file records.

The table is partitioned so that an update reads only the data it can affect. Feed rows are partitioned by pickup
date. Each monthly file has two partitions: trips within that month, and the few outside it. Every update is a single
idempotent commit, so the result doesn't depend on arrival order, batch sizes or restarts. Concurrent writers are not
supported.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    lit,
    min_by,
    struct,
    to_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from cabmeter.functions.times import month_start, format_month
from cabmeter.operators.parsing import parse_lines
from cabmeter.operators.quality import RECONCILED_FIELDS
from cabmeter.schemas import DROPOFF, PICKUP, TRIP_FIELDS, TRIPS_SCHEMA, to_ddl
from cabmeter.sources.files import child
from cabmeter.sources.layouts import list_file_sizes
from cabmeter.sources.routed import OUTCOME, accepted, quarantined
from cabmeter.sources.scratch import create_temp_folder
from cabmeter.sources.snapshots import (
    Snapshot,
    rebalance_by_partition,
    merge_into_partitions,
    get_partition_names,
    read_snapshot,
    overwrite_partitions,
)
from cabmeter.sources.tables import create_local_dataframe, write_table
from cabmeter.sources.trips import read_trips
from cabmeter.streaming.ingest import route_messages
from cabmeter.streaming.job import StreamJob
from cabmeter.streaming.sinks import Sink

CURRENT_TRIPS = {**TRIPS_SCHEMA, "source": "string", "message_id": "bigint"}
QUARANTINE = "quarantine"


def merge_trip_files(spark: SparkSession, trips_path: str, folder: str) -> DataFrame:
    """Load new months into the current trip table and drop the feed rows they supersede."""
    snapshot = _get_or_create_snapshot(spark, folder)
    loaded_files = snapshot.notes["files"]
    loaded_months = snapshot.notes["months"]
    new_files = {
        file: size
        for file, size in list_file_sizes(spark, trips_path).items()
        if loaded_files.get(file) != size
    }
    if not new_files:
        return snapshot.rows
    file_month = col("file_month").cast("string")
    trips_df = read_trips(spark, trips_path, TRIP_FIELDS, only=new_files).filter(
        ~file_month.isin(loaded_months)
    )
    affected_parts = snapshot.parts.keys() & get_partition_names(
        trips_df, _feed_partition_key()
    )
    unmatched_feed_df = rebalance_by_partition(
        _exclude_matching_rides(snapshot.rows_of(affected_parts), trips_df),
        _feed_partition_key(),
    )
    merged_df = _to_storage_schema(
        trips_df.withColumn("message_id", lit(None)), "file"
    ).union(unmatched_feed_df)
    metadata = {
        "files": loaded_files | new_files,
        "months": [*loaded_months, *get_partition_names(trips_df, file_month)],
    }
    return overwrite_partitions(
        merged_df, _partition_key(), snapshot.path, snapshot, affected_parts, **metadata
    ).rows


def current_trips_job(folder: str, trips_path: str | None = None) -> StreamJob:
    """Build a job that upserts feed rides not found in any monthly file into the current trip table.

    Rides are deduplicated by keeping the lowest message id. If ``trips_path`` is given, each micro-batch also loads
    any new monthly files from that path.
    """
    return StreamJob(_route_rides, _CurrentTripsSink(folder, trips_path))


def _route_rides(messages: DataFrame) -> DataFrame:
    parsed_df = parse_lines(messages, "payload", TRIP_FIELDS)
    invalid_time_reason = when(isnull(PICKUP), "bad_pickup_time").when(
        isnull(DROPOFF), "bad_dropoff_time"
    )
    return route_messages(
        parsed_df.withColumn("reason", coalesce("reason", invalid_time_reason)),
        *TRIP_FIELDS,
    )


@dataclass(frozen=True)
class _CurrentTripsSink(Sink):
    trips_path: str | None

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._merge)

    def read(self, spark: SparkSession) -> DataFrame:
        snapshot = read_snapshot(spark, self.table)
        return (
            snapshot.rows
            if snapshot
            else create_local_dataframe(spark, [], to_ddl(CURRENT_TRIPS))
        )

    def _merge(self, batch_df: DataFrame, _batch_id: int) -> None:
        spark = batch_df.sparkSession
        quarantine_path = child(self.folder, QUARANTINE)
        with create_temp_folder(spark, "rides") as folder:
            routed_df = write_table(
                batch_df, child(folder, "rows"), [OUTCOME], overwrite=False
            )
            _merge_rides(
                accepted(routed_df), _get_or_create_snapshot(spark, self.folder)
            )
            month = format_month(to_date("sent_at"))
            merge_into_partitions(
                quarantined(routed_df),
                month,
                DataFrame.distinct,
                quarantine_path,
                read_snapshot(spark, quarantine_path),
            )
        if self.trips_path:
            merge_trip_files(spark, self.trips_path, self.folder)


def _merge_rides(rides_df: DataFrame, snapshot: Snapshot) -> None:
    days = get_partition_names(rides_df, to_date(PICKUP))
    feed_parts = [f"feed_{day}" for day in days]
    file_parts = {f"file_{day[:-2]}01" for day in days}
    file_trips_df = snapshot.rows_of(
        part
        for part in snapshot.parts
        if part in file_parts or part.startswith("stray_")
    )
    unmatched_df = _exclude_matching_rides(
        rides_df, file_trips_df.filter(to_date(PICKUP).cast("string").isin(days))
    )
    combined_df = snapshot.rows_of(feed_parts).union(
        _to_storage_schema(unmatched_df.withColumn("file_month", lit(None)), "feed")
    )
    deduplicated_df = combined_df.groupBy(*RECONCILED_FIELDS).agg(
        min_by(struct(*combined_df.columns), "message_id").alias("row")
    )
    overwrite_partitions(
        rebalance_by_partition(deduplicated_df.select("row.*"), _feed_partition_key()),
        _partition_key(),
        snapshot.path,
        snapshot,
        **snapshot.notes,
    )


def _get_or_create_snapshot(spark: SparkSession, folder: str) -> Snapshot:
    path = child(folder, "table")
    empty_df = create_local_dataframe(spark, [], to_ddl(CURRENT_TRIPS))
    return read_snapshot(spark, path) or overwrite_partitions(
        empty_df, _partition_key(), path, None, files={}, months=[]
    )


def _to_storage_schema(df: DataFrame, source: str) -> DataFrame:
    tagged_df = df.withColumn("source", lit(source))
    return tagged_df.select(
        *(col(name).cast(dtype) for name, dtype in CURRENT_TRIPS.items())
    )


def _exclude_matching_rides(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Anti-join on the reconciled fields, using a struct as the join key for null-safe equality."""
    join_key = struct(*RECONCILED_FIELDS)
    return df.join(
        reference_df.select(join_key.alias("ride")).distinct(),
        join_key == col("ride"),
        "left_anti",
    )


def _feed_partition_key() -> Column:
    return concat(lit("feed_"), to_date(PICKUP).cast("string"))


def _partition_key() -> Column:
    prefix = when(month_start(PICKUP) == col("file_month"), "file_").otherwise("stray_")
    return coalesce(
        concat(prefix, col("file_month").cast("string")), _feed_partition_key()
    )
