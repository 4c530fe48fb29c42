"""Idempotent sinks for streaming jobs.

Each sink owns a directory containing the stream's ``checkpoint`` and ``table``. On restart Spark replays the
unfinished micro-batch, and every sink here handles that without losing or duplicating rows.
"""

import sys
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cabmeter.operators.joins import upsert
from cabmeter.sources.files import child, read_json, write_json
from cabmeter.sources.routed import OUTCOME, accepted
from cabmeter.sources.snapshots import (
    merge_into_partitions,
    read_snapshot,
    write_snapshot,
)
from cabmeter.sources.tables import create_local_dataframe, write_table

Transform = Callable[[DataFrame], DataFrame]

LINES_AT_ONCE = 100_000


@dataclass(frozen=True)
class Sink(ABC):
    """Base class for writing and reading one stream's output."""

    folder: str

    @property
    def checkpoint(self) -> str:
        return child(self.folder, "checkpoint")

    @property
    def table(self) -> str:
        return child(self.folder, "table")

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer that writes the stream to this sink."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read the rows committed so far. While the stream runs, they stay readable for at least an hour."""

    def _describe(self, rows: DataFrame, **metadata: int) -> None:
        """Write the table's schema and metadata so that it can be read even when it has no data files."""
        write_json(
            rows.sparkSession,
            child(self.folder, "table.json"),
            {"schema": rows.schema.jsonValue(), **metadata},
        )

    def _description(self, spark: SparkSession) -> dict:
        metadata = read_json(spark, child(self.folder, "table.json"))
        if metadata is None:
            raise FileNotFoundError(f"No stream has written to {self.folder} yet")
        return {**metadata, "schema": StructType.fromJson(metadata["schema"])}


@dataclass(frozen=True)
class AppendSink(Sink):
    """Appends rows through Spark's file sink, whose metadata log hides files from uncommitted batches."""

    partition_by: Sequence[str] = (OUTCOME,)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        self._describe(stream)
        return (
            stream.writeStream.format("parquet")
            .partitionBy(*self.partition_by)
            .option("path", self.table)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        schema = self._description(spark)["schema"]
        return spark.read.schema(schema).parquet(self.table).select(*schema.names)


@dataclass(frozen=True)
class SnapshotSink(Sink):
    """Base class for sinks that commit a new table snapshot for every micro-batch."""

    def read(self, spark: SparkSession) -> DataFrame:
        snapshot = read_snapshot(spark, self.table)
        return (
            snapshot.rows
            if snapshot
            else create_local_dataframe(
                spark, [], self._description(spark)["schema"].toDDL()
            )
        )


@dataclass(frozen=True)
class UpsertSink(SnapshotSink):
    """Upserts a streaming aggregation by key. Intended for reports with low key cardinality.

    Each micro-batch contains the updated totals for the keys that changed, so the merge is idempotent.
    """

    keys: Sequence[str]

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        self._describe(stream)
        return stream.writeStream.outputMode("update").foreachBatch(self._merge)

    def _merge(self, updates: DataFrame, _batch_id: int) -> None:
        snapshot = read_snapshot(updates.sparkSession, self.table)
        write_snapshot(
            upsert(snapshot.rows, updates, self.keys) if snapshot else updates,
            self.table,
            snapshot,
        )


def merge_batch_idempotently(
    updates: DataFrame, batch_id: int, part: Column, merge_fn: Transform, path: str
) -> None:
    """Merge a micro-batch with ``merge_into_partitions``, skipping it if it has already been committed."""
    snapshot = read_snapshot(updates.sparkSession, path)
    if not snapshot or snapshot.notes["batch"] != batch_id:
        merge_into_partitions(updates, part, merge_fn, path, snapshot, batch=batch_id)


@dataclass(frozen=True)
class CountingSink(SnapshotSink):
    """Adds each micro-batch's counts to a partitioned table (e.g. by date), rewriting only the affected partitions."""

    count: Transform
    part: Callable[[], Column]
    add_up: Transform

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        self._describe(self.count(stream))
        return stream.writeStream.foreachBatch(self._add)

    def _add(self, batch: DataFrame, batch_id: int) -> None:
        merge_batch_idempotently(
            self.count(batch), batch_id, self.part(), self.add_up, self.table
        )


@dataclass(frozen=True)
class BatchSink(Sink):
    """Applies a batch transform to each micro-batch and writes the result to one directory per batch ID.

    A replayed batch overwrites its own directory, and readers see only completed batches. The ``then`` callback
    receives the rows read back from storage, so it can reuse the batch without caching or reparsing it.
    """

    work: Transform = lambda batch: batch
    then: Callable[[DataFrame, int], None] = lambda written_rows, batch_id: None

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._store)

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.work(batch)
        batch_path = child(self.table, f"batch={batch_id}")
        self.then(
            write_table(rows, batch_path, [OUTCOME] if OUTCOME in rows.columns else []),
            batch_id,
        )
        self._describe(rows, last_batch=batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        metadata = self._description(spark)
        batches = spark.read.schema(metadata["schema"].add("batch", "long")).parquet(
            self.table
        )
        return batches.filter(col("batch") <= metadata["last_batch"]).drop("batch")


def console_sink(folder: str, transcript: str | None = None) -> Sink:
    """Build a sink that stores all rows of a routed stream and prints the accepted ones as JSON lines.

    Lines are printed in message ID order, in bounded chunks. If a ``transcript`` directory is given, executors write
    text files there instead. After a crash, the last batch may be printed again, but it is stored only once.
    """

    def print_batch(written_rows: DataFrame, batch_id: int) -> None:
        rows = accepted(written_rows)
        partitioned = rows.repartitionByRange(
            rows.count() // LINES_AT_ONCE + 1, "message_id"
        )
        json_column = to_json(struct("*"), {"ignoreNullFields": False})
        lines = partitioned.sortWithinPartitions("message_id").select(json_column)
        if transcript:
            lines.write.mode("overwrite").text(
                child(transcript, f"batch-{batch_id:010}")
            )
        else:
            sys.stdout.writelines(f"{line}\n" for (line,) in lines.toLocalIterator())
            sys.stdout.flush()

    return BatchSink(folder, then=print_batch)
