"""Topics for reading and publishing trip messages, backed by a Parquet directory or Kafka."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, shiftleft
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cabmeter.schemas import MESSAGES_SCHEMA, to_ddl
from cabmeter.sources.files import child, is_file, glob_paths, move_into, pin_settings

# A backlog is processed in micro-batches of this size, each committed separately.
BYTES_PER_BATCH = 256 * 2**30

# A Kafka partition with more new messages than this is split across multiple tasks.
MESSAGES_PER_TASK = 2_000_000

# A Kafka message ID packs the offset into the low bits and the partition into the high bits.
_OFFSET_BITS = 48


class Topic(Protocol):
    """A message log. With ``from_latest``, a job skips existing messages on its first run."""

    from_latest: bool

    def read(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame with ``message_id``, ``topic_partition``, ``sent_at`` and ``payload``."""

    def publish(
        self, messages: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume publishing a stream of messages. See ``start_writer`` for trigger semantics."""

    def deliver(self, spark: SparkSession, outbox: str) -> None:
        """Publish the messages staged in the ``outbox`` Parquet directory. Called again after an interruption."""


def start_writer(
    writer: DataStreamWriter, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` or, if none is given, processes the available data and stops."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or a single file as a stream."""
    if is_file(spark, path):
        # The file source requires a directory or a glob, so wrap the file name in a glob that matches only that file.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    return spark.readStream.schema(schema).options(**rate_limit_options).parquet(path)


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of Parquet files. Supports a single producer with exactly-once delivery."""

    path: str
    from_latest: bool = False
    files_per_batch: int | None = None
    schema: str = to_ddl(MESSAGES_SCHEMA)

    def read(self, spark: SparkSession) -> DataFrame:
        return stream_files(spark, self.path, self.schema, self.files_per_batch)

    def deliver(self, spark: SparkSession, outbox: str) -> None:
        pin_settings(spark, self.path, publisher=outbox)
        for file in glob_paths(spark, child(outbox, "part-*")):
            move_into(spark, file, self.path)

    def publish(
        self, messages: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        # The file sink tracks batches only by ID, so it would skip a second producer's batches as already committed.
        pin_settings(messages.sparkSession, self.path, publisher=checkpoint)
        return start_writer(
            messages.writeStream.format("parquet").option("path", self.path),
            checkpoint,
            interval,
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic accessed through Spark's ``spark-sql-kafka`` connector. Publishing is at-least-once.

    ``options`` are passed through to the connector, for example ``kafka.group.id`` or ``maxOffsetsPerTrigger``.
    """

    servers: str
    name: str
    from_latest: bool = False
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return records_to_messages(
            spark.readStream.format("kafka").options(**self.read_options()).load()
        )

    def read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "latest" if self.from_latest else "earliest",
            "maxRecordsPerPartition": str(MESSAGES_PER_TASK),
            **self.options,
        }

    def publish(
        self, messages: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        writer = (
            messages_to_records(messages)
            .writeStream.format("kafka")
            .options(**self.write_options())
        )
        return start_writer(writer, checkpoint, interval)

    def deliver(self, spark: SparkSession, outbox: str) -> None:
        messages = (
            spark.read.schema(to_ddl(MESSAGES_SCHEMA))
            .parquet(outbox)
            .orderBy("message_id")
        )
        messages_to_records(messages).write.format("kafka").options(
            **self.write_options()
        ).save()

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }


def messages_to_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records."""
    return messages.select(col("payload").cast("binary").alias("value"))


def records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. ``sent_at`` is local to the session time zone, which should match the city's."""
    return records.select(
        (
            shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col("offset")
        ).alias("message_id"),
        col("partition").alias("topic_partition"),
        col("timestamp").cast("timestamp_ntz").alias("sent_at"),
        make_valid_utf8(col("value").cast("string")).alias("payload"),
    )


def topic_at(address: str, from_latest: bool = False) -> Topic:
    """Create a topic from a ``kafka://servers/name?option=value&...`` URI or a directory path."""
    if kafka_match := re.fullmatch(r"kafka://([^/]+)/([^?]+)\??(.*)", address):
        servers, name, query_string = kafka_match.groups()
        return KafkaTopic(servers, name, from_latest, dict(parse_qsl(query_string)))
    return FolderTopic(address, from_latest)
