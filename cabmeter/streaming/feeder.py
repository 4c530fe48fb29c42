"""Replay trip CSV files to a topic, one message per line."""

import time
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, repeat

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    localtimestamp,
    struct,
    xxhash64,
)

from cabmeter.operators.joins import broadcast_if_small
from cabmeter.operators.parsing import HEADER_LINE, indexed_files, extract_trip_lines
from cabmeter.operators.ranks import with_group_rank
from cabmeter.schemas import FILE_LINES_SCHEMA, MESSAGES_SCHEMA, to_ddl
from cabmeter.sources.csv_files import is_csv, read_numbered_lines
from cabmeter.sources.files import (
    child,
    glob_paths,
    pin_settings,
    read_json,
    write_json,
)
from cabmeter.sources.scratch import create_temp_folder
from cabmeter.sources.tables import create_local_dataframe, read_table, write_table
from cabmeter.streaming.topics import Topic, stream_files

# In a folder topic, replayed messages also carry their source file and line number.
REPLAYED_MESSAGES = {**MESSAGES_SCHEMA, "file_name": "string", "line_no": "bigint"}

# Lines are staged one page at a time. The first page is small to minimize startup latency. Later pages grow up to
# INTERVALS_PER_PAGE intervals of messages when rate-limited, or otherwise up to a size that saturates a cluster.
FIRST_PAGE_LINES = 1000
PAGE_GROWTH = 32
INTERVALS_PER_PAGE = 3600
LARGEST_PAGE_LINES = 2**30

_LINES_PER_TASK = 2**18


@dataclass(frozen=True)
class RateLimit:
    """Maximum number of ``messages`` to publish per interval of ``seconds``."""

    messages: int = 1
    seconds: float = 1.0

    def __post_init__(self) -> None:
        if self.messages < 1:
            raise ValueError(f"A pace must allow at least one message: {self}")


UNLIMITED = RateLimit(LARGEST_PAGE_LINES, seconds=0)


def lines_to_messages(lines: DataFrame, indexed_files_df: DataFrame) -> DataFrame:
    """Convert each non-header line to a message, stripping any row index and appending a newline."""
    return extract_trip_lines(lines, indexed_files_df).select(
        xxhash64("file_name", "line_no").alias("message_id"),
        lit(0).alias("topic_partition"),
        localtimestamp().alias("sent_at"),
        concat("trip_line", lit("\n")).alias("payload"),
        "file_name",
        "line_no",
    )


def replay(
    spark: SparkSession,
    csv_path: str,
    topic: Topic,
    folder: str,
    pace: RateLimit | None = None,
) -> None:
    """Publish all unsent lines, resuming from the checkpoint in ``folder``, and block until done.

    ``csv_path`` points to CSV files or a table of their numbered lines. Files may be added between calls. With a
    ``pace`` rate limit, messages are published in file and line order with sequential ids starting at 1. Without one,
    tasks publish in parallel with no ordering guarantee.
    """
    pin_settings(
        spark,
        folder,
        lines="csv" if is_csv(csv_path) else csv_path,
        paced=pace is not None,
    )
    if pace:
        _OrderedFeeder(spark, topic, folder, pace).send_all(csv_path)
        return
    lines_path = (
        _ingest_new_files(spark, csv_path, child(folder, "lines"))
        if is_csv(csv_path)
        else csv_path
    )
    lines = stream_files(spark, lines_path, to_ddl(FILE_LINES_SCHEMA))
    messages = lines_to_messages(
        lines, indexed_files(read_table(spark, lines_path, FILE_LINES_SCHEMA))
    )
    topic.publish(messages, child(folder, "checkpoint")).awaitTermination()


def _list_csv_files(spark: SparkSession, pattern: str) -> list[str]:
    if files := glob_paths(spark, pattern):
        return files
    raise FileNotFoundError(f"No file matches {pattern}")


def _ingest_new_files(spark: SparkSession, pattern: str, folder: str) -> str:
    """Append unprocessed CSV files to a table of numbered lines and return its path."""
    files = _list_csv_files(spark, pattern)
    manifest_path = child(folder, "_copies.json")
    ingested_batches = read_json(spark, manifest_path) or []
    if new_files := sorted(set(files).difference(*ingested_batches)):
        with create_temp_folder(spark, "lines") as temp_folder:
            write_table(
                read_numbered_lines(spark, new_files, temp_folder),
                child(folder, f"copy-{len(ingested_batches)}"),
            )
        write_json(spark, manifest_path, [*ingested_batches, new_files])
    return child(folder, "copy-*")


class _OrderedFeeder:
    """Publishes lines in order, tracking the last line read from each file in a persisted cursor.

    Each batch is written to an outbox, the cursor is advanced, and then the batch is delivered. A restart first
    delivers any pending outbox batch, so no line is lost and folder topics receive each line exactly once.
    """

    def __init__(self, spark: SparkSession, topic: Topic, folder: str, pace: RateLimit):
        self._spark = spark
        self._topic = topic
        self._pace = pace
        self._outbox = child(folder, "outbox")
        self._cursor_path = child(folder, "cursor.json")
        initial_cursor = {
            "sent": 0,
            "last_lines": {},
            "finished_files": [],
            "is_delivered": True,
        }
        self._cursor = read_json(spark, self._cursor_path) or initial_cursor
        max_page_size = min(pace.messages * INTERVALS_PER_PAGE, LARGEST_PAGE_LINES)
        self._page_sizes = accumulate(
            repeat(FIRST_PAGE_LINES),
            lambda size, _: min(size * PAGE_GROWTH, max_page_size),
        )
        self._next_turn = 0.0

    def send_all(self, csv_path: str) -> None:
        if not self._cursor["is_delivered"]:
            self._deliver()
        if not is_csv(csv_path):
            self._send_lines(read_table(self._spark, csv_path, FILE_LINES_SCHEMA))
            return
        for file in _list_csv_files(self._spark, csv_path):
            if file not in self._cursor["finished_files"]:
                with create_temp_folder(self._spark, "lines") as temp_folder:
                    self._send_lines(
                        read_numbered_lines(self._spark, file, temp_folder)
                    )
                self._move_cursor(
                    finished_files=[*self._cursor["finished_files"], file]
                )

    def _send_lines(self, lines: DataFrame) -> None:
        for line_ranges in self._pages(lines):
            with create_temp_folder(self._spark, "page") as folder:
                sent = self._cursor["sent"]
                page_df = write_table(
                    _build_numbered_messages(lines, line_ranges, sent),
                    child(folder, "rows"),
                    overwrite=False,
                )
                for offset in range(sent, sent + page_df.count(), self._pace.messages):
                    self._send(
                        page_df.filter(
                            col("message_id").between(
                                offset + 1, offset + self._pace.messages
                            )
                        )
                    )

    def _pages(self, lines: DataFrame) -> Iterator[list[tuple[str, int, int]]]:
        """Paginate the lines after the cursor, yielding lists of inclusive ``(file, first_line, last_line)`` ranges."""
        line_ranges = []
        remaining_capacity = next(self._page_sizes)
        for file, last_line in sorted(
            lines.groupBy("file_name").agg(F.max("line_no")).collect()
        ):
            offset = self._cursor["last_lines"].get(file, HEADER_LINE)
            while offset < last_line:
                num_lines = min(remaining_capacity, last_line - offset)
                line_ranges.append((file, offset + 1, offset + num_lines))
                offset = offset + num_lines
                remaining_capacity = remaining_capacity - num_lines
                if not remaining_capacity:
                    yield line_ranges
                    line_ranges = []
                    remaining_capacity = next(self._page_sizes)
        if line_ranges:
            yield line_ranges

    def _send(self, batch_df: DataFrame) -> None:
        outbox_df = write_table(
            batch_df.withColumn("sent_at", localtimestamp()), self._outbox
        )
        file_stats = (
            outbox_df.groupBy("file_name").agg(F.max("line_no"), F.count("*")).collect()
        )
        self._move_cursor(
            sent=self._cursor["sent"] + sum(count for _, _, count in file_stats),
            last_lines=self._cursor["last_lines"]
            | {file: last_line for file, last_line, _ in file_stats},
            is_delivered=False,
        )
        self._deliver()

    def _deliver(self) -> None:
        time.sleep(max(self._next_turn - time.monotonic(), 0))
        self._topic.deliver(self._spark, self._outbox)
        self._next_turn = time.monotonic() + self._pace.seconds
        self._move_cursor(is_delivered=True)

    def _move_cursor(self, **updates: object) -> None:
        self._cursor |= updates
        write_json(self._spark, self._cursor_path, self._cursor)


def _build_numbered_messages(
    lines: DataFrame, line_ranges: list[tuple[str, int, int]], sent: int
) -> DataFrame:
    """Build a page of ordered messages with sequential ids starting at ``sent + 1``."""
    files, first_lines, last_lines = zip(*line_ranges)
    ranges_df = create_local_dataframe(
        lines.sparkSession, line_ranges, "file_name string, first bigint, last bigint"
    )
    # These range predicates are pushed down to the scan, which then skips most of the table.
    file_lines_df = lines.filter(col("file_name").between(files[0], files[-1]))
    page_df = (
        file_lines_df.filter(col("line_no").between(min(first_lines), max(last_lines)))
        .join(broadcast_if_small(ranges_df, known_rows=len(line_ranges)), "file_name")
        .filter("line_no BETWEEN first AND last")
    )
    bucket = struct("file_name", expr(f"line_no DIV {_LINES_PER_TASK} AS stretch"))
    messages = lines_to_messages(page_df, indexed_files(file_lines_df)).withColumns(
        {"group": lit(0), "bucket": bucket}
    )
    numbered_df = with_group_rank(messages, ["line_no"]).withColumn(
        "message_id", col("rank") + sent + 1
    )
    return numbered_df.select(*REPLAYED_MESSAGES).orderBy("message_id")
