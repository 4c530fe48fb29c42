"""Run a streaming query that transforms the trip feed and writes to a sink."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit
from pyspark.sql.streaming import StreamingQuery

from cabmeter.session import create_isolated_session
from cabmeter.sources.files import child, read_json, write_json
from cabmeter.streaming.sinks import Sink
from cabmeter.streaming.topics import Topic, start_writer


@dataclass(frozen=True)
class StreamJob:
    """A streaming job defined by a transform, a sink and optional query-scoped SQL settings.

    If ``number_runs`` is set, a 1-based ``run_no`` column records which run of the job wrote each row.
    """

    transform: Callable[[DataFrame], DataFrame]
    sink: Sink
    settings: Mapping[str, str] = field(default_factory=dict)
    number_runs: bool = False

    def start(
        self, spark: SparkSession, topic: Topic, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job. With a trigger ``interval`` such as ``"10 seconds"``, it runs until stopped."""
        messages = topic.read(
            create_isolated_session(spark, self.settings) if self.settings else spark
        )
        runs_path = child(self.sink.checkpoint, "runs.json")
        run_no = (read_json(spark, runs_path) or 0) + 1
        if run_no == 1 and topic.from_latest:
            # Advance the checkpoint past the backlog with a run that filters out every message. Ids are never
            # null, so file statistics let the scan skip reading the rows.
            self._run(
                messages.filter(isnull("message_id")), run_no, interval=None
            ).awaitTermination()
        write_json(spark, runs_path, run_no)
        return self._run(messages, run_no, interval)

    def catch_up(self, spark: SparkSession, topic: Topic) -> DataFrame:
        """Process all pending messages, then return the full contents of the sink."""
        self.start(spark, topic).awaitTermination()
        return self.sink.read(spark)

    def _run(
        self, messages: DataFrame, run_no: int, interval: str | None
    ) -> StreamingQuery:
        output_df = self.transform(messages)
        writer = self.sink.writer(
            output_df.withColumn("run_no", lit(run_no))
            if self.number_runs
            else output_df
        )
        return start_writer(writer, self.sink.checkpoint, interval)
