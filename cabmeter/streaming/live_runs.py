"""End-to-end runs that combine the replay producer with the pricing job."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cabmeter.models.fares import PRICE_SPEC
from cabmeter.plans.price_model import train_from_csv
from cabmeter.schemas import to_ddl
from cabmeter.sources.files import child, make_folder
from cabmeter.streaming.feeder import REPLAYED_MESSAGES, RateLimit, replay
from cabmeter.streaming.job import StreamJob
from cabmeter.streaming.pricing import price_messages, pricing_job, make_model_transform
from cabmeter.streaming.sinks import console_sink
from cabmeter.streaming.topics import FolderTopic

# Schema of the records that watch_replay prints, one per priced CSV line.
CONSOLE_OUTPUT_SCHEMA = {
    "message_id": "bigint",
    "file_name": "string",
    "line_no": "bigint",
    "pickup_ts": "timestamp_ntz",
    "trip_distance": "double",
    "trip_hour": "int",
    "expected_price": "double",
}


def train_replay_and_price(
    spark: SparkSession, csv_path: str, folder: str
) -> DataFrame:
    """Run the streaming pipeline end to end: train on the CSV files, replay them, and price the messages.

    Returns the routed table of priced and quarantined messages.
    """
    model_path = child(folder, "model")
    topic = FolderTopic(child(folder, "topic"))
    train_from_csv(spark, csv_path, model_path, train_share=1.0)
    replay(spark, csv_path, topic, child(folder, "feeder"))
    return pricing_job(child(folder, "prices"), model_path).catch_up(spark, topic)


def watch_replay(
    spark: SparkSession,
    csv_path: str,
    model_path: str,
    folder: str,
    pace: RateLimit = RateLimit(),
    transcript: str | None = None,
) -> None:
    """Replay CSV lines in order under a rate limit, printing each price and its source line number as the stream runs.

    Priced and quarantined messages are also written to ``prices`` under ``folder``. If a ``transcript`` directory is
    given, output goes there instead of the console. After an interruption, the same call resumes at the next line.
    """
    topic = FolderTopic(child(folder, "topic"), schema=to_ddl(REPLAYED_MESSAGES))
    make_folder(spark, topic.path)
    price_transform = make_model_transform(
        partial(price_messages, carried=("file_name", "line_no")),
        model_path,
        PRICE_SPEC,
    )
    job = StreamJob(price_transform, console_sink(child(folder, "prices"), transcript))
    query = job.start(spark, topic, interval="200 milliseconds")
    try:
        replay(spark, csv_path, topic, child(folder, "feeder"), pace)
        query.processAllAvailable()
    finally:
        query.stop()
