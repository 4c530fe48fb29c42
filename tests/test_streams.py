"""Tests for streaming jobs across micro-batches, stops and restarts. All messages are synthetic."""

import json
import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from cabmeter.models.fares import PRICE_SPEC, score_trips
from cabmeter.models.store import ModelMismatchError, load_model
from cabmeter.operators.parsing import parse_trip_messages
from cabmeter.plans.price_model import publish_monthly_versions
from cabmeter.plans.serving_models import TRAINING_CONFIGS
from cabmeter.queries import feed, live_prices
from cabmeter.queries.folder import load_messages, saved_model, get_message_topic
from cabmeter.queries.sql_parts import MESSAGE_TRIPS
from cabmeter.schemas import MESSAGES_SCHEMA
from cabmeter.sources.files import read_json
from cabmeter.sources.routed import OUTCOME, accepted, quarantined
from cabmeter.sources.trips import read_trips
from cabmeter.streaming import ingest, learning, monitoring, pricing, sinks, zone_demand
from cabmeter.streaming.job import StreamJob
from cabmeter.streaming.topics import (
    FolderTopic,
    KafkaTopic,
    records_to_messages,
    topic_at,
)
from tests.builders import (
    at,
    column,
    line,
    message,
    make_messages,
    make_random_trips,
    trip,
    write_rows,
)
from tests.comparison import assert_same_rows, run_sql
from tests.feeds import encode_document, publish
from tests.odd_tables import EDGE_CASE_MESSAGES

# Job name -> (job factory, required model, reference SQL for the final sink contents).
JOBS = {
    "parse": (ingest.parsing_job, None, feed.STREAM_PARSE_TRIPS_SQL),
    "archive": (ingest.archive_job, None, feed.STREAM_ARCHIVE_TRIPS_SQL),
    "quarantine": (pricing.quarantine_job, None, feed.STREAM_QUARANTINE_MESSAGES_SQL),
    "drop resends": (
        ingest.deduplication_job,
        None,
        f"SELECT DISTINCT trip_line, pickup_ts FROM {MESSAGE_TRIPS}",
    ),
    "price": (pricing.pricing_job, "price", live_prices.STREAM_PRICE_TRIPS_SQL),
    "travel time": (
        pricing.travel_time_job,
        "minutes",
        live_prices.STREAM_TRAVEL_TIME_SQL,
    ),
    "daily trips": (monitoring.daily_trips_job, None, feed.STREAM_DAILY_TRIPS_SQL),
    "payments": (monitoring.payment_stats_job, None, feed.STREAM_PAYMENT_STATS_SQL),
    "delays": (monitoring.arrival_delay_job, None, feed.STREAM_ARRIVAL_DELAY_SQL),
    "price error": (
        monitoring.price_error_job,
        "price",
        live_prices.STREAM_PRICE_ERROR_SQL,
    ),
    "learn": (learning.learning_job, None, live_prices.STREAM_UPDATE_PRICE_MODEL_SQL),
}


@pytest.fixture(scope="module")
def models(spark, odd_dir) -> dict[str, str]:
    return {
        name: saved_model(spark, odd_dir, config)
        for name, config in TRAINING_CONFIGS.items()
    }


@pytest.fixture
def topic(tmp_path) -> FolderTopic:
    (tmp_path / "topic").mkdir()
    return FolderTopic(str(tmp_path / "topic"), files_per_batch=1)


@pytest.fixture
def sink(tmp_path) -> str:
    return str(tmp_path / "sink")


def run_with_batch_replay(spark, job: StreamJob, topic: FolderTopic):
    """Run the job on shuffled edge-case messages in three micro-batches, replaying the second."""
    messages = random.Random(3).sample(EDGE_CASE_MESSAGES, len(EDGE_CASE_MESSAGES))
    publish(topic, messages[:70])
    publish(topic, messages[70:200])
    job.catch_up(spark, topic)
    encode_document(job)
    publish(topic, messages[200:])
    output_df = job.catch_up(spark, topic)
    if OUTCOME not in output_df.columns:
        return output_df
    assert output_df.count() == len(messages)
    return accepted(output_df)


@pytest.mark.parametrize("name", JOBS)
def test_output_is_unaffected_by_ordering_batching_and_replay(
    spark, odd_dir, models, topic, sink, name
):
    make_job, model_name, reference_sql = JOBS[name]
    output_df = run_with_batch_replay(
        spark,
        make_job(sink, models[model_name]) if model_name else make_job(sink),
        topic,
    )
    expected = run_sql(odd_dir, reference_sql)
    assert_same_rows(output_df.select(*expected.column_names), expected)


def test_versioned_prices_are_correct_after_batch_replay(
    spark, odd_dir, topic, sink, tmp_path
):
    versions_dir = str(tmp_path / "versions")
    publish_monthly_versions(spark, f"{odd_dir}/trips.parquet", versions_dir)
    output_df = run_with_batch_replay(
        spark, pricing.rollover_job(sink, versions_dir), topic
    )
    assert_same_rows(
        output_df.drop("model_version"),
        run_sql(odd_dir, live_prices.STREAM_PRICE_MODEL_ROLLOVER_SQL),
    )


def test_zone_demand_handles_batch_replay_and_clock_skew(spark, odd_dir, topic, sink):
    run_with_batch_replay(spark, zone_demand.zone_demand_job(sink), topic)
    zones_path = f"{odd_dir}/zones.parquet"
    since = date(2021, 12, 1)
    assert_same_rows(
        zone_demand.report_demand(spark, sink, zones_path),
        run_sql(odd_dir, feed.STREAM_ZONE_DEMAND_SQL),
    )
    recent_sql = f"FROM ({feed.STREAM_ZONE_DEMAND_SQL}) WHERE window_start >= '{since}'"
    assert_same_rows(
        zone_demand.report_demand(spark, sink, zones_path, since),
        run_sql(odd_dir, recent_sql),
    )
    scanned_dirs = {
        Path(file).parent.name
        for file in zone_demand.report_demand(
            spark, sink, zones_path, since
        ).inputFiles()
    }
    scanned_partitions = {name for name in scanned_dirs if name.startswith("part=")}
    assert (
        min(scanned_partitions)
        >= f"part={since}"
        > min(path.name for path in Path(sink).glob("table/*/part=*"))
    )
    out_of_range_sql = f"""
        SELECT count(*) FILTER (pickup_ts < sent_at - INTERVAL 1 DAY) AS stale,
               count(*) FILTER (pickup_ts > sent_at) AS ahead
        FROM {MESSAGE_TRIPS}"""
    (expected,) = run_sql(odd_dir, out_of_range_sql).to_pylist()
    assert expected.items() < read_json(spark, f"{sink}/report.json").items()


def test_deduplication_keeps_one_source_message_per_trip_line(spark, each_dir):
    deduplicated = feed.stream_drop_resends(spark, each_dir).toArrow()
    received = run_sql(
        each_dir,
        f"SELECT trip_line, pickup_ts, total_amount, message_id FROM {MESSAGE_TRIPS}",
    )
    assert sorted(deduplicated["trip_line"].to_pylist()) == sorted(
        set(received["trip_line"].to_pylist())
    )
    assert set(zip(*deduplicated.to_pydict().values())) <= set(
        zip(*received.to_pydict().values())
    )


def test_from_latest_skips_backlog_only_on_first_start(spark, models, topic, sink):
    job = pricing.pricing_job(sink, models["price"], number_runs=True)
    topic_from_latest = topic_at(topic.path, from_latest=True)
    publish(topic, [message(1, line()), message(2, "")])
    query = job.start(spark, topic_from_latest, interval="50 milliseconds")
    try:
        publish(topic, [message(3, line())])
        query.processAllAvailable()
    finally:
        query.stop()
    publish(topic, [message(4, line())])
    output_df = job.catch_up(spark, topic_from_latest)
    assert sorted(map(tuple, output_df.select("message_id", "run_no").collect())) == [
        (3, 1),
        (4, 2),
    ]
    files = set(Path(job.sink.table).rglob("*"))
    job.catch_up(spark, topic_from_latest)
    assert set(Path(job.sink.table).rglob("*")) == files


def test_running_job_loads_new_model_version(spark, topic, sink, tmp_path):
    trips_dir = tmp_path / "trips"
    versions_dir = str(tmp_path / "versions")
    job = pricing.rollover_job(sink, versions_dir)
    query = job.start(spark, topic, interval="50 milliseconds")
    try:
        for i, first_day in enumerate(("2021-01-01", "2021-02-01")):
            write_rows(
                trips_dir / f"{first_day}.parquet",
                make_random_trips(30, i, first_day, days=28),
            )
            publish_monthly_versions(spark, str(trips_dir), versions_dir)
            publish(topic, make_messages([trip()], first_id=i))
            query.processAllAvailable()
    finally:
        query.stop()
    before, after = accepted(job.sink.read(spark)).orderBy("message_id").collect()
    assert (before.model_version, after.model_version) == (
        date(2021, 2, 1),
        date(2021, 3, 1),
    )
    assert before.expected_price != after.expected_price


def test_batch_and_streaming_prices_match(spark, odd_dir, models, topic, sink):
    stream_df = run_with_batch_replay(
        spark, pricing.fare_model_job(sink, models["fare"]), topic
    )
    trips = parse_trip_messages(load_messages(spark, odd_dir))
    batch_df = score_trips(trips, load_model(spark, models["fare"]), "expected_price")
    columns = ("message_id", "expected_price")
    assert_same_rows(stream_df.select(*columns), batch_df.select(*columns).dropna())


def test_job_rejects_mismatched_model(spark, models, topic, sink):
    with pytest.raises(ModelMismatchError):
        pricing.pricing_job(sink, models["minutes"]).start(spark, topic)


def test_console_prints_every_price_and_messages_are_stored_exactly_once(
    spark, models, topic, sink, capsys, monkeypatch
):
    monkeypatch.setattr(sinks, "LINES_AT_ONCE", 90)
    job = pricing.pricing_job(sink, models["price"], to_console=True)
    publish(
        topic,
        [
            *make_messages(make_random_trips(300))[::-1],
            message(0, line(trip_distance=None)),
        ],
    )
    publish(topic, make_messages(make_random_trips(200), first_id=301))
    job.catch_up(spark, topic)
    assert [
        json.loads(text)["message_id"] for text in capsys.readouterr().out.splitlines()
    ] == list(range(1, 501))

    encode_document(job)
    publish(topic, make_messages(make_random_trips(100), first_id=501))
    output_df = job.catch_up(spark, topic)
    console_rows = map(json.loads, capsys.readouterr().out.splitlines())
    console_prices = {row["message_id"]: row["expected_price"] for row in console_rows}
    assert console_prices == dict(
        accepted(output_df)
        .filter("message_id > 300")
        .select("message_id", "expected_price")
        .collect()
    )
    assert sorted(column(accepted(output_df), "message_id")) == list(range(1, 601))
    assert column(quarantined(output_df), "reason") == ["no_distance"]


def test_batch_read_of_archive_ignores_uncommitted_files(spark, odd_dir, sink):
    job = ingest.archive_job(sink)
    archived = (
        accepted(job.catch_up(spark, get_message_topic(odd_dir)))
        .drop("message_id")
        .toArrow()
    )
    partition_dir = Path(job.sink.table, "outcome=accepted", "file_month=2021-03-01")
    (partition_dir / "part-99999.parquet").write_text("a made-up, half-written file")
    assert_same_rows(read_trips(spark, job.sink.table), archived)


def test_learning_job_saves_model_once_solution_is_unique(spark, topic, sink):
    job = learning.learning_job(sink)
    publish(topic, make_messages([trip(), trip()]))
    assert tuple(job.catch_up(spark, topic).first()) == (2, None, None, None, None)
    publish(topic, make_messages(make_random_trips(20)))
    model_summary = job.catch_up(spark, topic).first()
    assert (
        load_model(spark, job.sink.model_path, PRICE_SPEC).intercept
        == model_summary.intercept
    )


def test_kafka_url_is_parsed_into_connector_options():
    assert topic_at("kafka://first:9092,second:9092/trips") == KafkaTopic(
        "first:9092,second:9092", "trips"
    )
    options = topic_at(
        "kafka://first:9092/trips?kafka.group.id=pricing", from_latest=True
    ).read_options()
    expected = {
        "subscribe": "trips",
        "startingOffsets": "latest",
        "kafka.group.id": "pricing",
    }
    assert expected.items() <= options.items()


def test_kafka_publish_sends_payloads_as_values_with_connector_options(
    spark, topic, sink, monkeypatch
):
    # No broker is available, so replace the Kafka connector with a memory sink.
    captured_options = {}
    original_format = DataStreamWriter.format
    monkeypatch.setattr(
        DataStreamWriter,
        "format",
        lambda writer, name: captured_options.update(format=name)
        or original_format(writer, "memory"),
    )
    monkeypatch.setattr(
        DataStreamWriter,
        "options",
        lambda writer, **options: captured_options.update(options)
        or writer.queryName("records"),
    )
    publish(topic, [message(1, "Côte\n")])
    topic_at("kafka://first:9092/trips?kafka.acks=all").publish(
        topic.read(spark), sink
    ).awaitTermination()
    assert captured_options == {
        "format": "kafka",
        "kafka.bootstrap.servers": "first:9092",
        "topic": "trips",
        "kafka.acks": "all",
    }
    assert [row.asDict() for row in spark.table("records").collect()] == [
        {"value": "Côte\n".encode()}
    ]


def test_kafka_records_convert_to_messages_with_unique_ids(spark):
    # Synthetic records using the Kafka source schema; the second isn't valid UTF-8.
    records = spark.createDataFrame(
        [(0, 5, line().encode()), (1, 5, b"\xff"), (1, 6, None)],
        "partition int, offset bigint, value binary",
    ).withColumn("timestamp", lit("2021-03-03 10:11:00").cast("timestamp"))
    messages = records_to_messages(records)
    assert dict(messages.dtypes) == MESSAGES_SCHEMA
    assert len(set(column(messages, "message_id"))) == 3
    assert column(messages, "payload") == [line(), "\N{REPLACEMENT CHARACTER}", None]
    assert messages.first().sent_at == at("2021-03-03 10:11:00")
