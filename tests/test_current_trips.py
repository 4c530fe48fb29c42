"""Tests for the current trips table, which merges batch files with the streaming feed. All trips are synthetic."""

import random
from datetime import date

import pytest

from cabmeter.queries.feed import MERGE_FEED_WITH_FILES_SQL
from cabmeter.queries.sql_parts import VALIDATED_MESSAGES
from cabmeter.sources.results import read_result
from cabmeter.streaming.current_trips import current_trips_job, merge_trip_files
from cabmeter.streaming.topics import FolderTopic
from tests.builders import make_messages, trip, write_rows
from tests.comparison import assert_same_rows, run_sql
from tests.feeds import encode_document, publish
from tests.odd_tables import EDGE_CASE_MESSAGES, EDGE_CASE_TRIPS


@pytest.fixture
def topic(tmp_path) -> FolderTopic:
    for name in ("topic", "trips"):
        (tmp_path / name).mkdir()
    return FolderTopic(str(tmp_path / "topic"))


def test_streamed_trip_appears_immediately_and_is_superseded_by_any_monthly_file(
    spark, topic, tmp_path
):
    job = current_trips_job(str(tmp_path / "current"), str(tmp_path / "trips"))
    null_distance = trip(trip_distance=None)
    late = trip(total_amount=11)
    feed_only = trip(total_amount=12)

    def ingest(messages: list[dict]) -> list[tuple]:
        publish(topic, messages)
        return sorted(
            map(
                tuple,
                job.catch_up(spark, topic)
                .select("total_amount", "source", "message_id")
                .collect(),
            )
        )

    assert ingest(
        make_messages([null_distance, feed_only, null_distance], first_id=5)
    ) == [(10, "feed", 5), (12, "feed", 6)]
    write_rows(
        tmp_path / "trips" / "spring.parquet",
        [null_distance, {**late, "file_month": date(2021, 5, 1)}],
    )
    expected = [(10, "file", None), (11, "file", None), (12, "feed", 1)]
    assert ingest(make_messages([feed_only], first_id=1)) == expected
    assert ingest(make_messages([null_distance, late], first_id=20)) == expected


def test_table_and_quarantine_are_unaffected_by_ordering_duplicates_and_crashes(
    spark, odd_dir, topic, tmp_path
):
    output_dir = str(tmp_path / "current")
    rng = random.Random(4)
    job = current_trips_job(output_dir)
    messages = rng.sample(EDGE_CASE_MESSAGES, len(EDGE_CASE_MESSAGES))
    for batch_index, batch in enumerate((messages[:120], messages[80:])):
        publish(topic, batch)
        job.catch_up(spark, topic)
        encode_document(job)
        file_trips = (
            row for row in EDGE_CASE_TRIPS if row["file_month"].month % 2 == batch_index
        )
        write_rows(tmp_path / "trips" / f"{batch_index}.parquet", file_trips)
        merge_trip_files(spark, str(tmp_path / "trips"), output_dir)
    merge_trip_files(spark, f"{odd_dir}/trips.parquet", output_dir)
    assert_same_rows(
        job.catch_up(spark, topic), run_sql(odd_dir, MERGE_FEED_WITH_FILES_SQL)
    )
    rejected_sql = f"SELECT message_id FROM {VALIDATED_MESSAGES} WHERE fault NOTNULL OR pickup_ts ISNULL OR dropoff_ts ISNULL"
    assert_same_rows(
        read_result(spark, f"{output_dir}/quarantine").select("message_id"),
        run_sql(odd_dir, rejected_sql),
    )
