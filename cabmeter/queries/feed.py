"""Replay, ingestion and reporting queries for the live feed.

Each query runs a streaming job until all available messages are processed, then returns the sink's contents.
"""

from pyspark.sql import DataFrame, SparkSession

from cabmeter.queries.folder import table_path, get_message_topic
from cabmeter.queries.sql_parts import (
    CSV_LINES,
    VALIDATED_MESSAGES,
    PROFILE_FILTERS,
    MESSAGE_TRIPS,
    PAYMENT_LABEL,
    TRIP_FIELD_LIST,
    validate_lines_sql,
)
from cabmeter.schemas import to_ddl
from cabmeter.sources.files import child
from cabmeter.sources.routed import accepted
from cabmeter.sources.scratch import create_scratch_folder
from cabmeter.streaming import (
    current_trips,
    feeder,
    ingest,
    monitoring,
    recovery,
    zone_demand,
)
from cabmeter.streaming.pricing import quarantine_job
from cabmeter.streaming.topics import FolderTopic


def replay_csv_as_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trip CSV lines to a topic and return the messages as a consumer receives them."""
    scratch_dir = create_scratch_folder(spark, "replay")
    topic = FolderTopic(child(scratch_dir, "topic"))
    feeder.replay(spark, table_path(data_dir, "trip_csv_lines"), topic, scratch_dir)
    messages = spark.read.schema(to_ddl(feeder.REPLAYED_MESSAGES)).parquet(topic.path)
    return messages.select("file_name", "line_no", "payload")


REPLAY_CSV_AS_MESSAGES_SQL = (
    f"SELECT file_name, line_no, trip_line || chr(10) AS payload FROM {CSV_LINES}"
)


def stream_parse_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse messages into typed rows with a pickup timestamp. Malformed messages are quarantined."""
    return accepted(
        ingest.parsing_job(create_scratch_folder(spark, "parsed")).catch_up(
            spark, get_message_topic(data_dir)
        )
    )


STREAM_PARSE_TRIPS_SQL = f"""
SELECT message_id, {TRIP_FIELD_LIST}, pickup_ts FROM {VALIDATED_MESSAGES} WHERE fault IS NULL
"""


def stream_quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that can't be priced, unchanged and with a rejection reason, so the feed can be repaired."""
    return quarantine_job(create_scratch_folder(spark, "quarantine")).catch_up(
        spark, get_message_topic(data_dir)
    )


STREAM_QUARANTINE_MESSAGES_SQL = f"""
SELECT message_id, topic_partition, sent_at,
       CASE WHEN fault IS NOT NULL THEN fault WHEN pickup_ts IS NULL THEN 'bad_pickup_time'
            WHEN trip_distance IS NULL THEN 'no_distance' END AS reason,
       payload
FROM {VALIDATED_MESSAGES} WHERE reason IS NOT NULL
"""


def recover_quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each quarantined message was recovered by dropping a row index or an integer's ``.0`` suffix."""
    routed_table_path = create_scratch_folder(spark, "sorted-messages")
    recovery.sort_messages(
        spark, table_path(data_dir, "trip_messages"), routed_table_path
    )
    return recovery.recover_messages(spark, routed_table_path)


RECOVER_QUARANTINED_MESSAGES_SQL = rf"""
WITH cut AS (
    SELECT *, string_split(regexp_replace(payload, '\r?\n\z', ''), ',') AS texts FROM ({STREAM_QUARANTINE_MESSAGES_SQL})
), unindexed AS (
    SELECT *, if(len(texts) = 19 AND regexp_full_match(texts[1], '[0-9]+'), texts[2:], texts) AS kept FROM cut
), mended AS (
    SELECT message_id, sent_at, array_to_string(list_transform(kept, lambda text, place:
        if(place IN (1, 4, 6, 8, 9, 10) AND regexp_full_match(text, '[+-]?[0-9]+\.0'), text[:-3], text)), ','
    ) AS trip_line
    FROM unindexed
)
SELECT message_id, sent_at, recovered, if(recovered, trip_line, NULL) AS trip_line
FROM (SELECT *, fault IS NULL AND pickup_ts IS NOT NULL AND trip_distance IS NOT NULL AS recovered
      FROM {validate_lines_sql("mended")})
"""


def merge_feed_with_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current trip table from all monthly file records plus live rides missing from those files."""
    trips_path = table_path(data_dir, "trips")
    output_dir = create_scratch_folder(spark, "current-trips")
    current_trips.current_trips_job(output_dir).catch_up(
        spark, get_message_topic(data_dir)
    )
    return current_trips.merge_trip_files(spark, trips_path, output_dir)


MERGE_FEED_WITH_FILES_SQL = f"""
SELECT *, 'file' AS source, NULL::BIGINT AS message_id FROM trips
UNION ALL (
    SELECT DISTINCT ON (pickup_ts, dropoff_ts, trip_distance, total_amount) {TRIP_FIELD_LIST}, NULL, 'feed', message_id
    FROM {MESSAGE_TRIPS} live
    WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL AND NOT EXISTS (
        FROM trips WHERE trips.tpep_pickup_datetime = pickup_ts AND trips.tpep_dropoff_datetime = dropoff_ts
            AND trips.trip_distance IS NOT DISTINCT FROM live.trip_distance
            AND trips.total_amount IS NOT DISTINCT FROM live.total_amount
    )
    ORDER BY message_id
)
"""


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trip lines, regardless of how often or how far apart they were sent."""
    return ingest.deduplication_job(
        create_scratch_folder(spark, "first-sightings")
    ).catch_up(spark, get_message_topic(data_dir))


def stream_archive_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the feed as monthly trip files for the batch jobs and read the table back."""
    return accepted(
        ingest.archive_job(create_scratch_folder(spark, "archive")).catch_up(
            spark, get_message_topic(data_dir)
        )
    )


STREAM_ARCHIVE_TRIPS_SQL = f"""
SELECT * REPLACE (vendorid::BIGINT AS vendorid, passenger_count::DOUBLE AS passenger_count,
                  pulocationid::BIGINT AS pulocationid, dolocationid::BIGINT AS dolocationid)
FROM (SELECT message_id, {TRIP_FIELD_LIST}, date_trunc('month', sent_at)::DATE AS file_month FROM {MESSAGE_TRIPS})
"""


def stream_daily_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate clean trip counts and revenue per pickup date from the feed."""
    return monitoring.daily_trips_job(
        create_scratch_folder(spark, "daily-trips")
    ).catch_up(spark, get_message_topic(data_dir))


STREAM_DAILY_TRIPS_SQL = f"""
SELECT pickup_ts::DATE AS pickup_date, dayname(pickup_ts) AS day_of_week, count(*) AS trips,
       sum(total_amount) AS revenue
FROM {MESSAGE_TRIPS} WHERE {PROFILE_FILTERS["analysis"]} GROUP BY ALL
"""


def stream_payment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate trip counts and fare statistics per payment type from the feed."""
    return monitoring.payment_stats_job(
        create_scratch_folder(spark, "payments")
    ).catch_up(spark, get_message_topic(data_dir))


STREAM_PAYMENT_STATS_SQL = f"""
SELECT payment_type, {PAYMENT_LABEL} AS payment_label, count(*) AS trips,
       avg(fare_amount) AS mean_fare_amount, stddev_samp(fare_amount) AS stdev_fare_amount
FROM {MESSAGE_TRIPS} WHERE {PROFILE_FILTERS["analysis"]} GROUP BY ALL
"""


def stream_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per day, vendor and arrival delay band."""
    return monitoring.arrival_delay_job(
        create_scratch_folder(spark, "delays")
    ).catch_up(spark, get_message_topic(data_dir))


STREAM_ARRIVAL_DELAY_SQL = f"""
SELECT sent_at::DATE AS sent_date, vendorid,
       CASE WHEN dropoff_ts IS NULL THEN 'unknown' WHEN sent_at < dropoff_ts THEN 'ahead'
            WHEN sent_at < dropoff_ts + INTERVAL 1 MINUTE THEN 'minute'
            WHEN sent_at < dropoff_ts + INTERVAL 1 HOUR THEN 'hour'
            WHEN sent_at < dropoff_ts + INTERVAL 24 HOUR THEN 'day' ELSE 'later' END AS band,
       count(*) AS messages
FROM {MESSAGE_TRIPS} GROUP BY ALL
"""


def stream_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live pickups per zone in one-hour windows sliding every 15 minutes. Stale messages are reported."""
    output_dir = create_scratch_folder(spark, "zone-demand")
    zone_demand.zone_demand_job(output_dir).start(
        spark, get_message_topic(data_dir)
    ).awaitTermination()
    return zone_demand.report_demand(spark, output_dir, table_path(data_dir, "zones"))


STREAM_ZONE_DEMAND_SQL = f"""
SELECT window_start, pulocationid, zone AS pickup_zone, count(*) AS trips
FROM (
    SELECT time_bucket(INTERVAL 15 MINUTE, pickup_ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
           pulocationid
    FROM {MESSAGE_TRIPS} WHERE pickup_ts BETWEEN sent_at - INTERVAL 24 HOUR AND sent_at
) LEFT JOIN zones ON locationid = pulocationid
GROUP BY ALL
"""
