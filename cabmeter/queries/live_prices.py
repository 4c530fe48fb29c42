"""Price and travel time predictions for the live feed, plus model monitoring and retraining.

Each query runs a streaming job until all available messages are processed, then returns the sink's contents.
"""

from pyspark.sql import DataFrame, SparkSession

from cabmeter.plans.demand_pattern import record_traffic
from cabmeter.plans.price_model import publish_monthly_versions, train_from_csv
from cabmeter.plans.serving_models import FARE_CONFIG, MINUTES_CONFIG, PRICE_CONFIG
from cabmeter.queries.folder import saved_model, table_path, get_message_topic
from cabmeter.queries.sql_parts import (
    CLEAN_TRIPS,
    CSV_TRIPS,
    FITTED_VALUE,
    IS_PRICE_ROW,
    PROFILE_FILTERS,
    MESSAGE_TRIPS,
    PRICE_FIT,
    PRICEABLE_MESSAGES,
    hour_and_distance_fit_sql,
)
from cabmeter.schemas import to_ddl
from cabmeter.sources.routed import accepted
from cabmeter.sources.scratch import create_scratch_folder
from cabmeter.streaming import pricing
from cabmeter.streaming.feeder import UNLIMITED
from cabmeter.streaming.learning import learning_job
from cabmeter.streaming.live_runs import (
    CONSOLE_OUTPUT_SCHEMA,
    train_replay_and_price,
    watch_replay,
)
from cabmeter.streaming.monitoring import price_error_job
from cabmeter.streaming.surge import adjusted_prices, surge_job

PRICE_COLUMNS = f"pickup_ts, trip_distance, hour(pickup_ts)::INT AS trip_hour, {FITTED_VALUE} AS expected_price"


def train_stream_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the price model on the CSV files, and return each retained row with its split and prediction."""
    return train_from_csv(
        spark,
        table_path(data_dir, "trip_csv_lines"),
        create_scratch_folder(spark, "price-model"),
    )


def stream_price_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a price for each message with the saved hour-and-distance model."""
    job = pricing.pricing_job(
        create_scratch_folder(spark, "prices"),
        saved_model(spark, data_dir, PRICE_CONFIG),
    )
    return accepted(job.catch_up(spark, get_message_topic(data_dir))).drop("message_id")


STREAM_PRICE_TRIPS_SQL = (
    f"SELECT {PRICE_COLUMNS} FROM {PRICEABLE_MESSAGES} JOIN {PRICE_FIT} ON true"
)


def csv_to_priced_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the CSV files, replay the same files as messages, and return their predicted prices."""
    predictions = train_replay_and_price(
        spark,
        table_path(data_dir, "trip_csv_lines"),
        create_scratch_folder(spark, "replay"),
    )
    return accepted(predictions).drop("message_id")


CSV_TO_PRICED_STREAM_SQL = f"""
WITH usable AS (SELECT * FROM {CSV_TRIPS} WHERE pickup_ts IS NOT NULL AND trip_distance IS NOT NULL)
SELECT {PRICE_COLUMNS} FROM usable JOIN {hour_and_distance_fit_sql(f"usable WHERE {IS_PRICE_ROW}")} ON true
"""


def paced_feed_to_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay and price the CSV lines in order, and return the console output with each message's topic position."""
    csv_lines_path = table_path(data_dir, "trip_csv_lines")
    transcript_path = create_scratch_folder(spark, "console")
    model_path = saved_model(spark, data_dir, PRICE_CONFIG)
    scratch_dir = create_scratch_folder(spark, "watched-run")
    watch_replay(
        spark, csv_lines_path, model_path, scratch_dir, UNLIMITED, transcript_path
    )
    console_output = spark.read.json(
        transcript_path,
        to_ddl(CONSOLE_OUTPUT_SCHEMA),
        mode="FAILFAST",
        recursiveFileLookup=True,
    )
    return console_output.withColumnRenamed("message_id", "position")


PACED_FEED_TO_CONSOLE_SQL = f"""
WITH places AS (
    SELECT file_name, line_no, row_number() OVER (ORDER BY file_name, line_no) AS position
    FROM trip_csv_lines WHERE line_no > 1
)
SELECT position, file_name, line_no, {PRICE_COLUMNS}
FROM {CSV_TRIPS} JOIN places USING (file_name, line_no) JOIN {PRICE_FIT} ON true
WHERE pickup_ts IS NOT NULL AND trip_distance IS NOT NULL
"""


def stream_price_full_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a price for each message with the full fare model, which includes location and weekday features."""
    job = pricing.fare_model_job(
        create_scratch_folder(spark, "prices"),
        saved_model(spark, data_dir, FARE_CONFIG),
    )
    return accepted(job.catch_up(spark, get_message_topic(data_dir)))


def stream_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a travel time for each message from its pickup hour and distance."""
    job = pricing.travel_time_job(
        create_scratch_folder(spark, "travel-times"),
        saved_model(spark, data_dir, MINUTES_CONFIG),
    )
    return accepted(job.catch_up(spark, get_message_topic(data_dir)))


STREAM_TRAVEL_TIME_SQL = f"""
WITH timed AS (
    SELECT *, date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60e6 AS ride_minutes
    FROM {CLEAN_TRIPS} WHERE ride_minutes > 0 AND ride_minutes < 180
)
SELECT message_id, pickup_ts, trip_distance, {FITTED_VALUE} AS expected_minutes
FROM {PRICEABLE_MESSAGES} JOIN {hour_and_distance_fit_sql("timed", "ride_minutes")} ON true
"""


def stream_price_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price model's daily error metrics against the actual total amounts."""
    job = price_error_job(
        create_scratch_folder(spark, "price-errors"),
        saved_model(spark, data_dir, PRICE_CONFIG),
    )
    return job.catch_up(spark, get_message_topic(data_dir))


STREAM_PRICE_ERROR_SQL = f"""
SELECT sent_at::DATE AS sent_date, {PROFILE_FILTERS["stream"]} AS in_range, count(*) AS trips,
       avg(price) AS mean_expected_price, avg(total_amount) AS mean_total_amount,
       avg(abs(price - total_amount)) AS mae, sqrt(avg((price - total_amount) ** 2)) AS rmse
FROM (SELECT *, {FITTED_VALUE} AS price FROM {PRICEABLE_MESSAGES} JOIN {PRICE_FIT} ON true)
WHERE total_amount IS NOT NULL GROUP BY ALL
"""


def stream_price_model_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each message with the model version trained on the files preceding its arrival month."""
    versions_dir = create_scratch_folder(spark, "model-versions")
    publish_monthly_versions(spark, table_path(data_dir, "trips"), versions_dir)
    job = pricing.rollover_job(create_scratch_folder(spark, "prices"), versions_dir)
    return accepted(job.catch_up(spark, get_message_topic(data_dir))).drop(
        "model_version"
    )


STREAM_PRICE_MODEL_ROLLOVER_SQL = f"""
WITH served AS (
    SELECT *, date_trunc('month', sent_at)::DATE AS model_month FROM {PRICEABLE_MESSAGES}
), earlier AS (
    FROM trips JOIN (SELECT DISTINCT model_month FROM served) ON file_month < model_month WHERE {IS_PRICE_ROW}
)
SELECT message_id, model_month, pickup_ts, trip_distance, {FITTED_VALUE} AS expected_price
FROM served LEFT JOIN {hour_and_distance_fit_sql("earlier", key="model_month")} ON fit_key = model_month
"""


def stream_update_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the price model incrementally on each micro-batch of the feed and return the final fit."""
    return learning_job(create_scratch_folder(spark, "learning")).catch_up(
        spark, get_message_topic(data_dir)
    )


STREAM_UPDATE_PRICE_MODEL_SQL = f"""
SELECT coalesce(train_rows, 0) AS train_rows, intercept, hour_weight, distance_weight, mse
FROM (SELECT 1) LEFT JOIN {hour_and_distance_fit_sql(f"{MESSAGE_TRIPS} WHERE {IS_PRICE_ROW}")} ON true
"""


def demand_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each message's price using the demand and supply forecast for its zone and hour.

    ``adjusted_price`` is the model's ``base_price`` times a ``multiplier`` derived from the expected
    pickups (``forecast_demand``) and dropoffs (``forecast_supply``). The forecasts use trips from
    the weeks before the message's date and messages from the hour before its pickup.
    """
    history_path = create_scratch_folder(spark, "traffic")
    output_dir = create_scratch_folder(spark, "adjusted-prices")
    record_traffic(spark, table_path(data_dir, "trips"), history_path)
    surge_job(
        output_dir, saved_model(spark, data_dir, PRICE_CONFIG), history_path
    ).catch_up(spark, get_message_topic(data_dir))
    return adjusted_prices(spark, output_dir, table_path(data_dir, "zones"))
