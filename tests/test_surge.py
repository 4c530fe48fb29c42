"""Tests for surge pricing. The handwritten trips are synthetic and run from zone 1 to zone 2."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from cabmeter.plans.demand_pattern import PATTERN_WEEKS, record_traffic
from cabmeter.plans.serving_models import PRICE_CONFIG
from cabmeter.queries.folder import saved_model, get_message_topic
from cabmeter.queries.live_prices import STREAM_PRICE_TRIPS_SQL, demand_adjusted_prices
from cabmeter.queries.sql_parts import CLEAN_TRIPS, YEAR_FILTER, MESSAGE_TRIPS
from cabmeter.schemas import DROPOFF, PICKUP
from cabmeter.sources.results import read_result
from cabmeter.sources.snapshots import read_snapshot
from cabmeter.streaming.surge import SurgePolicy, adjusted_prices, surge_job
from cabmeter.streaming.topics import FolderTopic
from tests.builders import line, message, make_messages, trip, write_rows
from tests.comparison import assert_same_rows, run_sql
from tests.feeds import encode_document, publish

TRIP_ENDPOINT_COLUMNS = {
    "pickups": ("pulocationid", PICKUP),
    "dropoffs": ("dolocationid", DROPOFF),
}
HOUR = timedelta(hours=1)
FRESH_TRIPS_SQL = (
    f"FROM {MESSAGE_TRIPS} WHERE pickup_ts BETWEEN sent_at - INTERVAL 1 DAY AND sent_at"
)


def truncate_to_hour(timestamp: datetime) -> datetime:
    return timestamp.replace(minute=0, second=0, microsecond=0)


def make_daily_counts(start_date: str, pickups: list[int]) -> dict[str, int]:
    return {
        str(date.fromisoformat(start_date) + timedelta(offset)): count
        for offset, count in enumerate(pickups)
    }


def record_daily_pickups(
    spark, base_dir, pickups: dict[str, int]
) -> tuple[dict[str, int], list[str]]:
    """Record each day's pickups at 10:00. Return the stored daily counts and the dates used for forecasting."""
    trips = [
        trip(f"{day} 10:00") for day, count in pickups.items() for _ in range(count)
    ]
    traffic_df = record_traffic(
        spark, write_rows(base_dir / "days.parquet", trips), str(base_dir / "history")
    )
    daily_counts_df = traffic_df.groupBy(to_date("market_hour").cast("string")).agg(
        F.sum("pickups")
    )
    return (
        dict(daily_counts_df.collect()),
        read_snapshot(spark, str(base_dir / "history")).notes["days"],
    )


@pytest.fixture(scope="module")
def prices(spark, data_dir):
    return demand_adjusted_prices(spark, data_dir).toArrow()


@pytest.fixture
def multipliers(spark, odd_dir, tmp_path):
    """Return a surge job runner whose history is two Wednesdays, each with ten trips at 09:00 and ten at 10:00."""
    trips = [
        trip(f"2021-02-{day} {hour}:00") for day in (17, 24) for hour in ("09", "10")
    ] * 10
    history_dir = str(tmp_path / "history")
    model_path = saved_model(spark, odd_dir, PRICE_CONFIG)
    record_traffic(
        spark,
        write_rows(tmp_path / "trips.parquet", [*trips, trip("2003-01-01 10:00")]),
        history_dir,
    )

    def compute_multipliers(run_name: str, *batches: list[dict]) -> dict[int, float]:
        sink_dir = str(tmp_path / run_name / "sink")
        topic = FolderTopic(str(tmp_path / run_name / "topic"))
        (tmp_path / run_name / "topic").mkdir(parents=True)
        for messages in batches:
            publish(topic, messages)
            surge_job(sink_dir, model_path, history_dir).catch_up(spark, topic)
        prices_df = adjusted_prices(spark, sink_dir, f"{odd_dir}/zones.parquet")
        return dict(prices_df.select("message_id", "multiplier").collect())

    return compute_multipliers


def test_prices_rise_with_undersupply_and_fall_with_oversupply(multipliers):
    baseline_messages = make_messages([trip("2021-03-03 09:00")] * 10, first_id=100)
    price_requests = [
        *(message(origin, line(pulocationid=origin)) for origin in (1, 2, 3)),
        message(4, line(pulocationid=1), sent_at="2021-03-09 10:00"),
    ]
    actual = multipliers("usual", [*baseline_messages, *price_requests])
    undersupplied, oversupplied, without_history, stale = (
        actual[message_id] for message_id in (1, 2, 3, 4)
    )
    assert (undersupplied, oversupplied, without_history, stale) == pytest.approx(
        (3**0.5, SurgePolicy().lowest, 1, 1)
    )


def test_live_traffic_adjusts_price_regardless_of_arrival_batch(multipliers):
    spike_messages = make_messages([trip("2021-03-03 09:00")] * 21, first_id=100)
    price_requests = [message(1, line())]
    late_spike_multipliers = multipliers("apart", price_requests, spike_messages)
    city_factor = 121 / 110
    assert late_spike_multipliers[1] == pytest.approx(
        ((10 * city_factor * 121 / (10 * city_factor + 100) + 5) / 5) ** 0.5
    )
    assert multipliers("together", spike_messages + price_requests) == pytest.approx(
        late_spike_multipliers
    )


def test_single_day_skew_does_not_affect_prices_on_other_weekdays(
    spark, multipliers, tmp_path
):
    pickups = make_daily_counts("2020-11-01", [10] * 121) | {"2021-02-19": 600}
    assert record_daily_pickups(spark, tmp_path, pickups) == (pickups, sorted(pickups))
    week_messages = make_messages(
        [trip(f"2021-03-0{day} 10:00") for day in range(2, 9)], first_id=1
    )
    assert sorted(multipliers("week", week_messages).values()) == pytest.approx(
        [3**0.5] * 6 + [SurgePolicy().highest]
    )


def test_all_days_are_stored_and_forecasts_exclude_outages_and_bad_timestamps_but_keep_low_season(
    spark, tmp_path
):
    seasonal_counts = make_daily_counts("2021-01-01", [200] * 40 + [10] * 30)
    outliers = (
        {"2003-01-01": 1, "2021-01-20": 2}
        | make_daily_counts("2009-01-01", [1] * 50)
        | make_daily_counts("2020-11-02", [1, 2] * 30)
    )
    assert record_daily_pickups(spark, tmp_path, seasonal_counts | outliers) == (
        seasonal_counts | outliers,
        sorted(seasonal_counts.keys() - outliers.keys()),
    )


def test_prices_are_unaffected_by_ordering_replay_and_outlier_messages(
    spark, data_dir, prices, tmp_path
):
    history_dir = str(tmp_path / "history")
    sink_dir = str(tmp_path / "sink")
    topic = FolderTopic(str(tmp_path / "topic"))
    (tmp_path / "topic").mkdir()
    record_traffic(spark, f"{data_dir}/trips.parquet", history_dir)
    job = surge_job(sink_dir, saved_model(spark, data_dir, PRICE_CONFIG), history_dir)
    outliers = [
        message(-1, None, "2020-06-01"),
        message(-2, line(pickup="2020-06-01 09:30:00"), "2020-06-01 10:00"),
    ]
    messages = [*run_sql(data_dir, "FROM trip_messages").to_pylist(), *outliers]
    random.Random(1).shuffle(messages)
    for batch_index in range(3):
        publish(topic, messages[batch_index::3])
        job.catch_up(spark, topic)
        if batch_index == 1:
            encode_document(job)
    assert_same_rows(
        adjusted_prices(spark, sink_dir, f"{data_dir}/zones.parquet").filter(
            "message_id >= 0"
        ),
        prices,
    )
    assert (
        sum(multiplier != 1 for multiplier in prices["multiplier"].to_pylist())
        > len(prices) / 2
    )


def test_live_forecast_outperforms_historical_baseline_on_unseen_hours(
    spark, large_dir, tmp_path
):
    history_dir = str(tmp_path / "history")
    sink_dir = str(tmp_path / "sink")
    record_traffic(spark, f"{large_dir}/trips.parquet", history_dir)
    surge_job(
        sink_dir, saved_model(spark, large_dir, PRICE_CONFIG), history_dir
    ).catch_up(spark, get_message_topic(large_dir))
    counts_sql = f"""SELECT date_trunc('hour', pickup_ts) AS market_hour, pulocationid AS locationid, count(*) AS actual
                  {FRESH_TRIPS_SQL} AND pulocationid IS NOT NULL GROUP BY ALL"""
    schema = "market_hour timestamp_ntz, locationid int, actual long"
    actual_df = spark.createDataFrame(run_sql(large_dir, counts_sql), schema)
    zone_df = (
        read_result(spark, f"{sink_dir}/market")
        .join(actual_df, ["market_hour", "locationid"], "full")
        .fillna(0)
    )
    demand_columns = ("actual", "forecast_demand", "usual_pickups")
    city_df = zone_df.groupBy("market_hour").agg(
        *(F.sum(name).alias(name) for name in demand_columns)
    )
    error_ratio = (
        "sum(pow(forecast_demand - actual, 2)) / sum(pow(usual_pickups - actual, 2))"
    )
    assert zone_df.selectExpr(error_ratio).first()[0] < 1
    assert city_df.selectExpr(error_ratio).first()[0] < 0.85


def test_all_eligible_messages_are_priced_within_policy_bounds(spark, each_dir):
    prices_df = demand_adjusted_prices(spark, each_dir)
    policy = SurgePolicy()
    base_price_sql = f"SELECT pickup_ts, trip_distance, expected_price AS base_price FROM ({STREAM_PRICE_TRIPS_SQL})"
    assert_same_rows(
        prices_df.select("pickup_ts", "trip_distance", "base_price"),
        run_sql(each_dir, base_price_sql),
    )
    for row in prices_df.collect():
        assert policy.lowest <= row.multiplier <= policy.highest
        assert row.adjusted_price == row.base_price * row.multiplier


def test_forecasts_match_reference_implementation(data_dir, prices):
    all_years_sql = f"FROM {CLEAN_TRIPS.replace(YEAR_FILTER, 'true')}"
    historical_trips, live_trips = (
        run_sql(data_dir, sql).to_pylist() for sql in (all_years_sql, FRESH_TRIPS_SQL)
    )
    days = run_sql(
        data_dir, f"SELECT DISTINCT pickup_date FROM {CLEAN_TRIPS} ORDER BY 1"
    )[0].to_pylist()
    pseudocount = SurgePolicy().evidence
    counts = Counter()
    for endpoint, (location_col, time_col) in TRIP_ENDPOINT_COLUMNS.items():
        events = (
            ("made", historical_trips, time_col, 0),
            ("ended", historical_trips, DROPOFF, 1),
            ("sent", live_trips, "sent_at", 1),
        )
        for event_type, trips, event_time_col, lag_hours in events:
            for record in (
                record
                for record in trips
                if record[location_col] is not None and record[event_time_col]
            ):
                market_hour = (
                    truncate_to_hour(record[event_time_col]) + lag_hours * HOUR
                )
                counts.update(
                    (event_type, endpoint, area, market_hour)
                    for area in (record[location_col], "city")
                )

    def forecast(endpoint: str, location_id: int, hour: datetime) -> float:
        matching_days = [
            day for day in days if day < hour.date() and day.weekday() == hour.weekday()
        ][-PATTERN_WEEKS:]

        def get_baseline(event_type: str, area: int | str) -> float:
            return sum(
                counts[event_type, endpoint, area, datetime.combine(day, hour.time())]
                for day in matching_days
            ) / len(matching_days)

        city_factor = (counts["sent", endpoint, "city", hour] + pseudocount) / (
            get_baseline("ended", "city") + pseudocount
        )
        zone_factor = (counts["sent", endpoint, location_id, hour] + pseudocount) / (
            get_baseline("ended", location_id) * city_factor + pseudocount
        )
        return get_baseline("made", location_id) * city_factor * zone_factor

    prices_by_id = {row["message_id"]: row for row in prices.to_pylist()}
    # Trips with a null distance count as traffic but are not priced.
    for record in (
        record for record in live_trips if record["trip_distance"] is not None
    ):
        row = prices_by_id[record["message_id"]]
        expected = [
            forecast(endpoint, record["pulocationid"], truncate_to_hour(record[PICKUP]))
            for endpoint in TRIP_ENDPOINT_COLUMNS
        ]
        assert [row["forecast_demand"], row["forecast_supply"]] == pytest.approx(
            expected
        )
