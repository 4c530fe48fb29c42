"""Tests for the datetime, numeric and payment code column expressions."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from cabmeter.functions import times
from cabmeter.functions.numbers import truncated, whole_miles
from cabmeter.functions.payments import payment_label
from cabmeter.operators.usage import payment_stats
from cabmeter.schemas import DROPOFF, PICKUP
from tests.builders import at, column, make_dataframe, trip
from tests.settings import session_settings


def evaluate(spark, column_fn, values, data_type):
    df = make_dataframe(
        spark, ({"value": value} for value in values), {"value": data_type}
    )
    return column(df.select(column_fn(col("value")).alias("result")), "result")


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_datetime_expressions_ignore_session_time_zone(spark, zone):
    pickup = col(PICKUP)
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        row = (
            make_dataframe(spark, [trip("2021-03-14 02:44:59.5", minutes=60.125)])
            .select(
                times.weekday_name(pickup),
                times.hour_of_week(pickup),
                times.month_start(pickup),
                times.slot_start(pickup, 15),
                times.minutes_between(PICKUP, DROPOFF),
                times.read_time(lit("2021-03-14 02:30:00")),
            )
            .first()
        )
    assert tuple(row) == (
        "Sunday",
        2,
        date(2021, 3, 1),
        at("2021-03-14 02:30"),
        60.125,
        at("2021-03-14 02:30"),
    )


def test_parses_only_valid_timestamps_in_exact_format(spark):
    invalid_values = [
        "2021-02-29 00:00:00",
        "2021-1-01 00:00:00",
        "2021-01-01",
        "2021-01-01 24:00:00",
        "2021-01-01 23:59:60",
        "2021-01-01 00:00:00.0",
        "2021-01-01 00:00:00Z",
        " 2021-01-01 00:00:00",
        "2021-01-01 00:00:00\n",
        "",
        None,
    ]
    assert evaluate(spark, times.read_time, invalid_values, "string") == [None] * len(
        invalid_values
    )
    assert evaluate(spark, times.read_time, ["2020-02-29 23:59:59"], "string") == [
        at("2020-02-29 23:59:59")
    ]


def test_truncation_rounds_toward_zero_and_clamps_on_overflow(spark):
    int_max = 2**31 - 1
    assert evaluate(
        spark, truncated, [2.9, -0.5, -1.5, 1e30, -1e30, None], "double"
    ) == [2, 0, -1, int_max, -int_max, None]


def test_negative_distances_map_to_one_bucket(spark):
    assert evaluate(spark, whole_miles, [-1e30, -0.01, 0, 0.99, 1, None], "double") == [
        -1,
        -1,
        0,
        0,
        1,
        None,
    ]


def test_payment_labels(spark):
    labels = evaluate(spark, payment_label, [*range(8), None], "int")
    assert labels == [
        None,
        "Credit Card",
        "Cash",
        "No Charge",
        "Dispute",
        "Unknown",
        "Voided Trip",
        None,
        None,
    ]


@pytest.mark.parametrize("code", [9, None])
def test_strict_payment_stats_fails_on_unmapped_code(spark, code):
    assert column(
        payment_stats(make_dataframe(spark, [trip(payment_type=2)]), strict=True),
        "payment_label",
    ) == ["Cash"]
    with pytest.raises(SparkRuntimeException, match="has no label"):
        payment_stats(
            make_dataframe(spark, [trip(), trip(payment_type=code)]), strict=True
        ).collect()
