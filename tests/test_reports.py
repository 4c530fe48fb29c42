"""Test cleaning, SQL tables and reports on datasets small enough to verify manually."""

from dataclasses import replace
from datetime import date

import pytest

from cabmeter.functions.times import WEEKDAYS
from cabmeter.models.distance_lines import (
    fit_lines_per_zone,
    predict_totals_for_distances,
)
from cabmeter.operators import catalog, quality, routes, summaries, usage
from cabmeter.operators.cleaning import (
    ANALYSIS_PROFILE,
    DISTANCE_PROFILE,
    MODEL_PROFILE,
    PROFILES,
    STREAM_PROFILE,
    Bounds,
    clean,
    failed_rules,
)
from cabmeter.operators.occupancy import occupancy_by_hour
from cabmeter.schemas import ZONES_SCHEMA
from tests.builders import (
    ZONE_ROWS,
    at,
    column,
    make_dataframe,
    make_random_trips,
    trip,
)


@pytest.mark.parametrize(
    ("changes", "keepers"),
    [
        ({}, PROFILES),
        ({"total_amount": 0}, [STREAM_PROFILE]),
        ({"total_amount": 20}, [ANALYSIS_PROFILE, DISTANCE_PROFILE, MODEL_PROFILE]),
        ({"total_amount": 1000}, [DISTANCE_PROFILE, MODEL_PROFILE]),
        ({"total_amount": 5000}, []),
        ({"total_amount": None}, []),
        ({"trip_distance": 0}, [ANALYSIS_PROFILE, DISTANCE_PROFILE, STREAM_PROFILE]),
        ({"trip_distance": 100}, [DISTANCE_PROFILE, MODEL_PROFILE]),
        ({"trip_distance": 500}, []),
        ({"passenger_count": -1}, PROFILES),
        ({"passenger_count": 4}, [ANALYSIS_PROFILE, DISTANCE_PROFILE, STREAM_PROFILE]),
        ({"passenger_count": 5}, [STREAM_PROFILE]),
        ({"passenger_count": None}, [STREAM_PROFILE]),
        ({"pickup": "2021-01-01 00:00:00"}, PROFILES),
        ({"pickup": "2022-01-01 00:00:00"}, [STREAM_PROFILE]),
    ],
)
def test_bounds_are_exclusive_and_reject_nulls(spark, changes, keepers):
    results = (
        make_dataframe(spark, [trip(**changes)])
        .select(*(profile.condition() for profile in PROFILES))
        .first()
    )
    assert [
        profile for profile, is_valid in zip(PROFILES, results) if is_valid
    ] == list(keepers)


def test_bounds_and_year_are_configurable(spark):
    trips = make_dataframe(
        spark,
        [
            trip(),
            trip("2024-05-01 08:00", total_amount=7),
            trip("2024-05-01 08:00", total_amount=9),
        ],
    )
    profile = replace(ANALYSIS_PROFILE, year=2024, amount=Bounds(8, above=0))
    assert column(clean(trips, profile), "total_amount") == [7]


def test_all_failed_rules_are_reported(spark):
    trips = make_dataframe(
        spark, [trip(), trip(None, total_amount=-1, passenger_count=None)]
    )
    assert column(
        trips.select(failed_rules(ANALYSIS_PROFILE).alias("reasons")), "reasons"
    ) == ["", "amount,passengers,year"]


def test_catalog_registers_sql_tables_and_functions(spark):
    trips = make_dataframe(
        spark,
        [
            trip(),
            trip("2021-03-07 09:00", payment_type=2, dolocationid=999),
            trip(total_amount=-1),
        ],
    )
    catalog.register_tables(trips, make_dataframe(spark, ZONE_ROWS, ZONES_SCHEMA))
    row_counts = {
        name: spark.table(name).count() for name in ("trips", "zone", "comb", "cleaned")
    }
    assert row_counts == {"trips": 3, "zone": len(ZONE_ROWS), "comb": 3, "cleaned": 2}
    report = catalog.daily_payments(spark, date(2021, 3, 4), date(2021, 3, 8))
    assert list(map(tuple, report.collect())) == [
        (date(2021, 3, 7), "Sunday", "Cash", 1, 0)
    ]


def test_months_are_sorted_descending(spark):
    trips = make_dataframe(
        spark,
        [
            trip("2021-01-31 23:59"),
            trip(None),
            trip("2098-02-01 00:00"),
            trip("2021-03-01 00:00"),
        ],
    )
    assert column(usage.count_trips_per_month(trips), "month") == [
        at("2098-02-01"),
        at("2021-03-01"),
        at("2021-01-01"),
        None,
    ]


def test_weekdays_are_sorted_sunday_to_saturday(spark):
    assert column(
        usage.weekday_medians(make_dataframe(spark, make_random_trips(100))),
        "day_of_week",
    ) == list(WEEKDAYS)


def test_daily_trend_covers_every_day_of_leap_year(spark):
    trend = (
        usage.daily_trend(
            make_dataframe(spark, [trip("2024-02-29 12:00"), trip()]), 2024
        )
        .orderBy("pickup_date")
        .collect()
    )
    assert (len(trend), trend[-1].running_trips) == (366, 1)


def test_weekly_profile_counts_dates_without_trips_as_zero(spark):
    mondays = [date.fromisocalendar(2021, week, 1) for week in range(1, 27)]
    trips = make_dataframe(spark, [trip(f"{monday} 08:30") for monday in mondays] * 3)
    weekly_profile = routes.weekly_pickup_profile(
        trips, make_dataframe(spark, ZONE_ROWS, ZONES_SCHEMA), 2021
    )
    assert list(map(tuple, weekly_profile.filter("trips > 0").collect())) == [
        ("North", "Monday", 8, 78, 1.5)
    ]


def test_occupancy_interval_excludes_dropoff_time(spark):
    rides = [
        ("09:30", 90),
        ("10:00", 30),
        ("10:30", 15),
        ("10:40:00.5", 1),
        ("10:43", 1),
    ]
    trips = [
        *(trip(f"2021-03-03 {start}", minutes) for start, minutes in rides),
        trip("2021-12-31 23:30", 100),
    ]
    occupancy = occupancy_by_hour(make_dataframe(spark, trips), 2021)
    assert occupancy.count() == 8760
    assert sorted(
        map(
            tuple,
            occupancy.filter("trips_under_way > 0 OR peak_at IS NOT NULL").collect(),
        )
    ) == [
        (at("2021-03-03 09:00"), 1, 0.5, 1, at("2021-03-03 09:30")),
        (at("2021-03-03 10:00"), 5, 107 / 60, 3, at("2021-03-03 10:40:00.5")),
        (at("2021-12-31 23:00"), 1, 0.5, 1, at("2021-12-31 23:30")),
    ]


def test_net_revenue_excludes_duplicate_and_reversed_charges(spark):
    trips = [
        *[trip(total_amount=10)] * 3,
        *(trip(vendorid=2, total_amount=total) for total in (7, -7)),
        trip(vendorid=3, total_amount=-4),
    ]
    assert tuple(quality.net_revenue(make_dataframe(spark, trips)).first()) == (
        date(2021, 3, 3),
        37,
        20,
        7,
        10,
    )


@pytest.mark.parametrize(
    ("records", "recorded_repeated_reversed_net"),
    [
        pytest.param(
            [(10, 1), (-10, 1), (10, 2)],
            (20, 0, 10, 10),
            id="paid anew after a reversal",
        ),
        pytest.param([(10, 1), (10, 1), (-10, 1)], (20, 10, 10, 0), id="an exact copy"),
        pytest.param(
            [(10, 1), (10, 2), (-10, 4), (-10, 4)],
            (20, 0, 10, 10),
            id="a repeated reversal",
        ),
        pytest.param(
            [(10, 1), (-10, 3), (-10, 4)],
            (10, 0, 10, 0),
            id="more reversals than charges",
        ),
    ],
)
def test_reversal_cancels_at_most_one_charge(
    spark, records, recorded_repeated_reversed_net
):
    trips = [
        trip(total_amount=total, payment_type=payment_type)
        for total, payment_type in records
    ]
    assert (
        quality.net_revenue(make_dataframe(spark, trips)).first()[1:]
        == recorded_repeated_reversed_net
    )


def test_totals_are_reconciled_with_fare_components(spark):
    # The default trip's fare components sum to 10, including a tip of 1.
    trips = [
        *(trip(total_amount=total) for total in (10, 10.004, 12.5, 9, None)),
        trip(tip_amount=None),
    ]
    (row,) = quality.compare_totals_to_components(
        make_dataframe(spark, trips)
    ).collect()
    assert (row.trips, row.above_parts, row.below_parts, row.unexplained_amount) == (
        6,
        2,
        1,
        2.5,
    )


def test_predicts_totals_for_given_distances_or_null_when_fit_is_undefined(spark):
    linear_trips = [
        trip(trip_distance=miles, total_amount=3 + 2 * miles) for miles in (1, 2, 5)
    ]
    assert column(
        predict_totals_for_distances(make_dataframe(spark, linear_trips), [0, 10]),
        "prediction",
    ) == pytest.approx([3, 23])
    constant_distance_trips = [
        trip(trip_distance=0.1, total_amount=total) for total in (5, 6, 8)
    ]
    assert column(
        predict_totals_for_distances(
            make_dataframe(spark, constant_distance_trips), [1]
        ),
        "prediction",
    ) == [None]


def test_correlation_is_null_for_constant_column(spark):
    trips = make_dataframe(
        spark,
        [
            trip(trip_distance=miles, total_amount=9 - miles, extra=0.1)
            for miles in (1, 2, 5)
        ],
    )
    correlations = summaries.correlations(
        trips, ["trip_distance", "total_amount", "extra"]
    )
    assert column(correlations, "correlation") == [pytest.approx(-1), None, None]


def test_zone_fit_requires_distinct_distances_and_r2_requires_distinct_totals(spark):
    trips = [
        *(
            trip(pulocationid=1, trip_distance=0.1, total_amount=total)
            for total in (5, 6, 8)
        ),
        *(
            trip(pulocationid=2, trip_distance=miles, total_amount=10.1)
            for miles in (1, 2, 5)
        ),
    ]
    constant_distance_fit, constant_total_fit = sorted(
        fit_lines_per_zone(
            make_dataframe(spark, trips), make_dataframe(spark, ZONE_ROWS, ZONES_SCHEMA)
        ).collect()
    )
    assert constant_distance_fit[-3:] == (None, None, None)
    assert constant_total_fit[-3:] == (pytest.approx(10.1), pytest.approx(0), None)
