"""Test exact medians and the error bounds of approximate quantiles and distinct counts."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from cabmeter.operators.cleaning import clean
from cabmeter.operators.medians import describe_groups
from cabmeter.operators.routes import route_fare_percentiles, estimate_distinct_routes
from cabmeter.queries import places, profiling
from cabmeter.queries.folder import load_trips
from cabmeter.queries.sql_parts import CLEAN_TRIPS
from tests.builders import make_dataframe
from tests.comparison import assert_same_rows, run_sql

ROUTE_COLUMNS = ["pulocationid", "dolocationid"]


@pytest.fixture(params=["large_dir", "odd_dir"])
def sketched_dir(request) -> str:
    """Return the directory of the large dataset (too large for sketches to be exact) or the edge-case dataset."""
    return request.getfixturevalue(request.param)


def assert_near_quantile(
    estimate: float, values: np.ndarray, probability: float, error: float
) -> None:
    assert estimate in values
    assert (values < estimate).sum() <= (probability + error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - error) * len(values) - 1


def load_clean_trips_with_route(input_dir: str) -> pd.DataFrame:
    return (
        run_sql(input_dir, f"FROM {CLEAN_TRIPS}")
        .to_pandas()
        .dropna(subset=ROUTE_COLUMNS)
    )


def test_medians_are_exact_even_when_values_fall_in_one_bucket(spark):
    rng = random.Random(1)
    groups = {
        1: [5.0],
        2: [1.0, 2.0, 10.0, 11.0],
        3: [7 + rng.random() / 1000 for _ in range(400)],
        4: [round(rng.uniform(-20, 20), 2) for _ in range(301)],
        None: [3.0, 3.0, 3.001],
    }
    rows = [
        {"key": key, "value": value}
        for key, values in groups.items()
        for value in (*values, None)
    ]
    actual = describe_groups(
        make_dataframe(spark, rows, {"key": "int", "value": "double"}), "key", "value"
    ).collect()
    assert {row.key: row.median for row in actual} == {
        key: np.median(values) for key, values in groups.items()
    }
    for row in actual:
        values = groups[row.key]
        assert (row["count"], row.mean) == (len(values), pytest.approx(np.mean(values)))
        assert row.stdev == (
            pytest.approx(np.std(values, ddof=1)) if len(values) > 1 else None
        )


def test_outlier_quantiles_are_within_rank_error_bound(spark, sketched_dir):
    trips = run_sql(sketched_dir, "FROM trips").to_pandas()
    estimates = profiling.approx_outlier_quantiles(spark, sketched_dir).toPandas()
    assert len(estimates) == 4 * 7
    for name, rows in estimates.sort_values("probability").groupby("column_name"):
        values = trips[name].dropna().to_numpy()
        assert rows.estimate.is_monotonic_increasing
        for row in rows.itertuples():
            assert row.value_count == len(values)
            assert_near_quantile(row.estimate, values, row.probability, error=0.0005)


def test_route_fare_percentiles_are_within_rank_error_bound(spark, each_dir):
    totals = {
        route: rows.to_numpy()
        for route, rows in load_clean_trips_with_route(each_dir)
        .groupby(ROUTE_COLUMNS)
        .total_amount
    }
    percentiles = places.approx_route_medians(spark, each_dir).collect()
    assert len(percentiles) == len(totals)
    for row in percentiles:
        values = totals[row.pulocationid, row.dolocationid]
        assert row.trips == len(values)
        assert_near_quantile(row.median_total_amount, values, 0.5, error=0.01)
        assert_near_quantile(row.p90_total_amount, values, 0.9, error=0.01)


def test_route_fare_percentiles_are_exact_for_high_cardinality_totals(spark):
    route_cols = (lit(1).alias(name) for name in ROUTE_COLUMNS)
    trips = spark.range(300_000, numPartitions=6).select(
        *route_cols, col("id").cast("double").alias("total_amount")
    )
    row = route_fare_percentiles(trips).first()
    assert (row.trips, row.median_total_amount, row.p90_total_amount) == (
        300_000,
        149_999,
        269_999,
    )


def test_distinct_route_estimates_are_close_to_exact_counts(spark, sketched_dir):
    trips = load_clean_trips_with_route(sketched_dir)
    pickup_dates = trips.pickup_date.astype(str)
    exact_counts = {
        (grain, period): (len(rows), len(rows.drop_duplicates()))
        for grain, prefix_length in (("day", 10), ("month", 7), ("year", 4))
        for period, rows in trips[ROUTE_COLUMNS].groupby(
            pickup_dates.str[:prefix_length]
        )
    }
    estimates = places.approx_routes_served(spark, sketched_dir).collect()
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        trip_count, route_count = exact_counts[row.grain, row.period]
        assert (row.trips, row.routes) == (
            trip_count,
            pytest.approx(route_count, rel=0.05, abs=3),
        )


def test_distinct_route_estimates_ignore_duplicates_and_row_order(spark, large_dir):
    trips = clean(load_trips(spark, large_dir))
    expected, actual = (
        estimate_distinct_routes(df).drop("trips")
        for df in (trips, trips.union(trips).repartition(7))
    )
    assert_same_rows(actual, expected)
