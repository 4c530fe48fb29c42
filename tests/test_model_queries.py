"""Test model queries that have no SQL equivalent against brute-force fits and on held-out data."""

from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cabmeter.models.demand import forecast_pickups
from cabmeter.models.fares import DISTANCE_SPEC, FARE_SPEC, PRICE_SPEC, DEFAULT_PENALTY
from cabmeter.models.linear import Penalty, Term
from cabmeter.models.tuning import PENALTY_GRID
from cabmeter.plans.travel_time import train_travel_time
from cabmeter.queries import fare_lines, fare_models, live_prices, places
from cabmeter.queries.sql_parts import (
    CSV_TRIPS,
    DISTANCE_ROWS,
    IS_PRICE_ROW,
    MODEL_ROWS,
    PRICEABLE_MESSAGES,
)
from cabmeter.schemas import PICKUP
from cabmeter.sources.files import read_json
from tests import brute_force
from tests.builders import column, make_dataframe, make_random_trips, trip, write_rows
from tests.comparison import assert_same_rows, run_sql


def table(input_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(input_dir, sql).to_pandas()


def assert_priced_like_least_squares(
    trips: pd.DataFrame, pickup_col: str, price_col: str, input_dir: str
) -> None:
    """Assert that prices match a least-squares fit. A few may differ, as the fit is not unique for rare locations."""
    features = trips.assign(
        passenger_count=np.trunc(trips.passenger_count),
        pickup_location_id=trips.pulocationid,
        dropoff_location_id=trips.dolocationid,
        pickup_time=trips[pickup_col].dt.hour,
        day_of_week=trips[pickup_col].dt.day_name(),
    )
    expected = brute_force.predict_least_squares(
        table(input_dir, f"FROM {MODEL_ROWS}"), FARE_SPEC, features
    )
    assert (np.isfinite(trips[price_col]) == np.isfinite(expected)).all()
    assert (
        np.isclose(trips[price_col], expected, rtol=1e-6, equal_nan=True).mean() > 0.99
    )


def test_distance_model_matches_least_squares_fit_on_train_split(spark, each_dir):
    result = fare_models.distance_fare_model(spark, each_dir)
    columns = "trip_distance, total_amount"
    assert_same_rows(
        result.drop("split", "prediction"),
        run_sql(each_dir, f"SELECT {columns} FROM {DISTANCE_ROWS}"),
    )
    rows = result.toPandas()
    expected = brute_force.predict_least_squares(
        rows[rows.split == "train"], DISTANCE_SPEC, rows
    )
    np.testing.assert_allclose(rows.prediction, expected, atol=1e-7)


def test_price_model_matches_least_squares_fit_on_train_split(spark, each_dir):
    result = live_prices.train_stream_model(spark, each_dir)
    columns = "file_name, line_no, hour(pickup_ts)::INT AS trip_hour, trip_distance, total_amount"
    expected_rows = run_sql(
        each_dir, f"SELECT {columns} FROM {CSV_TRIPS} WHERE {IS_PRICE_ROW}"
    )
    assert_same_rows(result.drop("split", "prediction"), expected_rows)
    rows = result.toPandas()
    train = rows[rows.split == "train"]
    assert len(train) == pytest.approx(0.8 * len(rows), abs=2 * np.sqrt(len(rows)))
    np.testing.assert_allclose(
        rows.prediction,
        brute_force.predict_least_squares(train, PRICE_SPEC, rows),
        atol=1e-7,
    )


def test_full_model_reaches_least_squares_minimum(spark, each_dir):
    result = fare_models.full_fare_model(spark, each_dir)
    assert_same_rows(
        result.drop("split", "prediction"), run_sql(each_dir, f"FROM {MODEL_ROWS}")
    )
    rows = result.toPandas()
    train = rows[rows.split == "train"]
    np.testing.assert_allclose(
        train.prediction, brute_force.predict_least_squares(train, FARE_SPEC), atol=1e-6
    )
    refitted_predictions = brute_force.predict_least_squares(
        rows, replace(FARE_SPEC, target="prediction")
    )
    np.testing.assert_allclose(rows.prediction, refitted_predictions, atol=1e-6)


def test_tuned_model_is_near_optimal_and_consistent_across_queries(spark, each_dir):
    tuned = fare_models.train_tuned_fare_model(spark, each_dir)
    rows = tuned.toPandas()
    train = rows[rows.split == "train"]
    test = rows[rows.split == "test"]
    optimal_r2 = brute_force.r2(
        train.total_amount, brute_force.predict_least_squares(train, FARE_SPEC)
    )
    assert (
        optimal_r2 - 0.001
        < brute_force.r2(train.total_amount, train.prediction)
        <= optimal_r2
    )

    reloaded = fare_models.fare_model_save_reload(spark, each_dir).toPandas()
    assert (reloaded.prediction == reloaded.reloaded_prediction).all()
    np.testing.assert_allclose(
        np.sort(reloaded.prediction), np.sort(rows.prediction), atol=1e-4
    )

    spark_ml_rows = fare_models.spark_ml_fare_model(spark, each_dir).toPandas()
    assert sorted(spark_ml_rows.total_amount) == sorted(test.total_amount)
    test_rmse = brute_force.rmse(test.total_amount, test.prediction)
    assert brute_force.rmse(
        spark_ml_rows.total_amount, spark_ml_rows.prediction
    ) == pytest.approx(test_rmse, rel=1e-3)

    distance_buckets = (
        fare_models.fare_error_by_distance(spark, each_dir)
        .toPandas()
        .set_index("miles")
        .sort_index()
    )
    errors = (test.prediction - test.total_amount).groupby(np.floor(test.trip_distance))
    assert list(distance_buckets.trips.items()) == list(errors.size().items())
    np.testing.assert_allclose(distance_buckets.bias, errors.mean(), atol=1e-4)
    np.testing.assert_allclose(
        distance_buckets.mae, errors.agg(lambda error: error.abs().mean()), atol=1e-4
    )


def test_tuning_evaluates_grid_on_ten_percent_of_train_split(spark, data_dir):
    scores = fare_models.tune_fare_model(spark, data_dir).toPandas()
    model_row_count = len(table(data_dir, f"FROM {MODEL_ROWS}"))
    assert sorted(map(Penalty, scores.alpha, scores.reg_param)) == sorted(PENALTY_GRID)
    assert scores.sample_rows[0] == pytest.approx(
        0.08 * model_row_count, abs=1.5 * np.sqrt(model_row_count)
    )
    assert (scores.cv_rmse < 0.7 * scores.baseline_rmse).all()
    assert list(scores.index[scores.is_best]) == [scores.cv_rmse.idxmin()]


def test_full_model_outperforms_distance_model_on_test_split(spark, large_dir):
    scores = (
        fare_models.compare_fare_models(spark, large_dir)
        .toPandas()
        .set_index(["model", "split"])
    )
    assert (
        scores.trips.groupby("model").sum()
        == scores.eligible_trips.groupby("model").max()
    ).all()
    assert scores.eligible_trips["distance", "test"] == len(
        table(large_dir, f"FROM {DISTANCE_ROWS}")
    )
    assert (
        scores.mse["full", "train"]
        <= scores.mse["tuned", "train"]
        < 1.001 * scores.mse["full", "train"]
    )
    assert scores.r2["full", "test"] > scores.r2["distance", "test"] > 0.5


def test_comparison_metrics_match_individual_models(spark, odd_dir):
    scores = (
        fare_models.compare_fare_models(spark, odd_dir)
        .toPandas()
        .set_index(["model", "split"])
    )
    for name, query in (
        ("distance", fare_models.distance_fare_model),
        ("full", fare_models.full_fare_model),
    ):
        for split, rows in query(spark, odd_dir).toPandas().groupby("split"):
            assert scores.rmse[name, split] == pytest.approx(
                brute_force.rmse(rows.total_amount, rows.prediction)
            )
            assert scores.r2[name, split] == pytest.approx(
                brute_force.r2(rows.total_amount, rows.prediction)
            )


def test_elastic_net_weights_minimize_objective(spark, odd_dir):
    rows = table(odd_dir, f"FROM {MODEL_ROWS}")
    weights = {
        Term(*row[:2]): row.weight
        for row in fare_models.elastic_net_weights(spark, odd_dir).collect()
    }
    intercept = weights.pop(Term("intercept"))
    optimal_weights = brute_force.elastic_net(rows, FARE_SPEC, DEFAULT_PENALTY)
    assert weights.keys() == optimal_weights.keys()
    actual_objective = brute_force.objective(
        rows, FARE_SPEC, DEFAULT_PENALTY, weights, intercept
    )
    assert actual_objective <= brute_force.objective(
        rows, FARE_SPEC, DEFAULT_PENALTY, optimal_weights
    ) * (1 + 1e-7)


def test_regularization_path_minimizes_objective_and_rmse_increases_with_penalty(
    spark, odd_dir
):
    rows = table(odd_dir, f"FROM {MODEL_ROWS}")
    path = (
        fare_models.regularization_path(spark, odd_dir)
        .toPandas()
        .set_index(["alpha", "reg_param"])
        .sort_index()
    )
    assert len(path) == 25
    assert (
        path.features == len(brute_force.build_design_matrix(rows, FARE_SPEC))
    ).all()
    assert path.rmse.groupby("alpha").is_monotonic_increasing.all()
    for penalty in (PENALTY_GRID[0], PENALTY_GRID[-1]):
        minimum = brute_force.objective(
            rows, FARE_SPEC, penalty, brute_force.elastic_net(rows, FARE_SPEC, penalty)
        )
        assert path.objective[penalty.alpha, penalty.reg_param] == pytest.approx(
            minimum, rel=1e-5
        )


def test_scores_latest_edition_of_delivered_trips(spark, each_dir):
    scored = fare_models.score_delivered_trips(spark, each_dir)
    trips = scored.drop("prediction")
    latest_edition_sql = "FROM trip_deliveries QUALIFY edition = max(edition) OVER (PARTITION BY file_month)"
    assert_same_rows(
        trips,
        run_sql(each_dir, f"SELECT {', '.join(trips.columns)} {latest_edition_sql}"),
    )
    assert_priced_like_least_squares(
        scored.toArrow().to_pandas(), PICKUP, "prediction", each_dir
    )


def test_stream_is_priced_with_full_model(spark, each_dir):
    priced = live_prices.stream_price_full_model(spark, each_dir)
    trips = priced.drop("expected_price")
    expected_sql = f"SELECT {', '.join(trips.columns)} FROM {PRICEABLE_MESSAGES} WHERE passenger_count IS NOT NULL"
    assert_same_rows(trips, run_sql(each_dir, expected_sql))
    assert_priced_like_least_squares(
        priced.toArrow().to_pandas(), "pickup_ts", "expected_price", each_dir
    )


def test_trimmed_model_matches_iterative_numpy_refit(spark, each_dir):
    rows = table(each_dir, f"FROM {DISTANCE_ROWS}")
    miles = rows.trip_distance.to_numpy()
    totals = rows.total_amount.to_numpy()
    expected = []
    inliers = np.ones(len(rows), bool)
    previous_inliers = None
    while (
        len(expected) < 10
        and not np.array_equal(inliers, previous_inliers)
        and len(set(miles[inliers])) > 1
    ):
        slope, intercept = np.polyfit(miles[inliers], totals[inliers], 1)
        rmse = brute_force.rmse(totals[inliers], intercept + slope * miles[inliers])
        expected.append((len(expected) + 1, inliers.sum(), intercept, slope, rmse))
        previous_inliers = inliers
        inliers = np.abs(totals - intercept - slope * miles) <= 3 * rmse
    fits = fare_lines.trimmed_distance_model(spark, each_dir).collect()
    np.testing.assert_allclose(sorted(map(tuple, fits)), expected, rtol=1e-8)


def test_travel_time_model_outperforms_baselines_on_holdout_period(
    spark, large_dir, tmp_path
):
    predictions = train_travel_time(
        spark, f"{large_dir}/trips.parquet", str(tmp_path), date(2021, 12, 1)
    )
    rows = predictions.toArrow().to_pandas()
    report = read_json(spark, str(tmp_path / "report.json"))
    assert report["model_mae"] == pytest.approx(
        (rows.minutes - rows.predicted_minutes).abs().mean()
    )
    assert report["model_mae"] < 0.9 * report["line_mae"] < report["median_mae"]


def test_predicts_positive_travel_time_for_every_valid_december_trip(spark, each_dir):
    predictions = fare_models.travel_time_model(spark, each_dir)
    expected_sql = f"""
        SELECT {PICKUP}, pulocationid, dolocationid, trip_distance,
               date_diff('microsecond', {PICKUP}, tpep_dropoff_datetime) / 60e6 AS minutes
        FROM trips
        WHERE total_amount > 0 AND total_amount < 1000 AND trip_distance > 0 AND trip_distance < 100
          AND passenger_count < 5 AND strftime({PICKUP}, '%Y-%m') = '2021-12' AND minutes > 0 AND minutes < 180"""
    assert_same_rows(
        predictions.drop("predicted_minutes"), run_sql(each_dir, expected_sql)
    )
    assert all(
        0 < minutes <= 180 for minutes in column(predictions, "predicted_minutes")
    )


def test_holdout_trips_do_not_leak_into_travel_time_model(spark, tmp_path):
    def train_and_predict(name, december_minutes):
        holdout = [
            trip("2021-12-05 08:00", december_minutes, pulocationid=origin)
            for origin in (1, 555, None)
        ]
        trips_path = write_rows(
            tmp_path / f"{name}.parquet", [*make_random_trips(300, days=330), *holdout]
        )
        predictions = train_travel_time(
            spark, trips_path, str(tmp_path / name), date(2021, 12, 1)
        )
        return predictions.select("pulocationid", "predicted_minutes")

    assert_same_rows(train_and_predict("slow", 170), train_and_predict("fast", 2))


def test_demand_forecast_outperforms_mean_baseline(spark, large_dir):
    rows = places.zone_demand_forecast(spark, large_dir).toPandas()
    assert brute_force.rmse(
        rows.actual_trips, rows.forecast_trips
    ) < 0.9 * brute_force.rmse(rows.actual_trips, rows.baseline_trips)


def test_demand_forecast_covers_every_known_location_and_day(spark, each_dir):
    forecast = places.zone_demand_forecast(spark, each_dir)
    expected_sql = """
        WITH clean AS (
            SELECT pulocationid AS place, tpep_pickup_datetime::DATE AS day FROM trips
            WHERE total_amount > 0 AND total_amount < 1000 AND trip_distance < 100 AND passenger_count < 5
        )
        SELECT pulocationid, pickup_date,
               (SELECT count(*) FROM clean WHERE place = pulocationid AND day = pickup_date) AS actual_trips,
               baseline_trips
        FROM (SELECT place AS pulocationid, DATE '2021-12-01' + unnest(range(31))::INT AS pickup_date,
                     count(*) / 334 AS baseline_trips
              FROM clean WHERE day BETWEEN '2021-01-01' AND '2021-11-30' AND place IS NOT NULL GROUP BY place)"""
    assert_same_rows(forecast.drop("forecast_trips"), run_sql(each_dir, expected_sql))
    assert all(
        0 <= trip_count < 1000 for trip_count in column(forecast, "forecast_trips")
    )


def test_forecast_captures_weekly_seasonality_without_leakage(spark):
    days = pd.date_range("2021-09-01", "2021-11-30")
    history = [
        trip(str(day))
        for day in days
        for _ in range(6 if day.day_name() == "Friday" else 2)
    ]
    trips = make_dataframe(spark, [*history, *[trip("2021-12-02 10:00")] * 500])
    forecast = forecast_pickups(
        trips, date(2021, 9, 1), date(2021, 12, 1), date(2021, 12, 5)
    ).orderBy("pickup_date")
    assert column(forecast, "forecast_trips") == pytest.approx([2, 2, 6, 2])
    assert forecast.agg(F.sum("actual_trips")).first()[0] == 500
