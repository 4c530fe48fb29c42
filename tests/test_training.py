"""Tests that moment-based training matches brute-force reference fits and Spark ML."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.linalg import SparseVector
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cabmeter.models import pair_counts, solvers, spark_ml
from cabmeter.models.fares import (
    FARE_SPEC,
    PRICE_SPEC,
    DEFAULT_PENALTY,
    evaluate,
    score_trips,
)
from cabmeter.models.linear import NO_PENALTY, Penalty, compute_error_metrics
from cabmeter.models.training import fit_model, build_trainer
from cabmeter.models.tuning import CrossValidationResult, cross_validate
from cabmeter.operators.encoding import Scaler, VectorEncoder
from cabmeter.operators.features import model_rows, with_trip_hour
from cabmeter.operators.sampling import (
    SPLIT_COLUMN,
    TEST,
    TRAIN,
    fold_number,
    ride_key,
    with_split,
)
from tests import brute_force
from tests.builders import column, make_dataframe, make_random_trips, trip

# Includes null and rare locations, plus one duplicated trip that accounts for a third of the rows.
TRIPS = [
    *make_random_trips(400),
    *(trip(pulocationid=None, total_amount=total) for total in (9, 14)),
    trip(dolocationid=None),
    trip(pulocationid=77, dolocationid=78, total_amount=60),
    *[trip("2021-05-05 05:05:05", total_amount=12.5)] * 200,
]


@pytest.fixture(scope="module")
def rows(spark):
    trips = with_split(make_dataframe(spark, TRIPS), ride_key()).withColumn(
        "fold", fold_number(ride_key(), 3)
    )
    return model_rows(trips, SPLIT_COLUMN, "fold")


@pytest.mark.parametrize("categories", range(4))
def test_least_squares_matches_dense_fit(rows, categories):
    spec = replace(FARE_SPEC, categories=FARE_SPEC.categories[:categories])
    scored_pdf = fit_model(rows, spec).transform(rows).toPandas()
    np.testing.assert_allclose(
        scored_pdf.prediction,
        brute_force.predict_least_squares(scored_pdf, spec),
        atol=1e-7,
    )


@pytest.mark.parametrize(
    "penalty", [DEFAULT_PENALTY, Penalty(0.9, 0.2), Penalty(0.0, 0.5)]
)
def test_elastic_net_matches_coordinate_descent(rows, penalty):
    model = fit_model(rows, FARE_SPEC, penalty)
    pdf = rows.toPandas()
    assert model.fit.converged
    assert model.weights == pytest.approx(
        brute_force.elastic_net(pdf, FARE_SPEC, penalty), abs=1e-3
    )
    mse = compute_error_metrics(model.transform(rows), FARE_SPEC.target).mse
    assert model.objective(mse) == pytest.approx(
        brute_force.objective(pdf, FARE_SPEC, penalty, model.weights)
    )


@pytest.mark.parametrize("penalty", [NO_PENALTY, DEFAULT_PENALTY])
def test_pair_count_layout_does_not_affect_weights(rows, penalty, monkeypatch):
    expected = fit_model(rows, FARE_SPEC, penalty)
    monkeypatch.setattr(pair_counts, "_BLOCK_LABELS", 5)
    assert fit_model(rows, FARE_SPEC, penalty).weights == pytest.approx(
        expected.weights, abs=1e-7
    )


def test_predictions_match_spark_ml(rows):
    scored_df = fit_model(rows, FARE_SPEC, DEFAULT_PENALTY).transform(rows, "own")
    comparison_df = (
        spark_ml.build_model_pipeline(FARE_SPEC, DEFAULT_PENALTY)
        .fit(rows)
        .transform(scored_df)
    )
    assert (
        comparison_df.agg(
            F.max(F.abs(comparison_df.own - comparison_df.prediction))
        ).first()[0]
        < 5e-3
    )


def test_grid_search_handles_high_cardinality_features_in_one_scan(spark, caplog):
    high_cardinality_df = spark.range(30_000).selectExpr(
        "id % 3000 AS pickup_location_id",
        "pmod(hash(id), 40) AS dropoff_location_id",
        "string(pmod(hash(id, 1), 7)) AS day_of_week",
        "pmod(hash(id, 2), 3) AS passenger_count",
        "pmod(hash(id, 3), 24) AS pickup_time",
        "pmod(hash(id, 4), 90) / 10 AS trip_distance",
        "2 * trip_distance + pickup_location_id % 30 AS total_amount",
        "pmod(hash(id, 5), 5) AS fold",
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "wide tuning")
    scores = cross_validate(high_cardinality_df, FARE_SPEC, col("fold"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        1
        <= len(spark.sparkContext.statusTracker().getJobIdsForGroup("wide tuning"))
        <= 2
    )
    assert len(scores.rmse) == 25
    assert max(scores.rmse.values()) < 0.2 * scores.baseline_rmse
    assert "converged" not in caplog.text

    trainer = build_trainer(high_cardinality_df, FARE_SPEC)
    model = trainer.fit(trainer.parts)
    assert len(model.weights) == 3000 + 40 + 7 + 3
    assert trainer.errors(model, trainer.parts).rmse < 1e-5


def test_non_convergence_is_reported_and_logged(rows, monkeypatch, caplog):
    monkeypatch.setattr(solvers, "MAX_ITERATIONS", 2)
    for penalty in (NO_PENALTY, DEFAULT_PENALTY):
        report = evaluate(rows, FARE_SPEC, penalty).report()
        assert (report["converged"], report["iterations"]) == (False, 2)
    assert caplog.text.count("hasn't converged") == 2


def test_feature_vectors_match_spark_ml_including_unseen_categories(rows):
    train_df = rows.where(~rows.pickup_location_id.eqNullSafe(77))
    encoded_df = VectorEncoder.fit(
        train_df, FARE_SPEC.categories, FARE_SPEC.numbers
    ).transform(rows)
    for row in (
        spark_ml.build_feature_pipeline(FARE_SPEC)
        .fit(train_df)
        .transform(encoded_df)
        .collect()
    ):
        vector = SparseVector(row.vector_size, row.vector_indices, row.vector_values)
        np.testing.assert_allclose(
            vector.toArray(), row[spark_ml.FEATURES_COLUMN].toArray()
        )


def test_zero_variance_feature_is_scaled_to_zero(spark):
    for count in (1, 3):
        trips = make_dataframe(spark, [trip(trip_distance=0.1)] * count)
        scaled_df = Scaler.fit(trips, ["trip_distance"]).transform(trips)
        assert column(scaled_df, "trip_distance_scaled") == [0] * count


def test_cross_validation_matches_spark_ml(rows):
    grid = [Penalty(0.1, 0.01), Penalty(0.5, 0.05)]
    estimator = spark_ml.build_model_pipeline(FARE_SPEC)
    regression = estimator.getStages()[-1]
    cross_validator = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=[
            {
                regression.elasticNetParam: penalty.alpha,
                regression.regParam: penalty.reg_param,
            }
            for penalty in grid
        ],
        evaluator=RegressionEvaluator(labelCol=FARE_SPEC.target),
        numFolds=3,
        foldCol="fold",
        parallelism=2,
    )
    scores = cross_validate(rows, FARE_SPEC, col("fold"), grid)
    assert list(scores.rmse.values()) == pytest.approx(
        cross_validator.fit(rows).avgMetrics, rel=1e-3
    )
    assert scores.rows == len(TRIPS)


def test_best_penalty_breaks_ties_by_lowest_alpha_then_reg_param():
    scores = {
        Penalty(0.2, 0.01): 1.0,
        Penalty(0.1, 0.03): 1.0,
        Penalty(0.1, 0.02): 1.0,
        Penalty(0.1, 0.01): 1.5,
    }
    assert CrossValidationResult(scores, baseline_rmse=2.0, rows=10).best == Penalty(
        0.1, 0.02
    )


def test_moment_based_metrics_match_row_level_metrics(rows):
    evaluation = evaluate(rows, FARE_SPEC, DEFAULT_PENALTY)
    for split, scored_pdf in (
        evaluation.model.transform(rows).toPandas().groupby(SPLIT_COLUMN)
    ):
        metrics = evaluation.errors[split]
        assert metrics.rows == len(scored_pdf)
        assert metrics.rmse == pytest.approx(
            brute_force.rmse(scored_pdf.total_amount, scored_pdf.prediction)
        )
        assert metrics.r2 == pytest.approx(
            brute_force.r2(scored_pdf.total_amount, scored_pdf.prediction)
        )


def test_holdout_data_does_not_leak_into_model(rows):
    overrides = {
        name: when(rows[SPLIT_COLUMN] == TEST, 555).otherwise(rows[name])
        for name in rows.columns[:4]
    }
    model = evaluate(rows.withColumns(overrides), FARE_SPEC, DEFAULT_PENALTY).model
    expected = fit_model(
        rows.where(rows[SPLIT_COLUMN] == TRAIN), FARE_SPEC, DEFAULT_PENALTY
    )
    assert model.weights == pytest.approx(expected.weights, abs=1e-6)
    assert model.scales == pytest.approx(expected.scales)


def test_unseen_and_null_categories_are_ignored_and_null_numeric_features_predict_null(
    spark, rows
):
    trips = [
        trip(pulocationid=12345),
        trip(pulocationid=None),
        trip(passenger_count=None),
        trip(None),
    ]
    unseen, missing, *unpriced = column(
        score_trips(make_dataframe(spark, trips), fit_model(rows, FARE_SPEC)),
        "prediction",
    )
    assert 0 < unseen == missing < 50
    assert unpriced == [None, None]


def test_model_trained_on_empty_data_predicts_null(spark, rows):
    model = fit_model(rows.limit(0), FARE_SPEC)
    assert column(
        score_trips(make_dataframe(spark, [trip()]), model), "prediction"
    ) == [None]


@pytest.mark.parametrize(
    ("hours_and_miles", "is_unique"),
    [
        ([], False),
        ([(1, 1.0), (2, 5.0)], False),
        ([(1, 0.1), (2, 0.2), (3, 0.3), (7, 0.7)], False),
        ([(1, 0.1), (2, 0.1), (3, 0.1)], False),
        ([(1, 1.0), (2, 5.0), (3, 2.0)], True),
    ],
)
def test_fit_reports_whether_solution_is_unique(spark, hours_and_miles, is_unique):
    trips = [
        trip(f"2021-03-03 {hour:02}:00", trip_distance=miles)
        for hour, miles in hours_and_miles
    ]
    assert (
        fit_model(
            with_trip_hour(make_dataframe(spark, trips)), PRICE_SPEC
        ).fit.is_unique
        == is_unique
    )


@pytest.mark.parametrize(
    "values", [(1.1, 0.1), (-0.1, 0.1), (0.5, -1.0), (float("nan"), 0.1)]
)
def test_penalty_rejects_invalid_parameters(values):
    with pytest.raises(ValueError, match="alpha must lie"):
        Penalty(*values)
