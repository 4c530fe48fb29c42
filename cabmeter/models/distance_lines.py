"""Linear regression of total amount on trip distance: predictions and residual analysis.

All functions expect cleaned trips, so distance and total are never null.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    explode,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from cabmeter.functions.numbers import has_multiple_values, whole_miles
from cabmeter.models.fares import DISTANCE_SPEC
from cabmeter.models.linear import LinearModel, error_aggregates
from cabmeter.models.moments import (
    Moments,
    moments_from_covariances,
    from_covariances,
    from_sums,
    sum_aggregates,
)
from cabmeter.models.solvers import solve
from cabmeter.operators.medians import describe_groups
from cabmeter.operators.usage import trip_count
from cabmeter.operators.zones import PICKUP_ZONE, join_zone_attribute
from cabmeter.sources.scratch import materialize
from cabmeter.sources.tables import create_local_dataframe

# Default distances, in miles, to predict totals for.
QUOTED_DISTANCES = (1.1, 5.5, 10.5, 30.0)

_TOTAL = "total_amount"
_DISTANCE = "trip_distance"


@dataclass(frozen=True)
class _LineFit:
    """A fitted regression line and its training RMSE."""

    model: LinearModel
    rmse: float

    @property
    def residual(self) -> Column:
        return col(_TOTAL) - self.model.numeric_part()


def _fit_line_from_moments(moments: Moments) -> _LineFit:
    (model,) = solve(DISTANCE_SPEC, moments)
    return _LineFit(model, moments.errors(model).rmse or 0.0)


def _fit_line_from_trips(trips: DataFrame) -> _LineFit:
    return _fit_line_from_moments(
        from_covariances(
            DISTANCE_SPEC, trips.agg(*moments_from_covariances(DISTANCE_SPEC)).first()
        )
    )


def _regression_aggregates() -> list[Column]:
    """Return intercept, slope and R-squared aggregates, null for groups with fewer than two distinct distances."""
    can_fit = has_multiple_values(_DISTANCE)
    return [
        when(can_fit, regr_intercept(_TOTAL, _DISTANCE)).alias("intercept"),
        when(can_fit, regr_slope(_TOTAL, _DISTANCE)).alias("slope"),
        when(can_fit & has_multiple_values(_TOTAL), regr_r2(_TOTAL, _DISTANCE)).alias(
            "r2"
        ),
    ]


def predict_totals_for_distances(
    trips: DataFrame, distances: Sequence[float] = QUOTED_DISTANCES
) -> DataFrame:
    """Predict the total for each of ``distances`` using a regression fitted on all trips."""
    distance_col = explode(lit(list(distances)).cast("array<double>"))
    prediction = col("intercept") + col("slope") * col(_DISTANCE)
    distances_df = trips.agg(*_regression_aggregates()).withColumn(
        _DISTANCE, distance_col
    )
    return distances_df.select(
        _DISTANCE, prediction.alias("prediction"), "intercept", "slope"
    )


def fit_lines_per_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Fit a base price and a price per mile for each pickup location in a single mergeable aggregation."""
    fits_df = trips.groupBy("pulocationid").agg(trip_count(), *_regression_aggregates())
    enriched_df = join_zone_attribute(fits_df, zones, "zone", PICKUP_ZONE)
    return enriched_df.select("pulocationid", "pickup_zone", *fits_df.columns[1:])


def totals_per_mile_band(trips: DataFrame) -> DataFrame:
    """Return the count, mean, standard deviation and exact median of the totals per one-mile band."""
    stats_df = describe_groups(
        trips.withColumn("miles", whole_miles(col(_DISTANCE))), "miles", _TOTAL
    )
    rename_map = {name: f"{name}_{_TOTAL}" for name in ("mean", "stdev", "median")}
    return stats_df.withColumnsRenamed({"count": "trips", **rename_map})


def errors_per_borough_pair(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the mean total, mean prediction and RMSE for each pair of pickup and dropoff boroughs."""
    borough_cols = {"pulocationid": "pickup_borough", "dolocationid": "dropoff_borough"}
    scored_df = _fit_line_from_trips(trips).model.transform(trips)
    return (
        join_zone_attribute(scored_df, zones, "borough", borough_cols)
        .groupBy(*borough_cols.values())
        .agg(
            trip_count(),
            avg(_TOTAL).alias("mean_total_amount"),
            avg("prediction").alias("mean_prediction"),
            error_aggregates(_TOTAL, "prediction")["rmse"],
        )
    )


def find_high_fare_outliers(
    trips: DataFrame, rmse_multiplier: float = 5.0
) -> DataFrame:
    """Return trips whose residual, added as ``excess``, is greater than ``rmse_multiplier`` times the RMSE."""
    fit = _fit_line_from_trips(trips)
    scored_df = fit.model.transform(trips).withColumn("excess", fit.residual)
    return scored_df.filter(col("excess") > rmse_multiplier * fit.rmse)


def fit_trimmed_regression(
    trips: DataFrame, rmse_multiplier: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Iteratively refit the regression on the previous fit's inliers until the inlier set stops changing.

    Trips are scanned once and aggregated to distinct (distance, total) pairs, which have low cardinality
    because meters record in hundredths. Each iteration is then a single aggregation over those pairs.
    """
    pairs_df = materialize(
        trips.groupBy(_DISTANCE, _TOTAL).agg(trip_count()), "distance-totals"
    )
    sum_exprs = sum_aggregates(DISTANCE_SPEC, copies="kept_trips")
    fits = []
    was_inlier = lit(False)
    is_inlier = lit(True)
    for iteration in range(1, max_iterations + 1):
        inlier_cols = {
            "kept_trips": when(is_inlier, col("trips")),
            "kept_distance": when(is_inlier, col(_DISTANCE)),
        }
        should_refit = bool_or(is_inlier != was_inlier) & has_multiple_values(
            "kept_distance"
        )
        stats = (
            pairs_df.withColumns(inlier_cols)
            .agg(should_refit.alias("is_new_line"), *sum_exprs)
            .first()
        )
        if not stats.is_new_line:
            break
        fit = _fit_line_from_moments(from_sums(DISTANCE_SPEC, stats))
        fits.append(
            (
                iteration,
                stats.rows,
                fit.model.intercept,
                fit.model.weight(_DISTANCE),
                fit.rmse,
            )
        )
        was_inlier = is_inlier
        is_inlier = F.abs(fit.residual) <= rmse_multiplier * fit.rmse
    schema = "round_no int, kept bigint, intercept double, slope double, rmse double"
    return create_local_dataframe(trips.sparkSession, fits, schema)
