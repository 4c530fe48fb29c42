"""Fare model inputs: train/test splits, samples, category indices, scaled features and feature vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cabmeter.models.fares import FARE_SPEC
from cabmeter.operators.encoding import (
    CategoryEncoder,
    Scaler,
    VectorEncoder,
    index_categories,
)
from cabmeter.operators.features import fare_features, model_rows
from cabmeter.operators.sampling import record_key, ride_key, sample, with_split
from cabmeter.plans.fare_model import prepare
from cabmeter.queries.folder import table_path, load_trips
from cabmeter.queries.sql_parts import MODEL_ROWS
from cabmeter.schemas import RIDE_KEY_COLUMNS
from cabmeter.sources.scratch import create_scratch_folder
from cabmeter.sources.trips import read_deliveries


def prepare_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train and test sets and read them back."""
    return prepare(
        spark, table_path(data_dir, "trips"), create_scratch_folder(spark, "sets")
    )


def stable_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw trips 80/20 by ride key, so duplicates share a split and reruns are deterministic."""
    return with_split(
        load_trips(spark, data_dir).select(
            *RIDE_KEY_COLUMNS, "total_amount", "file_month"
        ),
        ride_key(),
    )


def tuning_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded 10% sample of the model input rows for quick experiments."""
    return model_rows(sample(load_trips(spark, data_dir, keyed=True), record_key()))


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index both locations and the weekday by frequency, reserving an index for unseen values."""
    return index_categories(
        model_rows(load_trips(spark, data_dir)), FARE_SPEC.categories
    )


CATEGORY_INDEX_SQL = " UNION ALL ".join(
    f"""SELECT '{feature}' AS feature, label, count(*) AS trips,
            (row_number() OVER (ORDER BY count(*) DESC, label) - 1)::INT AS label_index,
            count(*) OVER ()::INT AS unseen_index
        FROM (SELECT {feature}::VARCHAR AS label FROM {MODEL_ROWS}) WHERE label IS NOT NULL GROUP BY label"""
    for feature in ("pickup_location_id", "dropoff_location_id", "day_of_week")
)

_BLOCKS = {
    "pickup": "pickup_location_id",
    "dropoff": "dropoff_location_id",
    "weekday": "day_of_week",
}


def one_hot_new_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode delivered trips using earlier trips' categories and return each vector's size and active index."""
    encoder = CategoryEncoder.fit(
        model_rows(load_trips(spark, data_dir)), FARE_SPEC.categories
    )
    delivered_trips = read_deliveries(
        spark, table_path(data_dir, "trip_deliveries")
    ).withColumns(fare_features())
    output_columns = ["file_month", "edition", *FARE_SPEC.categories]
    for prefix, feature in _BLOCKS.items():
        output_columns.append(lit(encoder.sizes[feature]).alias(f"{prefix}_size"))
        output_columns.append(col(f"{feature}_position").alias(f"{prefix}_position"))
    return encoder.transform(delivered_trips).select(*output_columns)


_SIZES_AND_POSITIONS = ", ".join(
    f"""(SELECT count(*)::INT FROM labels WHERE feature = '{feature}') AS {prefix}_size,
        (SELECT label_index FROM labels WHERE feature = '{feature}' AND label = {feature}::VARCHAR) AS {prefix}_position"""
    for prefix, feature in _BLOCKS.items()
)
ONE_HOT_NEW_TRIPS_SQL = f"""
WITH labels AS MATERIALIZED ({CATEGORY_INDEX_SQL})
SELECT *, {_SIZES_AND_POSITIONS}
FROM (SELECT file_month, edition, pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
             dayname(tpep_pickup_datetime) AS day_of_week
      FROM trip_deliveries)
"""


def scale_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passenger count, distance and hour features, both raw and scaled to unit standard deviation."""
    numeric_features = model_rows(load_trips(spark, data_dir)).select(
        *FARE_SPEC.numbers
    )
    return Scaler.fit(numeric_features, FARE_SPEC.numbers).transform(numeric_features)


_SCALED = ", ".join(
    f"coalesce({feature} / nullif(stddev_samp({feature}) OVER (), 0), 0) AS {feature}_scaled"
    for feature in ("passenger_count", "trip_distance", "pickup_time")
)
SCALE_NUMERIC_FEATURES_SQL = (
    f"SELECT passenger_count, trip_distance, pickup_time, {_SCALED} FROM {MODEL_ROWS}"
)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a sparse vector of three one-hot blocks and three scaled numeric features to each model input row."""
    model_inputs = model_rows(load_trips(spark, data_dir))
    return VectorEncoder.fit(
        model_inputs, FARE_SPEC.categories, FARE_SPEC.numbers
    ).transform(model_inputs)


FEATURE_VECTORS_SQL = f"""
WITH labels AS MATERIALIZED ({CATEGORY_INDEX_SQL}), encoded AS (
    SELECT *, pickup_size + dropoff_size + weekday_size AS numbers_start
    FROM (SELECT *, {_SIZES_AND_POSITIONS}, {_SCALED} FROM {MODEL_ROWS})
), listed AS (
    SELECT *, [entry FOR entry IN [
        (pickup_position, 1.0::DOUBLE), (pickup_size + dropoff_position, 1.0),
        (pickup_size + dropoff_size + weekday_position, 1.0), (numbers_start, passenger_count_scaled),
        (numbers_start + 1, trip_distance_scaled), (numbers_start + 2, pickup_time_scaled)
    ] IF entry[1] IS NOT NULL AND entry[2] <> 0] AS entries
    FROM encoded
)
SELECT passenger_count, pickup_location_id, dropoff_location_id, trip_distance, pickup_time, day_of_week,
       total_amount, numbers_start + 3 AS vector_size,
       [entry[1] FOR entry IN entries] AS vector_indices, [entry[2] FOR entry IN entries] AS vector_values
FROM listed
"""
