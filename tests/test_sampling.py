"""Test that splits and samples have the expected sizes, lose no data and are independent of partitioning."""

import math

import pytest
from pyspark.sql.functions import col

from cabmeter.functions.draws import value_key
from cabmeter.operators.features import model_rows
from cabmeter.operators.sampling import (
    SPLIT_COLUMN,
    fold_number,
    record_key,
    ride_key,
    sample,
    with_split,
)
from cabmeter.queries import features
from cabmeter.queries.folder import load_trips
from cabmeter.queries.sql_parts import MODEL_ROWS
from cabmeter.schemas import RIDE_KEY_COLUMNS
from cabmeter.sources.trips import read_trips
from tests.builders import make_dataframe, make_random_trips, trip, write_rows
from tests.comparison import assert_same_rows, run_sql
from tests.settings import session_settings


def assert_sample_fraction(
    sample_count: int, total_count: int, fraction: float
) -> None:
    assert (
        abs(sample_count - fraction * total_count) <= 1.5 * math.sqrt(total_count) + 1
    )


def test_stored_splits_contain_exactly_the_model_rows(spark, each_dir):
    splits = features.prepare_training_sets(spark, each_dir)
    assert_same_rows(splits.drop(SPLIT_COLUMN), run_sql(each_dir, f"FROM {MODEL_ROWS}"))
    row_counts = dict(splits.groupBy(SPLIT_COLUMN).count().collect())
    assert_sample_fraction(
        row_counts["train"], row_counts["train"] + row_counts["test"], 0.8
    )


def test_split_is_independent_of_input_partitioning(spark, tmp_path):
    for month in range(6):
        write_rows(
            tmp_path / f"trips-{month}.parquet", make_random_trips(200, seed=month)
        )

    def read_and_split(conf):
        with session_settings(spark, conf):
            return with_split(
                read_trips(spark, str(tmp_path), keyed=True), record_key()
            ).toArrow()

    single_partition_result = read_and_split({"spark.sql.files.maxPartitionNum": "1"})
    assert_same_rows(
        read_and_split({"spark.sql.files.maxPartitionBytes": "4096"}),
        single_partition_result,
    )


def test_record_key_splits_duplicates_independently(spark, tmp_path):
    duplicates = read_trips(
        spark, write_rows(tmp_path / "copies.parquet", [trip()] * 5000), keyed=True
    )
    assert_sample_fraction(
        with_split(duplicates, record_key()).where("split = 'train'").count(), 5000, 0.8
    )


def test_stable_split_assigns_duplicate_rides_to_same_split(spark, each_dir):
    rows = features.stable_train_test_split(spark, each_dir).toArrow().to_pandas()
    assert len(rows) == load_trips(spark, each_dir).count()
    rides = rows.drop_duplicates([*RIDE_KEY_COLUMNS, SPLIT_COLUMN])
    assert not rides.duplicated(list(RIDE_KEY_COLUMNS)).any()
    for subset in (
        rides,
        *(monthly_rides for _, monthly_rides in rides.groupby("file_month")),
    ):
        assert_sample_fraction(
            (subset[SPLIT_COLUMN] == "train").sum(), len(subset), 0.8
        )


def test_ride_split_is_stable_when_rows_are_removed_or_reordered(spark):
    trips = make_random_trips(400)
    before = with_split(make_dataframe(spark, trips), ride_key())
    after = with_split(make_dataframe(spark, trips[:100:-1]).repartition(5), ride_key())
    assert after.exceptAll(before).isEmpty()
    assert (
        not with_split(make_dataframe(spark, trips), ride_key(), seed=2)
        .exceptAll(before)
        .isEmpty()
    )


def test_value_key_distinguishes_null_positions(spark):
    df = make_dataframe(
        spark, [{"a": 7, "b": None}, {"a": None, "b": 7}], {"a": "int", "b": "int"}
    )
    assert df.select(value_key(["a", "b"])).distinct().count() == 2


def test_tuning_sample_is_deterministic_and_covers_ten_percent_of_each_weekday(
    spark, data_dir
):
    sample_df = features.tuning_sample(spark, data_dir)
    full_df = model_rows(load_trips(spark, data_dir))
    assert sample_df.exceptAll(full_df).isEmpty()
    assert_same_rows(features.tuning_sample(spark, data_dir), sample_df)
    sample_counts = dict(sample_df.groupBy("day_of_week").count().collect())
    for weekday, count in full_df.groupBy("day_of_week").count().collect():
        assert_sample_fraction(sample_counts[weekday], count, 0.1)


def test_split_sample_and_folds_are_independent_with_same_seed(spark):
    key = col("id")
    sample_df = sample(with_split(spark.range(100_000), key), key).where(
        "split = 'test'"
    )
    fold_counts = dict(sample_df.groupBy(fold_number(key, 5)).count().collect())
    assert fold_counts == {fold: pytest.approx(400, abs=80) for fold in range(5)}
