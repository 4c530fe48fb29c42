"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from cabmeter.operators import joins
from cabmeter.operators.zones import with_zones
from cabmeter.queries.by_name import QUERIES
from cabmeter.queries.folder import load_trips, load_zones
from cabmeter.sources import sizing
from tests.builders import make_dataframe
from tests.comparison import assert_same_rows
from tests.settings import session_settings

# Disable automatic broadcast joins so that small tables are planned like large ones.
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "5000",
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df: DataFrame) -> str:
        with session_settings(spark, NO_BROADCAST_CONF):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir, plan_of):
    plan = plan_of(QUERIES["trips_by_day"](spark, data_dir))
    pushed_filters, schema = re.search(
        r"PushedFilters: (.*), ReadSchema: struct<(.*)>", plan
    ).groups()
    for predicate in (
        "LessThan(total_amount,1000.0)",
        "LessThan(trip_distance,100.0)",
        "GreaterThanOrEqual(tpep_pickup",
    ):
        assert predicate in pushed_filters
    assert re.findall(r"(\w+):", schema) == [
        "tpep_pickup_datetime",
        "passenger_count",
        "trip_distance",
        "total_amount",
    ]


@pytest.mark.parametrize(
    "name",
    [
        "trips_with_zones",
        "clean_trips",
        "stable_train_test_split",
        "tuning_sample",
        "feature_vectors",
        "one_hot_new_trips",
        "fare_model_save_reload",
        "overcharged_trips",
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(
    spark, odd_dir, plan_of, name
):
    assert not re.search(
        r"- Exchange |Python|Arrow|Cartesian|NestedLoop",
        plan_of(QUERIES[name](spark, odd_dir)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "weekday_median_trips",
        "daily_trips_trend",
        "sql_weekday_payment_report",
        "zone_traffic_balance",
        "top_routes_by_borough",
        "weekday_hour_demand",
        "approx_route_medians",
        "approx_routes_served",
        "approx_outlier_quantiles",
        "category_index",
        "per_zone_fare_lines",
        "repeated_trip_records",
        "reversed_charges",
        "feed_file_reconciliation",
    ],
)
def test_trips_are_partially_aggregated_before_first_shuffle(
    spark, odd_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, odd_dir))
    assert not re.search("Python|Cartesian|NestedLoop", plan)
    plan_above_scan = plan[: plan.index("trips.parquet")]
    assert "partial_" in plan_above_scan[plan_above_scan.rindex("- Exchange ") :]


@pytest.mark.parametrize(
    "name",
    [
        "repeated_trip_records",
        "reversed_charges",
        "net_daily_revenue",
        "feed_file_reconciliation",
    ],
)
def test_shuffle_partition_count_scales_with_input_size(
    spark, data_dir, plan_of, monkeypatch, name
):
    baseline_df = QUERIES[name](spark, data_dir)
    monkeypatch.setattr(
        sizing, "TASK_BYTES", Path(data_dir, "trips.parquet").stat().st_size // 10
    )
    small_partitions_df = QUERIES[name](spark, data_dir)
    assert (
        min(
            map(
                int,
                re.findall(
                    r"(\d+)\), ENSURE_REQUIREMENTS", plan_of(small_partitions_df)
                ),
            )
        )
        > 10
    )
    assert_same_rows(small_partitions_df, baseline_df)


def test_small_partition_session_splits_scan_without_affecting_original_session(
    spark, data_dir, monkeypatch
):
    path = Path(data_dir, "trips.parquet")
    monkeypatch.setattr(sizing, "TASK_BYTES", path.stat().st_size // 10)
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        assert (
            load_trips(
                sizing.create_small_partition_session(spark, str(path)), data_dir
            ).rdd.getNumPartitions()
            > 10
        )
        assert load_trips(spark, data_dir).rdd.getNumPartitions() < 10


def test_route_medians_use_one_scan_and_only_hash_aggregates(spark, data_dir, plan_of):
    medians_df = QUERIES["approx_route_medians"](spark, data_dir)
    medians_df.collect()
    plan = plan_of(medians_df).partition("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1
    assert not re.search("ObjectHashAggregate|SortAggregate", plan)


def test_category_index_scans_trips_once(spark, data_dir, plan_of):
    index_df = QUERIES["category_index"](spark, data_dir)
    index_df.collect()
    assert plan_of(index_df).partition("== Initial Plan ==")[0].count("FileScan") == 1


def test_clean_table_summary_scans_trips_once(spark, odd_dir, plan_of):
    assert (
        plan_of(QUERIES["clean_table_summary"](spark, odd_dir)).count("trips.parquet")
        == 1
    )


def test_line_is_validated_once_when_filtering_multiple_fields(spark, odd_dir, plan_of):
    assert (
        plan_of(QUERIES["training_serving_drift"](spark, odd_dir)).count("field_count")
        == 1
    )


def test_oversized_lookup_falls_back_to_shuffle_join_with_same_result(
    spark, odd_dir, plan_of, monkeypatch
):
    trips_df = load_trips(spark, odd_dir)
    zones_df = load_zones(spark, odd_dir)
    broadcast_join_df = with_zones(trips_df, zones_df)
    monkeypatch.setattr(joins, "PLAINLY_SMALL_BYTES", 0)
    assert plan_of(with_zones(trips_df, zones_df)).count("BroadcastHashJoin") == 2
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 50)
    shuffle_join_df = with_zones(trips_df, zones_df)
    assert "Broadcast" not in plan_of(shuffle_join_df)
    assert_same_rows(shuffle_join_df, broadcast_join_df)


def test_lookup_over_row_limit_is_not_broadcast(spark, plan_of):
    lookup_df = joins.broadcast_if_small(spark.range(joins.MAX_BROADCAST_ROWS + 1))
    assert "Broadcast" not in plan_of(spark.range(10**9).join(lookup_df, "id"))


def test_upsert_matches_null_keys(spark):
    def make_df(values):
        return make_dataframe(
            spark,
            ({"key": key, "value": values[key]} for key in values),
            {"key": "int", "value": "int"},
        )

    merged_df = joins.upsert(
        make_df({1: 1, 2: 2, None: 3}), make_df({2: None, None: 30, 4: 40}), ["key"]
    )
    assert dict(merged_df.collect()) == {1: 1, 2: None, None: 30, 4: 40}
