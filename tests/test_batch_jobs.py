"""Tests for batch job outputs, idempotent reruns and crash recovery."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from cabmeter.models.linear import Penalty
from cabmeter.models.store import load_model, read_penalty, write_penalty
from cabmeter.operators.cleaning import MODEL_PROFILE
from cabmeter.plans import (
    conversion,
    daily_counts,
    fare_model,
    file_schemas,
    monthly_table,
)
from cabmeter.plans.analysis import analyze_usage
from cabmeter.plans.distance_model import train_distance_model
from cabmeter.plans.price_model import publish_monthly_versions, train_from_csv
from cabmeter.plans.refresh import RefreshPaths, refresh
from cabmeter.plans.scoring import score_deliveries
from cabmeter.plans.serving_models import FARE_CONFIG
from cabmeter.plans.zone_lookup import revise_zones
from cabmeter.queries import profiling, quality, usage
from cabmeter.queries.folder import saved_model
from cabmeter.schemas import DELIVERIES_SCHEMA, PICKUP, TRIP_FIELDS, ZONES_SCHEMA
from cabmeter.sources.routed import quarantined
from cabmeter.sources.trips import read_trips, read_zones
from tests.builders import (
    HEADER,
    ZONE_ROWS,
    column,
    line,
    line_of,
    make_random_trips,
    trip,
    write_rows,
)
from tests.comparison import assert_same_rows, run_sql
from tests.odd_tables import EDGE_CASE_TRIPS
from tests.settings import session_settings

JANUARY, FEBRUARY, MARCH = (date(2021, month, 1) for month in (1, 2, 3))


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_arguments, **_options):
    raise SimulatedCrash


def list_data_files(directory: Path | str) -> set[Path]:
    return set(Path(directory).rglob("part-*"))


def read_report(directory: Path | str) -> dict:
    return json.loads(Path(directory, "report.json").read_text())


@pytest.fixture
def trips_path(odd_dir) -> str:
    return f"{odd_dir}/trips.parquet"


def test_analyze_usage_writes_all_reports(spark, each_dir, tmp_path):
    analyze_usage(
        spark, f"{each_dir}/trips.parquet", f"{each_dir}/zones.parquet", str(tmp_path)
    )
    sql_by_report = {
        "usage": usage.TRIP_USAGE_ANALYSIS_SQL,
        "early_pickups": quality.EARLY_PICKUPS_SQL,
        "raw_summary": profiling.RAW_COLUMN_SUMMARY_SQL,
        "clean_summary": profiling.CLEAN_TABLE_SUMMARY_SQL,
    }
    for name, sql in sql_by_report.items():
        assert_same_rows(
            spark.read.parquet(str(tmp_path / name)), run_sql(each_dir, sql)
        )
    assert_same_rows(spark.table("comb"), run_sql(each_dir, usage.TRIPS_WITH_ZONES_SQL))


def test_every_trip_is_either_clean_or_rejected_after_rerun(
    spark, trips_path, tmp_path
):
    for _ in range(2):
        routed_df = conversion.separate_rejects(spark, trips_path, str(tmp_path))
    assert_same_rows(
        routed_df.drop("reasons", "outcome"), read_trips(spark, trips_path)
    )
    assert (
        read_trips(spark, str(tmp_path)).count()
        == routed_df.filter("reasons IS NULL").count()
        < len(EDGE_CASE_TRIPS)
    )


def test_distance_model_reports_split_metrics_column_stats_and_quotes(spark, tmp_path):
    trips = [
        trip(trip_distance=miles, total_amount=3 + 2 * miles) for miles in range(1, 61)
    ]
    train_distance_model(
        spark, write_rows(tmp_path / "trips.parquet", trips), str(tmp_path / "model")
    )
    report = read_report(tmp_path / "model")
    assert report["train"]["rows"] + report["test"]["rows"] == 60
    assert (report["train"]["r2"], report["test"]["r2"]) == pytest.approx((1, 1))
    assert report["quotes"] == pytest.approx(
        {"1.1": 5.2, "5.5": 14, "10.5": 24, "30.0": 63}
    )
    assert [
        (stats["column_name"], stats["max_value"]) for stats in report["columns"]
    ] == [
        ("trip_distance", 60),
        ("total_amount", 123),
    ]


def test_prepare_rerun_is_idempotent_and_requires_overwrite(
    spark, trips_path, tmp_path
):
    splits_path = str(tmp_path / "sets")
    first_result = fare_model.prepare(
        spark, trips_path, splits_path, overwrite=False
    ).toArrow()
    assert_same_rows(fare_model.prepare(spark, trips_path, splits_path), first_result)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        fare_model.prepare(spark, trips_path, splits_path, overwrite=False)


def test_tuning_does_not_read_test_split(spark, trips_path, tmp_path):
    paths = RefreshPaths(str(tmp_path))
    fare_model.prepare(spark, trips_path, paths.sets)
    for test_file in list_data_files(f"{paths.sets}/split=test"):
        test_file.write_text("made unreadable for this test")
    assert fare_model.tune(spark, paths.sets, paths.record).best == read_penalty(
        spark, paths.record
    )


def test_tuning_is_independent_of_input_partition_count(spark, tmp_path):
    for month in range(6):
        write_rows(
            tmp_path / "trips" / f"{month}.parquet", make_random_trips(300, seed=month)
        )
    results = []
    for num_partitions in ("1", "6"):
        paths = RefreshPaths(str(tmp_path / num_partitions))
        with session_settings(
            spark,
            {
                f"spark.sql.files.{bound}PartitionNum": num_partitions
                for bound in ("min", "max")
            },
        ):
            fare_model.prepare(spark, str(tmp_path / "trips"), paths.sets)
        assert (len(list_data_files(paths.sets)) == 2) == (num_partitions == "1")
        results.append(fare_model.tune(spark, paths.sets, paths.record))
    assert results[0].rows == results[1].rows
    assert results[0].rmse == pytest.approx(results[1].rmse)


def test_schema_report_detects_schema_drift(spark, tmp_path, capsys):
    write_rows(
        tmp_path / "trips_2021-01.parquet", [trip(), trip(extra=None)], TRIP_FIELDS
    )
    drifted_schema = {"VendorID": "int", "fee": "double"} | {
        name: TRIP_FIELDS[name] for name in list(TRIP_FIELDS)[1:-1]
    }
    write_rows(tmp_path / "trips_2021-02.parquet", [trip(VendorID=1)], drifted_schema)
    report_df = file_schemas.describe_trip_files(spark, f"{tmp_path}/*.parquet")
    assert sorted(
        map(
            tuple,
            report_df.filter("status != 'ok' OR value_count < row_count").collect(),
        )
    ) == [
        (JANUARY, "extra", "extra", 12, "double", "double", "ok", 2, 1),
        (FEBRUARY, "congestion_surcharge", None, None, None, "double", "missing", 1, 0),
        (FEBRUARY, "fee", "fee", 2, "double", None, "surplus", 1, 0),
        (FEBRUARY, "vendorid", "VendorID", 1, "int", "bigint", "retyped", 1, 1),
    ]
    assert report_df.count() == 2 * len(TRIP_FIELDS) + 1
    file_schemas.print_schemas(spark, str(tmp_path))
    assert {"  vendorid: bigint", "  VendorID: int"} < set(
        capsys.readouterr().out.splitlines()
    )


def test_training_uses_saved_hyperparameters_and_overwrites_model(
    spark, trips_path, tmp_path
):
    paths = RefreshPaths(str(tmp_path))
    fare_model.prepare(spark, trips_path, paths.sets)
    for penalty in (Penalty(0.1, 0.02), Penalty(0.5, 0.04)):
        write_penalty(spark, penalty, paths.record)
        fare_model.train(spark, paths.sets, paths.model, paths.record)
        assert load_model(spark, paths.model).penalty == penalty
    predictions_df = spark.read.parquet(f"{paths.model}/test_predictions")
    assert predictions_df.columns == [
        "trip_distance",
        "day_of_week",
        "total_amount",
        "prediction",
    ]
    assert predictions_df.count() == read_report(paths.model)["test"]["rows"] > 0


def test_refresh_resumes_at_failed_stage_and_new_run_starts_over(
    spark, trips_path, tmp_path, monkeypatch
):
    paths = RefreshPaths(str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(fare_model, "tune", stop)
        refresh(spark, trips_path, paths.root, "monday")
    prepared_files = list_data_files(paths.sets)
    assert prepared_files
    assert not Path(paths.model).exists()

    resumed = refresh(spark, trips_path, paths.root, "monday").first()
    assert list_data_files(paths.sets) == prepared_files
    assert Penalty(resumed.alpha, resumed.reg_param) == read_penalty(
        spark, paths.record
    )
    assert (
        resumed.model_rows
        == resumed.train_rows + resumed.test_rows
        == spark.read.parquet(paths.sets).count()
    )

    assert tuple(
        refresh(spark, trips_path, paths.root, "tuesday").first()
    ) == pytest.approx(tuple(resumed))
    assert not list_data_files(paths.sets) & prepared_files


def test_train_from_csv_quarantines_bad_lines_and_fails_on_bad_timestamp_if_strict(
    spark, tmp_path
):
    # The last two lines are intentionally malformed.
    lines = [
        HEADER,
        *map(line_of, make_random_trips(50)),
        line(**{PICKUP: "yesterday"}),
        "1,2,3",
    ]
    csv_path = tmp_path / "trips.csv"
    model_path = tmp_path / "model"
    csv_path.write_text("\n".join(lines))
    with pytest.raises(
        ValueError, match="Unreadable pickup time in .*trips.csv, line 52"
    ):
        train_from_csv(spark, str(csv_path), str(model_path), strict=True)
    train_from_csv(spark, str(csv_path), str(model_path))
    assert column(
        quarantined(spark.read.parquet(str(model_path / "parsed_lines"))), "line_no"
    ) == [53]
    assert 0 < read_report(model_path)["test"]["mse"] < 5


def test_scoring_does_not_overwrite_its_input(spark, odd_dir, tmp_path):
    input_path = str(tmp_path / "deliveries")
    spark.read.parquet(f"{odd_dir}/trip_deliveries.parquet").write.partitionBy(
        "file_month"
    ).parquet(input_path)
    files_before = list_data_files(input_path)
    with pytest.raises(FileExistsError, match="input"):
        score_deliveries(
            spark, input_path, saved_model(spark, odd_dir, FARE_CONFIG), input_path
        )
    assert list_data_files(input_path) == files_before


def test_publishes_model_versions_only_for_new_months(spark, tmp_path):
    trips_dir = tmp_path / "trips"
    versions_dir = str(tmp_path / "versions")
    write_rows(trips_dir / "january.parquet", make_random_trips(30, days=31))
    assert publish_monthly_versions(spark, str(trips_dir), versions_dir) == [FEBRUARY]
    write_rows(
        trips_dir / "february.parquet",
        make_random_trips(30, first_day="2021-02-01", days=28),
    )
    assert publish_monthly_versions(spark, str(trips_dir), versions_dir) == [MARCH]


class TestMonthlyTable:
    @pytest.fixture
    def table(self, spark, tmp_path) -> str:
        input_path = write_rows(
            tmp_path / "trips.parquet",
            [trip(file_month=JANUARY), trip(file_month=FEBRUARY)],
        )
        monthly_table.load_first_editions(spark, input_path, str(tmp_path / "table"))
        return str(tmp_path / "table")

    @pytest.fixture
    def deliver(self, spark, tmp_path, table):
        def load_delivery(month: date, edition: int) -> list[tuple]:
            """Load a file containing `edition` rows and return the table's row counts by month and edition."""
            rows = [trip(file_month=month, edition=edition)] * edition
            path = write_rows(
                tmp_path / f"{month}-{edition}.parquet", rows, DELIVERIES_SCHEMA
            )
            table_df = monthly_table.load_deliveries(spark, path, table)
            return sorted(
                map(tuple, table_df.groupBy("file_month", "edition").count().collect())
            )

        return load_delivery

    def test_overwrites_only_partitions_with_a_higher_edition(self, table, deliver):
        january_files = list_data_files(f"{table}/file_month={JANUARY}")
        assert deliver(FEBRUARY, 3) == [(JANUARY, 1, 1), (FEBRUARY, 3, 3)]
        table_files = list_data_files(table)
        assert (
            deliver(FEBRUARY, 2)
            == deliver(FEBRUARY, 3)
            == [(JANUARY, 1, 1), (FEBRUARY, 3, 3)]
        )
        assert january_files < table_files == list_data_files(table)

    def test_rerun_repairs_partially_overwritten_partition(
        self, table, deliver, monkeypatch
    ):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(monthly_table, "write_json", stop)
            deliver(FEBRUARY, 2)
        list_data_files(f"{table}/file_month={FEBRUARY}").pop().unlink()
        assert deliver(FEBRUARY, 2) == [(JANUARY, 1, 1), (FEBRUARY, 2, 2)]


class TestDailyCounts:
    FILES = {
        FEBRUARY: [
            trip("2021-02-27 10:00"),
            trip("2021-02-27 11:00", pulocationid=None),
        ],
        MARCH: [
            trip("2021-02-27 12:00"),
            trip("2021-02-27 13:00", pulocationid=None),
            trip(),
        ],
    }
    EXPECTED = {
        (date(2021, 2, 27), 1, 2, 20.0, MARCH),
        (date(2021, 2, 27), None, 2, 20.0, MARCH),
        (date(2021, 3, 3), 1, 1, 10.0, MARCH),
    }

    @pytest.fixture
    def offer(self, spark, tmp_path):
        def load_months(*months: date) -> set[tuple]:
            for month in months:
                rows = [{**row, "file_month": month} for row in self.FILES[month]]
                write_rows(tmp_path / "trips" / f"{month}.parquet", rows)
            summary_df = daily_counts.update_daily_counts(
                spark, str(tmp_path / "trips"), str(tmp_path / "summary")
            )
            return set(map(tuple, summary_df.collect()))

        return load_months

    def test_merges_late_rows_and_out_of_order_files_without_double_counting(
        self, offer
    ):
        offer(MARCH)
        assert offer(FEBRUARY) == offer(MARCH) == self.EXPECTED

    def test_recovers_from_crash_between_files_without_loss_or_duplicates(
        self, offer, monkeypatch
    ):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(daily_counts, "_merge", stop)
            offer(FEBRUARY, MARCH)
        assert offer() == self.EXPECTED

    @pytest.mark.parametrize(
        "layout", ["file_month={}/trips.parquet", "trips_{:%Y-%m}.parquet"]
    )
    def test_does_not_reread_loaded_file(self, tmp_path, offer, layout):
        february_path, march_path = (
            tmp_path / "trips" / layout.format(month) for month in (FEBRUARY, MARCH)
        )
        write_rows(march_path, self.FILES[MARCH], TRIP_FIELDS)
        offer()
        march_path.write_text(
            "made unreadable for this test".ljust(march_path.stat().st_size)
        )
        write_rows(february_path, self.FILES[FEBRUARY], TRIP_FIELDS)
        assert offer() == self.EXPECTED

    def test_reads_only_new_file_and_rewrites_only_affected_partition(
        self, tmp_path, offer
    ):
        months = [date(2021, month, 1) for month in range(1, 13)]
        loaded_files = [tmp_path / "trips" / f"{month}.parquet" for month in months]
        for file, month in zip(loaded_files, months):
            write_rows(file, [trip(str(month), file_month=month)])
        rows_before = offer()
        files_before = list_data_files(tmp_path / "summary")
        for file in loaded_files:
            # Corrupt the file so that any attempt to reread it fails.
            file.write_bytes(bytes(file.stat().st_size))
        write_rows(
            tmp_path / "trips" / "next.parquet",
            [trip("2021-12-31 23:00", file_month=date(2022, 1, 1))],
        )
        assert offer() == rows_before | {
            (date(2021, 12, 31), 1, 1, 10.0, date(2022, 1, 1))
        }
        assert [
            file.parent.name
            for file in list_data_files(tmp_path / "summary") - files_before
        ] == ["part=2021-12"]

    def test_skips_month_redelivered_under_different_filename(
        self, tmp_path, offer, caplog
    ):
        offer(FEBRUARY, MARCH)
        write_rows(tmp_path / "trips" / "again.parquet", self.FILES[MARCH])
        assert offer() == self.EXPECTED
        assert "2021-03-01" in caplog.text

    def test_rejects_update_with_different_cleaning_profile(
        self, spark, tmp_path, offer
    ):
        offer(MARCH)
        with pytest.raises(ValueError, match="amount between 0 and 1000"):
            daily_counts.update_daily_counts(
                spark, str(tmp_path / "trips"), str(tmp_path / "summary"), MODEL_PROFILE
            )


class TestZoneRevision:
    def test_merge_is_idempotent(self, spark, odd_dir, trips_path, tmp_path):
        paths = (
            f"{odd_dir}/zones.parquet",
            f"{odd_dir}/zone_csv_lines.parquet",
            trips_path,
            str(tmp_path),
        )
        first_result = revise_zones(spark, *paths).toArrow()
        statuses = dict(
            zip(
                first_result["locationid"].to_pylist(),
                first_result["status"].to_pylist(),
            )
        )
        assert [statuses[zone_id] for zone_id in (1, 2, 3, 4, 999)] == [
            "kept",
            "changed",
            "changed",
            "kept",
            "added",
        ]
        second_result = revise_zones(spark, *paths)
        assert set(column(second_result, "status")) == {"kept"}
        assert_same_rows(
            second_result.drop("status"), first_result.drop_columns("status")
        )
        assert_same_rows(
            read_zones(spark, str(tmp_path)), second_result.select(*ZONES_SCHEMA)
        )

    def test_rejects_lookup_with_duplicate_id(
        self, spark, odd_dir, trips_path, tmp_path
    ):
        zones_path = write_rows(
            tmp_path / "zones.parquet", [*ZONE_ROWS, ZONE_ROWS[4]], ZONES_SCHEMA
        )
        with pytest.raises(ValueError, match="Location id 5 occurs more than once"):
            revise_zones(
                spark,
                zones_path,
                f"{odd_dir}/zone_csv_lines.parquet",
                trips_path,
                str(tmp_path / "lookup"),
            )
