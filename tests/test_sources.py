"""Tests for readers, writers, control files and scratch storage."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col, expr, raise_error

from cabmeter.queries.by_name import QUERIES
from cabmeter.schemas import PICKUP, TRIP_FIELDS, TRIPS_SCHEMA
from cabmeter.session import create_isolated_session
from cabmeter.sources import files, scratch, snapshots
from cabmeter.sources.csv_files import (
    read_numbered_lines,
    read_monthly_csv,
    write_monthly_csv,
)
from cabmeter.sources.snapshots import (
    read_snapshot,
    overwrite_partitions,
    write_snapshot,
)
from cabmeter.sources.tables import MissingColumnsError, replace_partitions, write_table
from cabmeter.sources.trips import read_trips, read_zones
from tests.builders import HEADER, column, make_dataframe, trip, write_rows
from tests.comparison import assert_same_rows
from tests.settings import session_settings

SCHEMA_WITHOUT_TOTAL = {
    name: dtype for name, dtype in TRIPS_SCHEMA.items() if name != "total_amount"
}


def test_read_trips_ignores_column_case_and_casts_to_schema(spark, tmp_path):
    file_schema = {
        name.upper(): dtype
        for name, dtype in (
            TRIPS_SCHEMA | {"vendorid": "int", "ratecodeid": "double"}
        ).items()
    }
    path = write_rows(
        tmp_path / "trips.parquet",
        [{name.upper(): value for name, value in trip().items()}],
        file_schema,
    )
    assert_same_rows(read_trips(spark, path), make_dataframe(spark, [trip()]))


def test_missing_file_month_is_derived_from_file_name(spark, tmp_path):
    for month in ("2021-01", "2021-12"):
        write_rows(
            tmp_path / "2020-06" / f"trips_{month}.parquet", [trip()], TRIP_FIELDS
        )
    trips = read_trips(spark, f"{tmp_path}/*/trips_*.parquet")
    assert sorted(column(trips, "file_month")) == [date(2021, 1, 1), date(2021, 12, 1)]


def test_missing_column_error_includes_column_name(spark, tmp_path):
    path = write_rows(tmp_path / "trips.parquet", [trip()], SCHEMA_WITHOUT_TOTAL)
    with pytest.raises(MissingColumnsError, match="total_amount"):
        read_trips(spark, path)
    assert read_trips(spark, path, needed=[PICKUP]).count() == 1


def test_scan_fails_when_later_file_is_missing_required_column(spark, tmp_path):
    write_rows(tmp_path / "a.parquet", [trip(total_amount=None)])
    assert column(
        read_trips(spark, str(tmp_path), ["total_amount"]), "total_amount"
    ) == [None]
    write_rows(tmp_path / "b.parquet", [trip()], SCHEMA_WITHOUT_TOTAL)
    with pytest.raises(
        MissingColumnsError, match="b.parquet lacks the needed columns: total_amount"
    ):
        read_trips(spark, str(tmp_path), ["total_amount"])
    with pytest.raises(
        PySparkException, match="b.parquet lacks the needed columns: total_amount"
    ):
        read_trips(spark, str(tmp_path)).filter("total_amount > 0").select(
            PICKUP
        ).collect()
    assert column(read_trips(spark, str(tmp_path)), "trip_distance") == [2.0, 2.0]


@pytest.mark.parametrize(
    "name", ["load_monthly_trip_files", "export_monthly_csv", "trips_by_day"]
)
def test_query_fails_when_monthly_file_is_missing_pickup_column(spark, tmp_path, name):
    write_rows(tmp_path / "trips.parquet" / "2021-01.parquet", [trip()])
    schema_without_pickup = {
        field: dtype for field, dtype in TRIPS_SCHEMA.items() if field != PICKUP
    }
    write_rows(
        tmp_path / "trips.parquet" / "2021-02.parquet", [trip()], schema_without_pickup
    )
    with pytest.raises(
        (MissingColumnsError, PySparkException),
        match=f"2021-02.parquet lacks .*{PICKUP}",
    ):
        QUERIES[name](spark, str(tmp_path)).collect()


def test_read_trips_normalizes_schema_drift_across_files(spark, tmp_path):
    type_overrides = [
        {},
        {"payment_type": "bigint", "vendorid": "int"},
        {"ratecodeid": "double", "passenger_count": "bigint"},
    ]
    for i, (overrides, convert_case) in enumerate(
        zip(type_overrides, (str.lower, str.upper, str.title))
    ):
        file_schema = {
            convert_case(name): dtype
            for name, dtype in (TRIPS_SCHEMA | overrides).items()
        }
        row = {
            convert_case(name): value for name, value in trip(payment_type=i).items()
        }
        write_rows(tmp_path / f"month [{i}] 100%.parquet", [row], file_schema)
    trips = read_trips(spark, str(tmp_path), keyed=True)
    assert_same_rows(
        trips.drop("record_key"),
        make_dataframe(spark, [trip(payment_type=i) for i in range(3)]),
    )
    assert len(set(column(trips, "record_key"))) == 3


def test_read_zones_supports_csv(spark, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_text(
        '"LocationID","Borough","Zone","service_zone"\n1,"NA","Quay, ""East""","N/A"\n'
    )
    assert tuple(read_zones(spark, str(path)).first()) == (
        1,
        "NA",
        'Quay, "East"',
        "N/A",
    )


def test_line_numbers_follow_file_order_across_partitions(spark, tmp_path):
    lines_by_file = {
        "a.csv": [f"line {i}" if i % 7 else "" for i in range(1, 2001)],
        "b.csv": ["only"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        rows = read_numbered_lines(spark, f"{tmp_path}/*.csv").collect()
    expected = [
        (name, *numbered_line)
        for name, lines in lines_by_file.items()
        for numbered_line in enumerate(lines, 1)
    ]
    assert (
        sorted((Path(row.file_name).name, row.line_no, row.line_text) for row in rows)
        == expected
    )


def test_csv_export_writes_header_without_index_and_overwrites_previous_export(
    spark, tmp_path
):
    write_monthly_csv(
        make_dataframe(spark, [trip(file_month=date(2020, 1, 1))]), str(tmp_path)
    )
    write_monthly_csv(
        make_dataframe(spark, [trip("2021-03-03 10:00:00.9", extra=None)]),
        str(tmp_path),
    )
    (output_file,) = tmp_path.glob("*/*.csv")
    assert output_file.parent.name == "file_month=2021-03-01"
    assert output_file.read_text().splitlines() == [
        HEADER,
        "1,2021-03-03 10:00:00,2021-03-03 10:10:00,1,2.0,1,N,1,2,1,8.0,,0.5,1.0,0.0,0.0,10.0,0.0",
    ]


def test_csv_round_trip_preserves_strings_and_numbers(spark, tmp_path):
    # Synthetic flag values that cover CSV edge cases.
    flags = [
        " ",
        "\t",
        '"',
        '""',
        "'",
        "\\",
        '\\"',
        ",",
        "#",
        "a\nb",
        "a\rb",
        "a\r\nb",
        "\n",
        "NULL",
        "금 é",
        None,
    ]
    numbers = [0.1 + 0.2, 1e-320, 1.7976931348623157e308, -123456789.12345679]
    rows = [
        *(trip(store_and_fwd_flag=flag) for flag in flags),
        *(trip(extra=number) for number in numbers),
    ]
    trips = make_dataframe(spark, rows)
    write_monthly_csv(trips, str(tmp_path))
    reloaded_df = read_monthly_csv(spark, str(tmp_path))
    assert (reloaded_df.count(), trips.exceptAll(reloaded_df).collect()) == (
        len(rows),
        [],
    )


def test_write_table_overwrites_only_tables(spark, tmp_path):
    df = spark.range(3)
    table_path = str(tmp_path / "table")
    write_table(df, table_path)
    assert write_table(spark.range(2), table_path).count() == 2
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_table(df, table_path, overwrite=False)
    notes_file = tmp_path / "notes.txt"
    notes_file.write_text("keep me")
    for non_table_path in (tmp_path, notes_file):
        with pytest.raises(FileExistsError):
            write_table(df, str(non_table_path))
    assert notes_file.read_text() == "keep me"


WRITERS = [
    write_table,
    write_monthly_csv,
    partial(replace_partitions, partition_by=["file_month"]),
]


@pytest.mark.parametrize("write", WRITERS)
def test_writer_does_not_overwrite_model_directory(spark, tmp_path, write):
    model_path = tmp_path / "valid_from=2021-03-01" / "model.json"
    files.write_json(spark, str(model_path), {})
    with pytest.raises(FileExistsError, match="other than a table"):
        write(make_dataframe(spark, [trip()]), str(tmp_path))
    assert model_path.exists()


@pytest.mark.parametrize("write", WRITERS)
def test_writer_does_not_overwrite_its_input_table(spark, tmp_path, write):
    table_path = str(tmp_path / "my trips")
    trips = write_table(make_dataframe(spark, [trip()]), table_path, ["file_month"])
    with pytest.raises(FileExistsError, match="input"):
        write(trips, f"{table_path}/")
    assert trips.count() == 1
    for _ in range(2):
        write(trips, table_path.removesuffix("s"))


def test_write_json_fully_overwrites_control_file(spark, tmp_path):
    path = str(tmp_path / "folder" / "state.json")
    assert files.read_json(spark, path) is None
    for content in ({"text": "a long first version, é"}, {"text": "short"}):
        files.write_json(spark, path, content)
        assert files.read_json(spark, path) == content
    assert [entry.name for entry in (tmp_path / "folder").glob("[!.]*")] == [
        "state.json"
    ]


def test_previous_snapshot_remains_readable_after_failed_write(spark, tmp_path):
    path, current = str(tmp_path), None
    for step in range(5):
        df = (
            current.rows.union(spark.range(step, step + 1))
            if current
            else spark.range(1)
        )
        current = write_snapshot(df, path, current, step=step)
    with pytest.raises(Exception, match="made-up failure"):
        write_snapshot(
            current.rows.filter(raise_error("made-up failure").isNull()),
            path,
            current,
            step=5,
        )
    last_committed = read_snapshot(spark, path)
    assert (sorted(column(last_committed.rows, "id")), last_committed.notes) == (
        [0, 1, 2, 3, 4],
        {"step": 4},
    )


def test_snapshots_isolate_readers_and_reject_stale_writers(spark, tmp_path):
    first = current = write_snapshot(spark.range(1), str(tmp_path), None)
    first_df = first.rows
    for size in range(2, 8):
        current = write_snapshot(spark.range(size), str(tmp_path), current)
    assert (first_df.count(), current.rows.count()) == (1, 7)
    with pytest.raises(RuntimeError, match="one writer"):
        write_snapshot(spark.range(9), str(tmp_path), first)


def test_retention_deletes_only_superseded_partitions_from_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshots, "RETENTION_SECONDS", 0)
    previous_run_dir = tmp_path / "version-0000000000-earlier"
    previous_run_dir.mkdir()
    current = None
    for ids, dropped_partitions in (([1, 11, 21], []), ([12], []), ([13], ["2"])):
        df = spark.range(30).filter(col("id").isin(ids))
        current = overwrite_partitions(
            df, expr("id DIV 10"), str(tmp_path), current, dropped_partitions
        )
    assert sorted(column(read_snapshot(spark, str(tmp_path)).rows, "id")) == [1, 13]
    assert sorted(partition.name for partition in tmp_path.glob("*/part=*")) == [
        "part=0",
        "part=1",
    ]
    assert len(list(tmp_path.iterdir())) == 3
    assert previous_run_dir.exists()


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    shared_dir = (
        spark.conf.get(scratch.SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    first, second = (scratch.create_scratch_folder(spark, "test") for _ in range(2))
    assert first != second
    assert first.startswith(shared_dir.rstrip("/"))


def test_scratch_folder_requires_shared_storage_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "a.setting.that.is.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor can reach"):
        scratch.create_scratch_folder(spark, "test")


def test_temp_folder_is_deleted_on_context_exit(spark):
    with scratch.create_temp_folder(spark, "test") as folder:
        write_table(spark.range(1), f"{folder}/rows")
    assert not files.exists(spark, folder)


def test_isolated_session_inherits_config_without_modifying_parent(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "77"}):
        original_conf = spark.conf.getAll
        isolated_session = create_isolated_session(
            spark, {"spark.sql.ansi.enabled": "false"}
        )
        assert isolated_session.conf.getAll == original_conf | {
            "spark.sql.ansi.enabled": "false"
        }
        assert spark.conf.getAll == original_conf


def test_jobs_run_concurrently_without_modifying_session_config(
    spark, odd_dir, monkeypatch
):
    names = [
        "read_trip_csv_files",
        "reload_delivered_months",
        "export_monthly_csv",
        "stream_daily_trips",
    ]
    sequential_counts = [QUERIES[name](spark, odd_dir).count() for name in names]
    for method_name in ("set", "unset"):
        monkeypatch.setattr(
            spark.conf,
            method_name,
            lambda key, *_value: pytest.fail(f"{key} was changed"),
        )
    with ThreadPoolExecutor(len(names)) as pool:
        assert (
            list(
                pool.map(lambda name: QUERIES[name](spark, odd_dir).count(), names * 2)
            )
            == sequential_counts * 2
        )
