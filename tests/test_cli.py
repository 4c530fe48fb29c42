"""Tests for the command-line interface."""

import shlex
from pathlib import Path

import pytest

from cabmeter.cli import main
from cabmeter.cli.commands import BATCH_JOBS, STREAM_JOBS, build_parser
from cabmeter.models.linear import Penalty
from cabmeter.models.store import load_model
from cabmeter.queries.by_name import QUERIES
from cabmeter.sources.routed import accepted
from cabmeter.sources.trips import read_trips
from tests.builders import column, make_random_trips, trip, write_rows
from tests.comparison import assert_same_rows

README = (Path(__file__).parent.parent / "README.md").read_text()

pytestmark = pytest.mark.usefixtures("spark")


def run(command: str) -> None:
    main(shlex.split(command))


@pytest.mark.parametrize(
    "job", [*BATCH_JOBS, *(f"stream {name}" for name in STREAM_JOBS)]
)
def test_every_job_has_help_and_is_listed_in_readme(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        run(f"{job} --help")
    assert f"usage: cabmeter {job}" in capsys.readouterr().out
    assert f"`{job}`" in README


def test_readme_lists_every_query_and_example_commands_parse():
    assert [name for name in QUERIES if f"`{name}`" not in README] == []
    commands = [
        line
        for line in README.replace("\\\n", "").splitlines()
        if line.startswith("cabmeter ")
    ]
    assert commands
    for command in commands:
        build_parser().parse_args(shlex.split(command, comments=True)[1:])


def test_prepare_tune_and_train_share_results_through_files(spark, odd_dir, tmp_path):
    run(f"prepare {odd_dir}/trips.parquet {tmp_path}/sets")
    run(
        f"tune {tmp_path}/sets {tmp_path}/record.csv --grid '0.2,0.7' --folds 3 --sample-share 0.5"
    )
    run(f"train {tmp_path}/sets {tmp_path}/model --record-path {tmp_path}/record.csv")
    assert load_model(spark, f"{tmp_path}/model").penalty == Penalty(0.2, 0.7)


def test_exported_csv_supports_training_replay_and_pricing(spark, tmp_path):
    trips = make_random_trips(80, days=59)
    run(f"export-csv {write_rows(tmp_path / 'trips.parquet', trips)} {tmp_path}/csv")
    run(f"train-price-model '{tmp_path}/csv/*/*.csv' {tmp_path}/model")
    run(f"replay '{tmp_path}/csv/*/*.csv' {tmp_path}/topic {tmp_path}/feeder")
    run(f"stream price {tmp_path}/topic {tmp_path}/prices {tmp_path}/model")
    prices_df = accepted(spark.read.parquet(f"{tmp_path}/prices/table"))
    assert sorted(column(prices_df, "trip_distance")) == sorted(
        row["trip_distance"] for row in trips
    )


def test_archived_feed_supports_compaction_and_training(spark, odd_dir, tmp_path):
    run(f"stream archive {odd_dir}/trip_messages.parquet {tmp_path}/archive")
    run(f"store-by-month {tmp_path}/archive/table {tmp_path}/compact")
    assert_same_rows(
        read_trips(spark, f"{tmp_path}/compact"),
        read_trips(spark, f"{tmp_path}/archive/table"),
    )
    run(f"refresh {tmp_path}/archive/table {tmp_path}/daily monday")
    assert load_model(spark, f"{tmp_path}/daily/model").fit.train_rows > 100


def test_cleaning_options_override_profile(tmp_path, odd_dir, capsys):
    trips = [
        trip(),
        trip("2024-05-01 08:00", total_amount=7),
        trip("2024-05-02 08:00", total_amount=9),
    ]
    sql = "SELECT get_weekday(pickup_date), parse_payment_type(payment_type), total_amount FROM cleaned"
    paths = f"{write_rows(tmp_path / 'trips.parquet', trips)} {odd_dir}/zones.parquet"
    run(f"sql {paths} '{sql}' --year 2024 --amount-below 8")
    (output_line,) = (
        line for line in capsys.readouterr().out.splitlines() if "Credit Card" in line
    )
    assert output_line.replace(" ", "") == "|Wednesday|CreditCard|7.0|"


def test_named_query_writes_result_to_output_path(spark, odd_dir, tmp_path):
    run(f"query weekday_median_trips {odd_dir} --output {tmp_path}/weekdays")
    assert spark.read.parquet(f"{tmp_path}/weekdays").count() == 7


def test_show_prints_saved_reports_and_quarantined_rows(odd_dir, tmp_path, capsys):
    run(f"stream payment-stats {odd_dir}/trip_messages.parquet {tmp_path}/payments")
    run(f"import-zone-csv {odd_dir}/zone_csv_lines.parquet {tmp_path}/zones --show 0")
    assert capsys.readouterr().out == ""
    run(f"show {tmp_path}/payments/table")
    assert "Credit Card" in capsys.readouterr().out
    run(f"show {tmp_path}/zones --quarantine")
    assert "12,too,few" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("query no_such_name {folder}", "There is no query no_such_name"),
        ("stream price {folder} {folder}/sink {folder}/model", "holds no saved model"),
        ("prepare {folder}/missing.parquet {folder}/sets", "missing.parquet"),
    ],
)
def test_invalid_input_exits_with_error_message(tmp_path, command, message):
    with pytest.raises(SystemExit, match=message):
        run(command.format(folder=tmp_path))


@pytest.mark.parametrize(
    "command",
    [
        "replay lines topic feeder --pace 0",
        "fit-on-all trips model fare --penalty 2,0.1",
        "fit-on-all trips model weather",
        "stream price-by-demand topic sink model history --policy 0.5,0",
    ],
)
def test_parser_rejects_invalid_options(command):
    with pytest.raises(SystemExit, match="2"):
        build_parser().parse_args(command.split())
