"""Tests for replaying CSV files as messages. All input files are synthetic."""

import gzip
import json
import time
from dataclasses import dataclass, field
from itertools import pairwise

import pytest

from cabmeter.plans.serving_models import PRICE_CONFIG
from cabmeter.queries.folder import saved_model
from cabmeter.schemas import FILE_LINES_SCHEMA
from cabmeter.streaming import feeder
from cabmeter.streaming.feeder import RateLimit, replay
from cabmeter.streaming.live_runs import watch_replay
from cabmeter.streaming.topics import FolderTopic
from tests.builders import (
    HEADER,
    column,
    make_line_rows,
    line,
    add_row_index,
    write_rows,
)


def read_payloads(spark, topic: FolderTopic) -> list[str]:
    return sorted(column(spark.read.parquet(topic.path), "payload"))


def test_restart_publishes_only_new_lines(spark, tmp_path):
    lines_dir = tmp_path / "lines"
    topic = FolderTopic(str(tmp_path / "topic"))
    header, *rows = make_line_rows("a.csv", add_row_index(["first", "second", "third"]))
    write_rows(lines_dir / "early.parquet", [header, *rows[:2]], FILE_LINES_SCHEMA)
    replay(spark, str(lines_dir), topic, str(tmp_path / "feeder"))
    assert read_payloads(spark, topic) == ["first\n", "second\n"]

    write_rows(
        lines_dir / "late.parquet",
        [*rows[2:], *make_line_rows("b.csv", [HEADER, "", "x,y"])],
        FILE_LINES_SCHEMA,
    )
    for _ in range(2):
        replay(spark, str(lines_dir), topic, str(tmp_path / "feeder"))
        assert read_payloads(spark, topic) == [
            "\n",
            "first\n",
            "second\n",
            "third\n",
            "x,y\n",
        ]


def test_publishes_new_monthly_files_incrementally(spark, tmp_path):
    pattern = f"{tmp_path}/*.csv"
    topic = FolderTopic(str(tmp_path / "topic"))
    with pytest.raises(FileNotFoundError, match="No file matches"):
        replay(spark, pattern, topic, str(tmp_path / "feeder"))
    for name, lines in (
        ("january", [HEADER, "first"]),
        ("february", add_row_index(["second"])),
    ):
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))
        replay(spark, pattern, topic, str(tmp_path / "feeder"))
    assert read_payloads(spark, topic) == ["first\n", "second\n"]


def test_rejects_second_feeder_or_changed_replay_mode(spark, odd_dir, tmp_path):
    lines_path = f"{odd_dir}/trip_csv_lines.parquet"
    topic = FolderTopic(str(tmp_path / "topic"))
    replay(spark, lines_path, topic, str(tmp_path / "first"))
    for feeder_dir, rate_limit in (("second", None), ("first", RateLimit(5))):
        with pytest.raises(ValueError, match="use a new folder"):
            replay(spark, lines_path, topic, str(tmp_path / feeder_dir), rate_limit)


@dataclass(frozen=True)
class SpyTopic(FolderTopic):
    """Topic that records each delivery's time and payloads, optionally failing just before or after the third."""

    deliveries: list = field(default_factory=list)
    fails: str = "never"

    def deliver(self, spark, outbox):
        pending_df = spark.read.schema("payload string").parquet(outbox)
        self.deliveries.append(
            (
                time.monotonic(),
                [payload.strip() for payload in column(pending_df, "payload")],
            )
        )
        should_fail = len(self.deliveries) == 3 and self.fails != "never"
        if not (should_fail and self.fails == "before"):
            super().deliver(spark, outbox)
        if should_fail:
            raise RuntimeError("made-up failure")


@pytest.mark.parametrize("fails", ["before", "after"])
def test_rate_limited_replay_delivers_in_order_exactly_once_after_crash(
    spark, tmp_path, monkeypatch, fails
):
    monkeypatch.setattr(feeder, "FIRST_PAGE_LINES", 5)
    lines = [f"line {i}" for i in range(14)]
    rows = [
        *make_line_rows("Z.csv", [HEADER, *lines[:11]]),
        *make_line_rows("a.csv", add_row_index(["skipped", *lines[11:]])),
    ]
    rows_with_gap = [row for row in reversed(rows) if "skipped" not in row["line_text"]]
    lines_path = write_rows(
        tmp_path / "lines.parquet", rows_with_gap, FILE_LINES_SCHEMA
    )
    failing_topic, resumed_topic = (
        SpyTopic(str(tmp_path / "topic"), fails=mode) for mode in (fails, "never")
    )
    with pytest.raises(RuntimeError, match="made-up failure"):
        replay(
            spark,
            lines_path,
            failing_topic,
            str(tmp_path / "feeder"),
            RateLimit(3, seconds=0),
        )
    assert [batch for _, batch in failing_topic.deliveries] == [
        lines[:3],
        lines[3:5],
        lines[5:8],
    ]
    for _ in range(2):
        replay(
            spark,
            lines_path,
            resumed_topic,
            str(tmp_path / "feeder"),
            RateLimit(3, seconds=0),
        )
    assert max(len(batch) for _, batch in resumed_topic.deliveries) <= 3
    messages = (
        spark.read.parquet(resumed_topic.path).select("message_id", "payload").collect()
    )
    assert sorted(map(tuple, messages)) == [
        (message_id, f"{text}\n") for message_id, text in enumerate(lines, 1)
    ]


def test_replay_respects_rate_limit_and_reads_files_lazily(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress("\n".join([HEADER, "first", "second", "third"]).encode())
    )
    (tmp_path / "b.csv.gz").write_text("made unreadable for this test")
    topic = SpyTopic(str(tmp_path / "topic"), fails="after")
    with pytest.raises(RuntimeError, match="made-up failure"):
        replay(
            spark, f"{tmp_path}/*.csv.gz", topic, str(tmp_path / "feeder"), RateLimit()
        )
    delivery_times, batches = zip(*topic.deliveries)
    assert batches == (["first"], ["second"], ["third"])
    assert all(later - earlier >= 1 for earlier, later in pairwise(delivery_times))


def test_watch_replay_prints_each_price_with_its_line_number(
    spark, odd_dir, tmp_path, capsys
):
    (tmp_path / "trips.csv").write_text(
        "\n".join([HEADER, line(), "not a trip", line(trip_distance=3)])
    )
    for _ in range(2):
        model = saved_model(spark, odd_dir, PRICE_CONFIG)
        watch_replay(
            spark,
            f"{tmp_path}/trips.csv",
            model,
            f"{tmp_path}/run",
            RateLimit(2, seconds=0.1),
        )
    output_rows = map(json.loads, capsys.readouterr().out.splitlines())
    assert [
        (row["message_id"], row["line_no"], row["trip_distance"]) for row in output_rows
    ] == [(1, 2, 2), (3, 4, 3)]
