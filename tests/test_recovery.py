"""Test recovery of quarantined messages using synthetic, deliberately malformed payloads."""

import pytest

from cabmeter.schemas import MESSAGES_SCHEMA
from cabmeter.sources import snapshots
from cabmeter.sources.results import read_result
from cabmeter.streaming.recovery import recover_messages, sort_messages
from tests.builders import line, message, write_rows

RECOVERABLE_PAYLOADS = [
    f"17,{line()}\r\n",
    line(passenger_count="1.0"),
    f"0,{line(vendorid='1.0', payment_type='1.0')}\n",
]
UNRECOVERABLE_PAYLOADS = [
    None,
    "",
    f"x,{line()}",
    f"1,2,{line()}",
    line(passenger_count="1.00"),
    f"3,{line(trip_distance=None)}\n",
]


def test_recovery_stores_each_message_exactly_once_across_failures_and_reruns(
    spark, tmp_path, monkeypatch
):
    payloads = dict(enumerate([*RECOVERABLE_PAYLOADS, line(), *UNRECOVERABLE_PAYLOADS]))
    table_path = str(tmp_path / "table")
    feed_path = write_rows(
        tmp_path / "feed.parquet",
        map(message, payloads, payloads.values()),
        MESSAGES_SCHEMA,
    )
    sort_messages(spark, feed_path, table_path)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(snapshots, "write_json", lambda *_args: 1 / 0)
        recover_messages(spark, table_path)

    first_run, second_run = (
        dict(
            recover_messages(spark, table_path)
            .select("message_id", "trip_line")
            .collect()
        )
        for _ in range(2)
    )
    assert second_run == dict.fromkeys(range(4, 10))
    assert first_run == second_run | dict.fromkeys(range(3), line())
    accepted, quarantined = (
        read_result(spark, table_path, is_quarantined).select("message_id", "payload")
        for is_quarantined in (False, True)
    )
    assert sorted(map(tuple, accepted.collect())) == [
        (message_id, line()) for message_id in range(4)
    ]
    assert sorted(map(tuple, quarantined.collect())) == list(payloads.items())[4:]
