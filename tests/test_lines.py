"""Tests for parsing trip and zone CSV lines. All lines are synthetic, and many are intentionally malformed."""

import math
import random
import re
from datetime import datetime

import pytest

from cabmeter.operators.parsing import (
    flag_duplicate_ids,
    parse_lines,
    route_trip_csv,
    route_zone_csv,
)
from cabmeter.schemas import (
    DROPOFF,
    FILE_LINES_SCHEMA,
    LINE_FIELDS,
    MESSAGES_SCHEMA,
    NUMBERED_LINES_SCHEMA,
    PICKUP,
)
from cabmeter.sources.routed import accepted, quarantined
from tests.builders import (
    HEADER,
    column,
    make_line_rows,
    make_dataframe,
    line,
    message,
    add_row_index,
)
from tests.comparison import assert_same_rows
from tests.odd_tables import EDGE_CASE_LINES, EDGE_CASE_ZONE_LINES


def reference_parse_number(text: str, data_type: str) -> float | None:
    if not text:
        return None
    if not set(text) <= set("0123456789+-.eE"):
        raise ValueError(text)
    value = int(text) if data_type == "int" else float(text)
    if not (-(2**31) <= value < 2**31 if data_type == "int" else math.isfinite(value)):
        raise ValueError(text)
    return value


def reference_parse_timestamp(text: str) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return timestamp if len(text) == 19 and str(timestamp) == text else None


def reference_parse_payload(payload: str | None) -> dict:
    """Parse a payload in pure Python to produce the expected output of the Spark parser."""
    null_fields = dict.fromkeys(LINE_FIELDS)
    text = re.sub(r"\r?\n\Z", "", payload or "")
    if not text:
        return {**null_fields, "reason": "empty"}
    if text.count(",") != len(LINE_FIELDS) - 1:
        return {**null_fields, "reason": "field_count"}
    fields = dict(zip(LINE_FIELDS, text.split(",")))
    try:
        numbers = {
            name: reference_parse_number(fields[name], data_type)
            for name, data_type in LINE_FIELDS.items()
            if data_type != "string"
        }
    except ValueError:
        return {**null_fields, "reason": "bad_number"}
    timestamps = {
        name: reference_parse_timestamp(fields[name]) for name in (PICKUP, DROPOFF)
    }
    return {
        **numbers,
        **timestamps,
        "store_and_fwd_flag": fields["store_and_fwd_flag"] or None,
        "reason": None,
    }


def make_mutated_lines(count: int) -> list[str]:
    """Fuzz valid lines by inserting, replacing or removing up to three characters or snippets in each."""
    rng, lines = random.Random(7), []
    snippets = [
        *"0123456789+-.eE, \t\r\n:dé",
        "",
        "",
        "9" * 10,
        "9" * 320,
        "e308",
        "e-400",
    ]
    for _ in range(count):
        text = line() + rng.choice(["", "\n", "\r\n"])
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(snippets)
                + text[position + rng.randint(0, 1) :]
            )
        lines.append(text)
    return lines


@pytest.mark.parametrize(
    "names", [list(LINE_FIELDS), list(reversed(LINE_FIELDS))], ids=["split", "cut out"]
)
def test_parser_matches_python_reference(spark, names):
    payloads = [None, *EDGE_CASE_LINES, *make_mutated_lines(6000)]
    messages_df = make_dataframe(
        spark,
        (message(i, payload) for i, payload in enumerate(payloads)),
        MESSAGES_SCHEMA,
    )
    rows = parse_lines(messages_df, "payload", names).toArrow().to_pylist()
    assert len(rows) == len(payloads)
    assert {row["reason"] for row in rows} == {
        None,
        "empty",
        "field_count",
        "bad_number",
    }
    for row in rows:
        expected = reference_parse_payload(row["payload"])
        assert {name: row[name] for name in expected} == expected, repr(row["payload"])


def test_csv_yields_same_trips_with_or_without_index_column(spark):
    plain_df = route_trip_csv(
        make_dataframe(
            spark,
            make_line_rows("a.csv", [HEADER, *EDGE_CASE_LINES]),
            FILE_LINES_SCHEMA,
        )
    )
    indexed_df = route_trip_csv(
        make_dataframe(
            spark,
            make_line_rows("a.csv", add_row_index(EDGE_CASE_LINES)),
            FILE_LINES_SCHEMA,
        )
    )
    assert_same_rows(accepted(indexed_df), accepted(plain_df))
    assert accepted(plain_df).count() + quarantined(plain_df).count() == len(
        EDGE_CASE_LINES
    )


def test_malformed_lines_are_quarantined_with_source_location_and_reason(spark):
    lines = make_line_rows("a.csv", [HEADER, line(), "", HEADER, "1,2"])
    rejected_df = quarantined(
        route_trip_csv(make_dataframe(spark, lines, FILE_LINES_SCHEMA))
    ).orderBy("line_no")
    assert list(map(tuple, rejected_df.collect())) == [
        ("a.csv", 3, "", "empty"),
        ("a.csv", 4, HEADER, "bad_number"),
        ("a.csv", 5, "1,2", "field_count"),
    ]


def test_zone_parser_preserves_text_and_treats_only_empty_fields_as_null(spark):
    routed_df = route_zone_csv(
        make_dataframe(
            spark,
            make_line_rows("zones.csv", EDGE_CASE_ZONE_LINES),
            NUMBERED_LINES_SCHEMA,
        )
    )
    assert list(
        map(tuple, flag_duplicate_ids(accepted(routed_df)).orderBy("line_no").collect())
    ) == [
        (2, 1, "North", "Harbour", "Inner", False),
        (3, 2, "North", "First Name", "Inner", True),
        (4, 2, "North", 'Second, "New" Name', None, True),
        (5, 3, "north", "harbour", "N/A", False),
        (6, 4, None, 'Côte, "Old"', None, False),
        (7, 999, "NA", "NULL", " NV ", True),
        (8, 999, "NA", "NULL", " NV ", True),
    ]
    assert sorted(column(quarantined(routed_df), "line_no")) == list(
        range(9, len(EDGE_CASE_ZONE_LINES) + 1)
    )
