"""Parse and validate trip lines: comma-separated trip fields with no quoting or trimming.

Spark's CSV parser is too permissive for this. It trims whitespace, accepts ``NaN`` and ``1d`` as numbers and
pads short lines, so a malformed line could be priced with the wrong values.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    rtrim,
    size,
    split,
    substring,
    substring_index,
    when,
    zip_with,
)

from cabmeter.functions.times import read_time
from cabmeter.schemas import DROPOFF, LINE_FIELDS, PICKUP

_FIELD_NAMES = tuple(LINE_FIELDS)
# The two timestamps near the start of a line are long, so fields from this index on are closer to the end.
_MIDDLE_FIELD_INDEX = _FIELD_NAMES.index("trip_distance")

_INT_PATTERN = r"\A[+-]?\d++\z"
_DOUBLE_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"

# Fast path: common number formats in a line too short for numeric overflow. One regex validates almost all lines.
_FAST_PATH_MAX_BYTES = 300
_FAST_PATH_FIELD_PATTERNS = {
    "int": r"\d{0,9}",
    "double": r"(?:-?\d+(?:\.\d*)?)?",
    "string": r"[^,]*",
}
_FAST_PATH_LINE_PATTERN = (
    r"\A"
    + ",".join(_FAST_PATH_FIELD_PATTERNS[dtype] for dtype in LINE_FIELDS.values())
    + r"(?:\r?\n)?\z"
)


def strip_line_ending(line: Column) -> Column:
    """Remove a single trailing LF or CRLF."""
    ending_length = (
        when(line.endswith("\r\n"), 2).when(line.endswith("\n"), 1).otherwise(0)
    )
    return substring(line.cast("binary"), 1, octet_length(line) - ending_length).cast(
        "string"
    )


def get_line_error(line: Column) -> Column:
    """Return null for a well-formed line, otherwise ``empty``, ``field_count`` or ``bad_number``.

    A line is well-formed if it has the expected field count and each numeric field is empty or fits its type.
    Timestamps are not validated, and a trailing line ending is allowed.
    """
    matches_fast_path = (octet_length(line) <= _FAST_PATH_MAX_BYTES) & line.rlike(
        _FAST_PATH_LINE_PATTERN
    )
    text = strip_line_ending(line)
    fields = split(text, ",")
    parseable_flags = zip_with(fields, lit(list(LINE_FIELDS.values())), _is_parseable)
    return (
        when(matches_fast_path, lit(None).cast("string"))
        .when(line.isNull() | (text == ""), "empty")
        .when(size(fields) != len(_FIELD_NAMES), "field_count")
        .when(array_contains(parseable_flags, False), "bad_number")
    )


def _is_parseable(field: Column, kind: Column) -> Column:
    return (
        when((kind == "string") | (field == ""), True)
        .when(
            kind == "int", field.rlike(_INT_PATTERN) & field.try_cast("int").isNotNull()
        )
        .otherwise(
            field.rlike(_DOUBLE_PATTERN) & (F.abs(field.try_cast("double")) < math.inf)
        )
    )


def extract_fields(line: Column, field_names: Sequence[str]) -> Column:
    """Extract fields from a well-formed line as an array of raw strings, in the order of ``field_names``.

    A split costs as much as extracting ten individual fields, so it is only used for the full record.
    """
    if tuple(field_names) == _FIELD_NAMES:
        return split(line, ",")
    return array(
        *(_extract_field(line, _FIELD_NAMES.index(name)) for name in field_names)
    )


def _extract_field(line: Column, index: int) -> Column:
    if index < _MIDDLE_FIELD_INDEX:
        return substring_index(substring_index(line, ",", index + 1), ",", -1)
    return substring_index(
        substring_index(line, ",", index - len(_FIELD_NAMES)), ",", 1
    )


def line_field(text: Column, name: str) -> Column:
    """Cast a field from ``extract_fields`` to its type. Timestamps stay strings; empty fields become null."""
    if name == _FIELD_NAMES[-1]:
        text = rtrim(text, lit("\r\n"))
    return when(text != "", text).cast(LINE_FIELDS[name])


def trip_field(text: Column, name: str) -> Column:
    """Like ``line_field``, but also parse timestamps, returning null for invalid ones."""
    return read_time(text) if name in (PICKUP, DROPOFF) else line_field(text, name)


def normalize_line(payload: Column) -> Column:
    """Strip the line ending and two CSV export artifacts: a leading row index and a ``.0`` suffix on ints."""
    line = strip_line_ending(payload)
    unindexed = when(
        regexp_count(line, lit(",")) == len(_FIELD_NAMES),
        regexp_replace(line, r"\A\d++,", ""),
    )
    fields = split(coalesce(unindexed, line), ",")
    dtypes = lit(list(LINE_FIELDS.values()))

    def strip_decimal_suffix(field: Column, kind: Column) -> Column:
        return when(
            kind == "int", regexp_replace(field, r"\A([+-]?\d++)\.0\z", "$1")
        ).otherwise(field)

    normalized = array_join(zip_with(fields, dtypes, strip_decimal_suffix), ",")
    return when(size(fields) == len(_FIELD_NAMES), normalized).otherwise(line)
