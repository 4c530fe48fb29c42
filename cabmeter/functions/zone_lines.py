"""Parse and validate zone lookup lines: an id and three string fields, each optionally quoted."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, regexp_replace, replace

from cabmeter.schemas import ZONES_SCHEMA

_ID_PATTERN = r'("\d{1,18}"|\d{1,18})'
_TEXT_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = (
    r"\A"
    + ",".join(
        _TEXT_PATTERN if dtype == "string" else _ID_PATTERN
        for dtype in ZONES_SCHEMA.values()
    )
    + r"\z"
)


def is_zone_record(line: Column) -> Column:
    """Check that a line has exactly four fields, a numeric id and valid quoting."""
    return line.rlike(_RECORD_PATTERN)


def extract_zone_field(line: Column, name: str) -> Column:
    """Extract a field from a valid line. Only empty fields become null; values such as ``NA`` stay strings."""
    field = regexp_extract(line, _RECORD_PATTERN, list(ZONES_SCHEMA).index(name) + 1)
    unquoted = replace(regexp_replace(field, r'\A"|"\z', ""), lit('""'), lit('"'))
    return nullif(unquoted, lit("")).cast(ZONES_SCHEMA[name])
