"""Parse feed messages, trip CSV files and the zone lookup into typed rows.

The functions for messages and trip lines support both batch and streaming DataFrames.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    instr,
    isnull,
    lit,
    struct,
    substr,
    when,
)

from cabmeter.functions.trip_lines import extract_fields, get_line_error, trip_field
from cabmeter.functions.zone_lines import is_zone_record, extract_zone_field
from cabmeter.operators.joins import broadcast_if_small
from cabmeter.schemas import (
    FILE_LINES_SCHEMA,
    NUMBERED_LINES_SCHEMA,
    TRIP_FIELDS,
    ZONES_SCHEMA,
)
from cabmeter.sources.routed import route_rows
from cabmeter.sources.scratch import materialize

HEADER_LINE = 1

# Converting more fields in one step would generate a method that is too long for the JVM to optimise.
_FIELDS_PER_STEP = 7


def parse_lines(
    df: DataFrame,
    line_col: str,
    fields: Collection[str],
    read: Callable[[Column, str], Column] = trip_field,
) -> DataFrame:
    """Parse ``fields`` from the trip line in ``line_col``, and add an error ``reason`` for malformed lines.

    A well-formed line has a null reason; a malformed one has null fields.
    """
    validated = df.withColumn("fault", get_line_error(col(line_col)))
    tokenized = validated.withColumn(
        "texts", when(isnull("fault"), extract_fields(col(line_col), list(fields)))
    )
    values = [
        read(col("texts")[index], name).alias(name) for index, name in enumerate(fields)
    ]
    return _with_columns_no_pushdown(
        tokenized, [col("fault").alias("reason"), *values]
    ).drop("fault", "texts")


def _with_columns_no_pushdown(df: DataFrame, columns: Sequence[Column]) -> DataFrame:
    """Add expensive columns through a generator to block predicate pushdown.

    Spark would push later filters below a plain projection and re-parse the line for each comparison.
    """
    for start in range(0, len(columns), _FIELDS_PER_STEP):
        df = df.select(
            "*", inline(array(struct(*columns[start : start + _FIELDS_PER_STEP])))
        )
    return df


def parse_trip_messages(
    messages: DataFrame, fields: Collection[str] = tuple(TRIP_FIELDS)
) -> DataFrame:
    """Add the parsed ``fields`` using the trip table's column names, and drop malformed messages."""
    return (
        parse_lines(messages, "payload", fields).filter(isnull("reason")).drop("reason")
    )


def indexed_files(lines: DataFrame) -> DataFrame:
    """Return the names of CSV files with a row index column, detected by a leading comma in the header.

    The result is materialized so that the size check and the join don't each scan all lines for headers.
    """
    is_indexed = (col("line_no") == HEADER_LINE) & col("line_text").startswith(",")
    return materialize(
        lines.filter(is_indexed).select("file_name").distinct(), "indexed-files"
    )


def extract_trip_lines(lines: DataFrame, files_with_index: DataFrame) -> DataFrame:
    """Drop header lines and add ``trip_line``, the line text with any row index removed."""
    index_flags = broadcast_if_small(files_with_index).withColumn(
        "is_indexed", lit(True)
    )
    text = col("line_text")
    after_first_comma = substr(text, instr(text, ",") + 1)
    return (
        lines.filter(col("line_no") > HEADER_LINE)
        .join(index_flags, "file_name", "left")
        .select(
            *FILE_LINES_SCHEMA,
            when(col("is_indexed"), after_first_comma)
            .otherwise(text)
            .alias("trip_line")
        )
    )


def route_trip_csv(
    lines: DataFrame, fields: Collection[str] = tuple(TRIP_FIELDS)
) -> DataFrame:
    """Route trip CSV lines into typed trips and malformed lines, keeping the file name and line number."""
    parsed = parse_lines(
        extract_trip_lines(lines, indexed_files(lines)), "trip_line", fields
    )
    return route_rows(
        parsed, ["file_name", "line_no", *fields], evidence=FILE_LINES_SCHEMA
    )


def route_zone_csv(lines: DataFrame) -> DataFrame:
    """Route zone CSV lines into typed records and invalid lines, keeping the line number."""
    line = col("line_text")
    is_valid = is_zone_record(line)
    fields = {
        name: when(is_valid, extract_zone_field(line, name)) for name in ZONES_SCHEMA
    }
    records = lines.filter(col("line_no") > HEADER_LINE)
    parsed = records.withColumns(
        {**fields, "reason": when(~is_valid, "invalid_record")}
    )
    return route_rows(
        parsed, ["line_no", *ZONES_SCHEMA], evidence=NUMBERED_LINES_SCHEMA
    )


def flag_duplicate_ids(records: DataFrame) -> DataFrame:
    """Flag zone records with a duplicate ``locationid``."""
    return records.withColumn(
        "repeated_id", count("*").over(Window.partitionBy("locationid")) > 1
    )
