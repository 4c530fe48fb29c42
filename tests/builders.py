"""Builders for small test tables. All trips, CSV lines and zones are synthetic."""

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cabmeter.schemas import (
    DROPOFF,
    FILE_LINES_SCHEMA,
    LINE_FIELDS,
    MESSAGES_SCHEMA,
    PICKUP,
    TRIPS_SCHEMA,
    ZONES_SCHEMA,
    to_ddl,
)

HEADER = ",".join(LINE_FIELDS)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

_DEFAULT_TRIP = {
    "vendorid": 1,
    "passenger_count": 1,
    "trip_distance": 2.0,
    "ratecodeid": 1,
    "store_and_fwd_flag": "N",
    "pulocationid": 1,
    "dolocationid": 2,
    "payment_type": 1,
    "fare_amount": 8.0,
    "extra": 0.5,
    "mta_tax": 0.5,
    "tip_amount": 1.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 0.0,
    "total_amount": 10.0,
    "congestion_surcharge": 0.0,
    "file_month": date(2021, 3, 1),
}

ZONE_ROWS = [
    dict(zip(ZONES_SCHEMA, values))
    for values in [
        (1, "North", "Harbour", "Inner"),
        (2, "North", "Harbour", "Inner"),
        (3, "north", "harbour ", "N/A"),
        (4, None, 'Côte, "Old"', None),
        (5, "South", None, "Outer"),
        (9, "South", "NULL", "Outer"),
        (10, "South", "Ärmel", "Outer"),
        (11, "Isle", "No Traffic", "Outer"),
    ]
]


def at(text: str) -> datetime:
    """Parse an ISO 8601 string into a naive datetime."""
    return datetime.fromisoformat(text)


def trip(
    pickup: str | None = "2021-03-03 10:00:00", minutes: float = 10, **changes
) -> dict:
    """Build a valid trip record and apply the given field overrides."""
    pickup_time = at(pickup) if pickup else None
    dropoff_time = pickup_time + timedelta(minutes=minutes) if pickup_time else None
    return {**_DEFAULT_TRIP, PICKUP: pickup_time, DROPOFF: dropoff_time, **changes}


def make_random_trips(
    count: int, seed: int = 0, first_day: str = "2021-01-01", days: int = 365
) -> list[dict]:
    """Generate valid trips whose totals depend on distance, hour and pickup location, plus random noise."""
    rng, trips = random.Random(seed), []
    for _ in range(count):
        pickup_time = at(first_day) + timedelta(seconds=rng.randrange(days * 86_400))
        distance = round(rng.uniform(0.2, 7), 2)
        pickup_location = rng.choice([1, 1, 1, 2, 3, 4, 5, 9, 10])
        total = round(
            3
            + 2.2 * distance
            + 0.05 * pickup_time.hour
            + 0.3 * pickup_location
            + rng.uniform(0, 2),
            2,
        )
        overrides = {
            "passenger_count": rng.randint(1, 3),
            "trip_distance": distance,
            "pulocationid": pickup_location,
            "dolocationid": rng.choice([1, 2, 3, 4, 5, 9, 10]),
            "payment_type": rng.randint(1, 4),
            "fare_amount": total - 2,
            "total_amount": total,
            "file_month": pickup_time.date().replace(day=1),
        }
        trips.append(
            trip(
                str(pickup_time),
                minutes=round(4 * distance) + rng.randint(1, 5),
                **overrides,
            )
        )
    return trips


def line_of(record: Mapping) -> str:
    """Serialize a trip as a CSV line for the feed. String fields are written verbatim."""
    return ",".join(
        "" if record[name] is None else str(record[name]) for name in LINE_FIELDS
    )


def line(**changes) -> str:
    """Build the CSV line for a valid trip with the given field overrides applied."""
    return line_of(trip(**changes))


def message(
    message_id: int, payload: str | None, sent_at: str = "2021-03-03 10:11:00"
) -> dict:
    """Build a row for the message table."""
    return dict(
        zip(MESSAGES_SCHEMA, (message_id, message_id % 3, at(sent_at), payload))
    )


def make_messages(trips: Iterable[Mapping], first_id: int = 1) -> list[dict]:
    """Build one message per trip, sent five seconds after its dropoff."""
    return [
        message(
            message_id,
            line_of(record) + "\n",
            str(record[DROPOFF] + timedelta(seconds=5)),
        )
        for message_id, record in enumerate(trips, first_id)
    ]


def make_line_rows(file_name: str, lines: Iterable[str]) -> list[dict]:
    """Build one row per line of a file, with line numbers starting at 1."""
    return [
        dict(zip(FILE_LINES_SCHEMA, (file_name, line_number, text)))
        for line_number, text in enumerate(lines, 1)
    ]


def add_row_index(lines: Iterable[str]) -> list[str]:
    """Return the CSV header and trip lines with a leading row index column."""
    return [f",{HEADER}", *(f"{index},{text}" for index, text in enumerate(lines))]


def _make_arrow_table(rows: Iterable[Mapping], schema: Mapping[str, str]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema(
            {name: _ARROW_TYPES[data_type] for name, data_type in schema.items()}
        ),
    )


def make_dataframe(
    spark: SparkSession,
    rows: Iterable[Mapping],
    schema: Mapping[str, str] = TRIPS_SCHEMA,
) -> DataFrame:
    """Create a DataFrame from rows with the given schema."""
    return spark.createDataFrame(_make_arrow_table(rows, schema), to_ddl(schema))


def write_rows(
    path: Path, rows: Iterable[Mapping], schema: Mapping[str, str] = TRIPS_SCHEMA
) -> str:
    """Write rows to a single Parquet file atomically, so a running stream never reads a partial file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f"_{path.name}")
    pq.write_table(_make_arrow_table(rows, schema), temp_path)
    return str(temp_path.replace(path))


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values into a list, preserving row order."""
    return [row[0] for row in df.select(name).collect()]
