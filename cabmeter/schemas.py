"""Schemas of all stored tables, as mappings from column name to SQL type."""

from collections.abc import Mapping

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Trip record fields, in the order used by the monthly files and the feed.
# Timestamps are wall-clock times without a time zone.
TRIP_FIELDS = {
    "vendorid": "bigint",
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "ratecodeid": "int",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "int",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
}

# In text lines, IDs and passenger counts are 32-bit integers and timestamps are unparsed strings.
LINE_FIELDS = {
    **TRIP_FIELDS,
    **dict.fromkeys(
        ("vendorid", "passenger_count", "pulocationid", "dolocationid"), "int"
    ),
    **dict.fromkeys((PICKUP, DROPOFF), "string"),
}

# Natural key of a ride. Duplicates and reversals share this key with the original record.
RIDE_KEY_COLUMNS = ("vendorid", PICKUP, DROPOFF, "pulocationid", "dolocationid")

# Surrogate key of a record: a hash of its position in its monthly file.
RECORD_KEY = "record_key"

TRIPS_SCHEMA = {**TRIP_FIELDS, "file_month": "date"}
DELIVERIES_SCHEMA = {**TRIPS_SCHEMA, "edition": "int"}
ZONES_SCHEMA = {
    "locationid": "bigint",
    "borough": "string",
    "zone": "string",
    "service_zone": "string",
}
NUMBERED_LINES_SCHEMA = {"line_no": "bigint", "line_text": "string"}
FILE_LINES_SCHEMA = {"file_name": "string", **NUMBERED_LINES_SCHEMA}
MESSAGES_SCHEMA = {
    "message_id": "bigint",
    "topic_partition": "int",
    "sent_at": "timestamp_ntz",
    "payload": "string",
}

# Schema of the stored train and test sets.
MODEL_ROWS_SCHEMA = {
    "passenger_count": "int",
    "pickup_location_id": "bigint",
    "dropoff_location_id": "bigint",
    "trip_distance": "double",
    "pickup_time": "int",
    "day_of_week": "string",
    "total_amount": "double",
}


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats any dots and backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a schema mapping to a DDL string for Spark readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())
