"""Shared predicates and subqueries for the DuckDB versions of the queries."""

from cabmeter.schemas import LINE_FIELDS

YEAR_FILTER = "year(tpep_pickup_datetime) = 2021"

# Cleaning rules by profile: rule name -> (validated column, SQL condition).
RULES = {
    "analysis": {
        "amount": ("total_amount", "total_amount > 0 AND total_amount < 1000"),
        "distance": ("trip_distance", "trip_distance < 100"),
        "passengers": ("passenger_count", "passenger_count < 5"),
        "year": ("tpep_pickup_datetime", YEAR_FILTER),
    },
    "distance": {
        "amount": ("total_amount", "total_amount > 0 AND total_amount < 5000"),
        "distance": ("trip_distance", "trip_distance < 500"),
        "passengers": ("passenger_count", "passenger_count < 5"),
        "year": ("tpep_pickup_datetime", YEAR_FILTER),
    },
    "model": {
        "amount": ("total_amount", "total_amount > 0 AND total_amount < 5000"),
        "distance": ("trip_distance", "trip_distance > 0 AND trip_distance < 500"),
        "passengers": ("passenger_count", "passenger_count < 4"),
        "year": ("tpep_pickup_datetime", YEAR_FILTER),
    },
    "stream": {
        "amount": ("total_amount", "total_amount < 20"),
        "distance": ("trip_distance", "trip_distance < 100"),
    },
}
PROFILE_FILTERS = {
    profile: " AND ".join(expr for _, expr in rules.values())
    for profile, rules in RULES.items()
}

CLEAN_TRIPS = f"(SELECT *, tpep_pickup_datetime::DATE AS pickup_date FROM trips WHERE {PROFILE_FILTERS['analysis']})"
DISTANCE_ROWS = f"(SELECT * FROM trips WHERE {PROFILE_FILTERS['distance']})"
IS_PRICE_ROW = f"{PROFILE_FILTERS['stream']} AND tpep_pickup_datetime IS NOT NULL"
MODEL_ROWS = f"""(
    SELECT trunc(passenger_count)::INT AS passenger_count, pulocationid AS pickup_location_id,
           dolocationid AS dropoff_location_id, trip_distance, hour(tpep_pickup_datetime)::INT AS pickup_time,
           dayname(tpep_pickup_datetime) AS day_of_week, total_amount
    FROM trips WHERE {PROFILE_FILTERS["model"]}
)"""

PAYMENT_LABEL = """CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
    WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided Trip' END"""

ZONE_JOINS = """LEFT JOIN zones pickup ON pickup.locationid = pulocationid
    LEFT JOIN zones dropoff ON dropoff.locationid = dolocationid"""

_NUMBER_PATTERNS = {
    "INT": "[+-]?[0-9]+",
    "DOUBLE": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
}
_LINE_FIELD_SPECS = [
    (name, dtype.upper(), f"fields[{i}]")
    for i, (name, dtype) in enumerate(LINE_FIELDS.items(), 1)
]
_NUMBERS_ARE_VALID = " AND ".join(
    f"({expr} = '' OR regexp_full_match({expr}, '{_NUMBER_PATTERNS[dtype]}')"
    f" AND coalesce(isfinite(TRY_CAST({expr} AS {dtype})), false))"
    for _, dtype, expr in _LINE_FIELD_SPECS
    if dtype in _NUMBER_PATTERNS
)
_TYPED_FIELDS = ", ".join(
    f"TRY_CAST(nullif({expr}, '') AS {dtype}) AS {col}"
    for col, dtype, expr in _LINE_FIELD_SPECS
)
TRIP_FIELD_LIST = ", ".join(LINE_FIELDS)


def _parse_timestamp_sql(expr: str) -> str:
    return f"""CASE WHEN strftime(TRY_CAST({expr} AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = {expr}
        AND length({expr}) = 19 AND {expr} >= '0001' THEN TRY_CAST({expr} AS TIMESTAMP) END"""


def validate_lines_sql(lines_sql: str) -> str:
    """Build SQL that parses ``trip_line``, adding its typed fields, ``pickup_ts``, ``dropoff_ts`` and ``fault``."""
    return f"""(
        SELECT * EXCLUDE (fields), {_TYPED_FIELDS},
               {_parse_timestamp_sql("fields[2]")} AS pickup_ts, {_parse_timestamp_sql("fields[3]")} AS dropoff_ts,
               CASE WHEN coalesce(trip_line, '') = '' THEN 'empty' WHEN len(fields) <> 18 THEN 'field_count'
                    WHEN NOT ({_NUMBERS_ARE_VALID}) THEN 'bad_number' END AS fault
        FROM (SELECT *, string_split(trip_line, ',') AS fields FROM {lines_sql})
    )"""


def valid_trips_sql(validated_sql: str) -> str:
    """Build SQL that selects the valid rows of ``validate_lines_sql``, with pickup and dropoff as timestamps."""
    return f"""(
        SELECT * REPLACE (pickup_ts AS tpep_pickup_datetime, dropoff_ts AS tpep_dropoff_datetime)
        FROM {validated_sql} WHERE fault IS NULL
    )"""


VALIDATED_MESSAGES = validate_lines_sql(
    r"(SELECT *, regexp_replace(payload, '\r?\n\z', '') AS trip_line FROM trip_messages)"
)
MESSAGE_TRIPS = valid_trips_sql(VALIDATED_MESSAGES)
PRICEABLE_MESSAGES = f"(SELECT * FROM {MESSAGE_TRIPS} WHERE pickup_ts IS NOT NULL AND trip_distance IS NOT NULL)"

CSV_LINES = """(
    SELECT file_name, line_no,
           CASE WHEN file_name IN (SELECT file_name FROM trip_csv_lines WHERE line_no = 1 AND line_text LIKE ',%')
                THEN regexp_replace(line_text, '^[^,]*,', '') ELSE line_text END AS trip_line
    FROM trip_csv_lines WHERE line_no > 1
)"""
CSV_TRIPS = valid_trips_sql(validate_lines_sql(CSV_LINES))


def hour_and_distance_fit_sql(
    source_sql: str, target: str = "total_amount", key: str = "NULL"
) -> str:
    """Build SQL for an OLS fit of ``target`` on pickup hour and distance per ``fit_key``, using Cramer's rule."""
    return f"""(
        SELECT fit_key, train_rows, (hy * dd - dy * hd) / determinant AS hour_weight,
               (dy * hh - hy * hd) / determinant AS distance_weight,
               mean_y - hour_weight * mean_h - distance_weight * mean_d AS intercept,
               yy - hour_weight * hy - distance_weight * dy AS mse
        FROM (
            SELECT fit_key, count(*) AS train_rows, avg(h) AS mean_h, avg(d) AS mean_d, avg(y) AS mean_y,
                   var_pop(h) AS hh, var_pop(d) AS dd, var_pop(y) AS yy,
                   covar_pop(h, d) AS hd, covar_pop(h, y) AS hy, covar_pop(d, y) AS dy,
                   CASE WHEN hh * dd - hd * hd > 1e-10 * hh * dd THEN hh * dd - hd * hd END AS determinant
            FROM (SELECT {key} AS fit_key, hour(tpep_pickup_datetime) AS h, trip_distance AS d, {target} AS y
                  FROM {source_sql})
            GROUP BY fit_key
        )
    )"""


PRICE_FIT = hour_and_distance_fit_sql(f"trips WHERE {IS_PRICE_ROW}")
FITTED_VALUE = "intercept + hour_weight * hour(tpep_pickup_datetime) + distance_weight * trip_distance"
