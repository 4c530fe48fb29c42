"""Edge-case rows for every table in a data folder. All rows, including malformed lines, are synthetic."""

from datetime import date
from pathlib import Path

from cabmeter import schemas
from cabmeter.schemas import DROPOFF, PICKUP, TRIP_FIELDS
from tests.builders import (
    HEADER,
    ZONE_ROWS,
    make_line_rows,
    line,
    line_of,
    message,
    make_messages,
    make_random_trips,
    trip,
    add_row_index,
    write_rows,
)

_BOUNDARY_TRIPS = [
    *(
        trip(total_amount=total)
        for total in (
            -5.0,
            0.0,
            0.01,
            19.99,
            20.0,
            999.99,
            1000.0,
            4999.99,
            5000.0,
            4e5,
        )
    ),
    *(
        trip(trip_distance=distance)
        for distance in (-3.5, 0.0, 20.0, 99.9, 100.0, 499.9, 500.0, 3e5)
    ),
    *(trip(passenger_count=count) for count in (-1, 0, 3, 4, 5, 112)),
    *map(
        trip,
        (
            "2020-12-30 23:59:59",
            "2020-12-31 00:00:00",
            "2020-12-31 23:59:59",
            "2021-01-01 00:00:00",
        ),
    ),
    *map(
        trip,
        (
            "2021-12-31 23:59:59",
            "2022-01-01 00:00:00",
            "2003-01-01 00:10:00",
            "2098-09-11 02:23:00",
        ),
    ),
    # These timestamps fall in the DST gap and overlap of the test session's time zone.
    *map(trip, ("2021-03-14 02:30:00", "2021-11-07 01:30:00")),
    *(trip(minutes=minutes) for minutes in (-5, 0, 179, 180, 1440)),
    *(trip(payment_type=code) for code in (0, 5, 6, 9)),
    trip(pulocationid=999, dolocationid=0),
    *(trip(**{name: None}) for name in TRIP_FIELDS),
    trip(**dict.fromkeys(TRIP_FIELDS)),
]

EDGE_CASE_TRIPS = [
    *make_random_trips(300),
    *_BOUNDARY_TRIPS,
    *(trip(passenger_count=count) for count in (-0.5, 2.9, 3.999)),
    *(
        trip(store_and_fwd_flag=flag)
        for flag in ("", " Y ", "y", 'a,"b"', "two\nlines", "\\", "é금", "null")
    ),
    trip("2021-06-01 12:00:00.750", minutes=0.25),
    trip(total_amount=10.001),
    trip(total_amount=10.002),
    *[trip("2021-05-05 05:05:05", total_amount=12.5)] * 150,
    *[trip("2021-05-05 05:05:05", total_amount=-12.5, file_month=date(2021, 6, 1))] * 2,
    trip(**dict.fromkeys(TRIP_FIELDS), file_month=date(2021, 4, 1)),
    trip(None, total_amount=-10.0),
]

EDGE_CASE_DELIVERIES = [
    {**record, "file_month": month, "edition": edition}
    for month, edition, trips in [
        (date(2021, 1, 1), 1, make_random_trips(3, seed=1)),
        (date(2021, 2, 1), 2, make_random_trips(4, seed=2)),
        (date(2021, 2, 1), 3, make_random_trips(5, seed=3) * 2),
        (date(2022, 1, 1), 1, [*_BOUNDARY_TRIPS, trip(pulocationid=777)]),
    ]
    for record in trips
]

MALFORMED_LINES = [
    "",
    " ",
    HEADER,
    "no comma at all",
    "§요금" * 3000,
    "7," + line(),
    line() + ",",
    line().rsplit(",", 1)[0],
    *(
        line(trip_distance=text)
        for text in ("2 mi", " 2.0", "NaN", "Infinity", "1e999", "2d", "0x1", ".", "٢")
    ),
    *(line(passenger_count=text) for text in ("1.0", "two", "2147483648", "-")),
]

EDGE_CASE_LINES = [
    *map(line_of, _BOUNDARY_TRIPS),
    *MALFORMED_LINES,
    *(line(trip_distance=text) for text in ("+2", "2.", ".5", "25E-1", "-0.0")),
    *(line(vendorid=text) for text in ("+1", "-2147483648", "00000000002")),
    *(
        line(**{PICKUP: text})
        for text in (
            "2021-02-30 10:00:00",
            "2021-03-03T10:00:00",
            "2021-03-03 10:00",
            "soon",
        )
    ),
    line(**{DROPOFF: "2021-03-03 24:00:00"}),
    line(store_and_fwd_flag=" n "),
]

EDGE_CASE_MESSAGES = [
    *make_messages(make_random_trips(120, seed=4, first_day="2021-11-20", days=30)),
    *(
        message(1000 + i, text + ("\n", "\r\n", "")[i % 3])
        for i, text in enumerate(EDGE_CASE_LINES)
    ),
    *(
        message(2000 + i, line() + "\n", f"2021-03-{3 + i % 5:02} 10:10:00")
        for i in range(60)
    ),
    message(3000, None),
    message(3001, line() + "\n\n"),
    message(3002, line(), "2021-03-03 10:09:59.999"),
    message(3003, line(), "2021-03-04 10:00:00"),
    message(3004, line(), "2021-03-04 10:00:00.001"),
    message(3005, line(), "2021-01-15 00:00:00"),
]

EDGE_CASE_CSV_LINES = [
    *make_line_rows(
        "plain.csv",
        [HEADER, *map(line_of, make_random_trips(60, seed=5)), *EDGE_CASE_LINES],
    ),
    *make_line_rows(
        "indexed.csv",
        [
            *add_row_index(
                [*map(line_of, make_random_trips(60, seed=6)), *EDGE_CASE_LINES]
            ),
            "",
            "stub",
        ],
    ),
    *make_line_rows("header_only.csv", [HEADER]),
]

EDGE_CASE_ZONE_LINES = [
    '"LocationID","Borough","Zone","service_zone"',
    '1,"North","Harbour","Inner"',
    "2,North,First Name,Inner",
    '002,North,"Second, ""New"" Name",',
    "3,north,harbour,N/A",
    '4,"","Côte, ""Old""",',
    '"999",NA,NULL, NV ',
    '"999",NA,NULL, NV ',
    "",
    "12,too,few",
    "13,one,too,many,fields",
    "x,North,Bad Id,Inner",
    ",North,No Id,Inner",
    '14,North,Stray " Quote,Inner',
]

_TABLES = {
    "trips": (EDGE_CASE_TRIPS, schemas.TRIPS_SCHEMA),
    "trip_deliveries": (EDGE_CASE_DELIVERIES, schemas.DELIVERIES_SCHEMA),
    "zones": (ZONE_ROWS, schemas.ZONES_SCHEMA),
    "zone_csv_lines": (
        make_line_rows("zones.csv", EDGE_CASE_ZONE_LINES),
        schemas.NUMBERED_LINES_SCHEMA,
    ),
    "trip_csv_lines": (EDGE_CASE_CSV_LINES, schemas.FILE_LINES_SCHEMA),
    "trip_messages": (EDGE_CASE_MESSAGES, schemas.MESSAGES_SCHEMA),
}


def write_data_folder(folder: Path, with_rows: bool = True) -> str:
    """Write all tables to a folder with their edge-case rows, or empty if ``with_rows`` is false."""
    for name, (rows, schema) in _TABLES.items():
        write_rows(folder / f"{name}.parquet", rows if with_rows else [], schema)
    return str(folder)
