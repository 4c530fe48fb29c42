"""Date and time expressions on wall-clock timestamps, independent of the session time zone and locale."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    dayofweek,
    explode,
    expr,
    extract,
    get,
    hour,
    left,
    length,
    lit,
    make_dt_interval,
    minute,
    sequence,
    to_date,
    trunc,
    when,
)

WEEKDAYS = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
HOURS_PER_WEEK = 7 * 24

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d\z"


def midnight(day: date) -> Column:
    """Return the start of a day as a ``timestamp_ntz`` literal."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def duration(hours: int = 0, minutes: int = 0) -> Column:
    """Return a day-time interval literal."""
    return make_dt_interval(hours=lit(hours), mins=lit(minutes))


def weekday_number(timestamp: Column | str) -> Column:
    """Return the day of the week, from 0 for Sunday to 6 for Saturday."""
    return dayofweek(timestamp) - 1


def weekday_name_from_number(number: Column) -> Column:
    """Return the English name for a ``weekday_number``."""
    return get(lit(list(WEEKDAYS)), number)


def weekday_name(timestamp: Column | str) -> Column:
    """Return the English weekday name of a date or timestamp."""
    return weekday_name_from_number(weekday_number(timestamp))


def hour_of_week(timestamp: Column | str) -> Column:
    """Return the number of whole hours since Sunday 00:00, from 0 to 167."""
    return weekday_number(timestamp) * 24 + hour(timestamp)


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return trunc(to_date(timestamp), "month")


def format_month(day: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    text = day.cast("string")
    return left(text, length(text) - len("-dd"))


def slot_start(timestamp: Column, minutes: int) -> Column:
    """Floor a timestamp to the start of its slot, where each hour is divided into slots of ``minutes``."""
    seconds = extract(lit("SECOND"), timestamp)
    return timestamp - make_dt_interval(mins=minute(timestamp) % minutes, secs=seconds)


def minutes_between(start_col: str, end_col: str) -> Column:
    """Return the wall-clock difference between two timestamp columns in fractional minutes."""
    return expr(f"(`{end_col}` - `{start_col}`) div INTERVAL 1 MICROSECOND") / 60e6


def explode_date_range(start: date, end: date) -> Column:
    """Generate one row per date from ``start`` (inclusive) to ``end`` (exclusive)."""
    return explode(
        sequence(to_date(midnight(start)), date_sub(to_date(midnight(end)), 1))
    )


def read_time(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` timestamp. Return null for other formats and invalid timestamps."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
