"""Temporary views and helper functions for querying the trip data with Spark SQL."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cabmeter.functions.payments import PAYMENT_LABELS
from cabmeter.functions.times import WEEKDAYS
from cabmeter.operators.cleaning import ANALYSIS_PROFILE, CleaningProfile, clean
from cabmeter.operators.zones import with_zones

_DAILY_PAYMENTS_SQL = """
    WITH labelled AS (
        SELECT *, parse_payment_type(payment_type) AS payment_label
        FROM cleaned
        WHERE pickup_date >= CAST(:first_day AS DATE) AND pickup_date < CAST(:end_day AS DATE)
    ), counted AS (
        SELECT pickup_date, payment_label, count(*) AS trips, count(pickup_zone, dropoff_zone) AS named_trips
        FROM labelled
        GROUP BY pickup_date, payment_label
    )
    SELECT pickup_date, get_weekday(pickup_date) AS day_of_week, payment_label, trips, named_trips
    FROM counted
"""


def register_functions(spark: SparkSession) -> None:
    """Register ``get_weekday(date)`` and ``parse_payment_type(code)`` as temporary functions.

    Both are SQL UDFs, which Spark inlines into the query plan, avoiding Python UDF overhead.
    """
    weekday_names = ", ".join(f"'{name}'" for name in WEEKDAYS)
    when_clauses = " ".join(
        f"WHEN {code} THEN '{label}'" for code, label in PAYMENT_LABELS.items()
    )
    definitions = {
        "get_weekday(day DATE)": f"element_at(array({weekday_names}), dayofweek(day))",
        "parse_payment_type(code BIGINT)": f"CASE code {when_clauses} END",
    }
    for signature, body in definitions.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS STRING RETURN {body}"
        )


def register_tables(
    trips: DataFrame, zones: DataFrame, profile: CleaningProfile = ANALYSIS_PROFILE
) -> dict[str, DataFrame]:
    """Register the SQL functions and four temporary views, and return the views by name.

    ``trips`` and ``zone`` are the raw tables, ``comb`` is every trip joined with its zone names, and ``cleaned``
    is the subset of ``comb`` that passes the cleaning profile.
    """
    views = {
        "trips": trips,
        "zone": zones,
        "comb": with_zones(trips, zones),
        "cleaned": with_zones(clean(trips, profile), zones),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    register_functions(trips.sparkSession)
    return views


def daily_payments(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Count clean trips per date and payment label using the registered views. ``end_date`` is exclusive."""
    params = {"first_day": start_date.isoformat(), "end_day": end_date.isoformat()}
    return spark.sql(_DAILY_PAYMENTS_SQL, args=params)
