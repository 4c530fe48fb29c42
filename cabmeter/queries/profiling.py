"""Data profiling queries: statistics before and after cleaning, and the impact of each cleaning rule."""

from pyspark.sql import DataFrame, SparkSession

from cabmeter.operators import summaries
from cabmeter.operators.cleaning import audit_rules, clean
from cabmeter.operators.features import model_rows
from cabmeter.queries.folder import load_trips, load_zones
from cabmeter.queries.sql_parts import PROFILE_FILTERS, MODEL_ROWS, RULES
from cabmeter.queries.usage import CLEAN_TRIPS_SQL

_STATISTICS = """avg({0}) AS mean_value, stddev_samp({0}) AS stdev_value,
    min({0})::DOUBLE AS min_value, max({0})::DOUBLE AS max_value"""


def raw_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize total amount, distance and passenger count before cleaning to expose outliers."""
    return summaries.summarize_numeric_columns(
        load_trips(spark, data_dir), summaries.BOUNDED_COLUMNS
    )


RAW_COLUMN_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count({name}) AS value_count, {_STATISTICS.format(name)} FROM trips"
    for name in ("total_amount", "trip_distance", "passenger_count")
)


def clean_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every numeric and string column of the cleaned analysis table."""
    return summaries.summarize_analysis_table(
        clean(load_trips(spark, data_dir)), load_zones(spark, data_dir)
    )


CLEAN_TABLE_SUMMARY_SQL = f"WITH cleaned AS ({CLEAN_TRIPS_SQL}) " + " UNION ALL ".join(
    [
        f"""SELECT '{name}' AS column_name, count({name}) AS value_count, {_STATISTICS.format(name)},
            NULL AS min_text, NULL AS max_text FROM cleaned"""
        for name in """vender_id pickup_time dropoff_time passenger_count trip_distance
            fare_amount tip_amount tolls_amount total_amount payment_type""".split()
    ]
    + [
        f"SELECT '{name}', count({name}), NULL, NULL, NULL, NULL, min({name}), max({name}) FROM cleaned"
        for name in ("pickup_zone", "dropoff_zone")
    ]
)


def approx_outlier_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of raw amounts, distances and passenger counts to help choose cleaning thresholds."""
    return summaries.estimate_quantiles(
        load_trips(spark, data_dir), ("fare_amount", *summaries.BOUNDED_COLUMNS)
    )


def cleaning_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips rejected by each rule of each cleaning profile, including failures caused by nulls."""
    return audit_rules(load_trips(spark, data_dir))


CLEANING_RULE_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{profile}' AS profile, '{rule}' AS rule_name, count(*) FILTER (({condition}) IS NOT TRUE) AS failed,
            count(*) - count({column}) AS failed_null,
            count(*) FILTER (({condition}) IS NOT TRUE AND failures = 1) AS failed_alone,
            count(*) FILTER (failures = 0) AS kept
        FROM (SELECT *, {" + ".join(f"(({expr}) IS NOT TRUE)::INT" for _, expr in rules.values())} AS failures
              FROM trips)"""
    for profile, rules in RULES.items()
    for rule, (column, condition) in rules.items()
)


def cleaning_profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trip distance and total amount after applying each cleaning profile."""
    return summaries.summarize_profiles(
        load_trips(spark, data_dir), ("trip_distance", "total_amount")
    )


CLEANING_PROFILE_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{profile}' AS profile, '{name}' AS column_name, count(*) AS trips, {_STATISTICS.format(name)}
        FROM trips WHERE {condition}"""
    for profile, condition in PROFILE_FILTERS.items()
    for name in ("trip_distance", "total_amount")
)

_CORRELATED = ("passenger_count", "trip_distance", "pickup_time", "total_amount")


def fare_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the fare model's numeric features and the total amount."""
    return summaries.correlations(model_rows(load_trips(spark, data_dir)), _CORRELATED)


FARE_CORRELATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{column_a}' AS column_a, '{column_b}' AS column_b,
            nullif(corr({column_a}, {column_b}), 'NaN'::DOUBLE) AS correlation, count(*) AS trips
        FROM {MODEL_ROWS}"""
    for i, column_a in enumerate(_CORRELATED, 1)
    for column_b in _CORRELATED[i:]
)
