"""The daily summary: a small pre-aggregated table, built in one scan, that backs the usage reports.

It has one row per pickup date, payment type and cleaning result, with the trip count and summary statistics for
each numeric column. The statistics merge exactly, so coarser reports can be rolled up without rescanning the trips.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    hour,
    isnotnull,
    least,
    lit,
    median,
    sequence,
    when,
)

from cabmeter.functions.times import format_month, weekday_name
from cabmeter.operators.cleaning import ANALYSIS_PROFILE, DEFAULT_YEAR, CleaningProfile
from cabmeter.operators.quality import predates_year
from cabmeter.operators.summaries import (
    SUMMARIZED_COLUMNS,
    aggregate_to_rows,
    with_zone_ranks,
)
from cabmeter.operators.usage import trip_count
from cabmeter.operators.zones import BOTH_ZONES, select_analysis_columns
from cabmeter.schemas import PICKUP

_ROWS_PER_RUN = 1_000_000

_SUMMARY_SQL_TEMPLATE = """struct(
    count({0}) AS n, avg({0}) AS mean, var_pop({0}) AS variance, double(min({0})) AS low, double(max({0})) AS high
) AS {0}"""

# Statistics pooled across summaries. The total sum of squares is the within-group plus the between-group sum.
_POOLED_SQL_TEMPLATES = {
    "value_count": "zeroifnull(sum({0}.n))",
    "mean_value": "try_divide(sum({0}.n * {0}.mean), sum({0}.n))",
    "stdev_value": """CASE
        WHEN min({0}.low) < max({0}.high) THEN sqrt((
            sum({0}.n * {0}.variance)
            + greatest(0, sum({0}.n * {0}.mean * {0}.mean) - pow(sum({0}.n * {0}.mean), 2) / sum({0}.n))
        ) / (sum({0}.n) - 1))
        WHEN sum({0}.n) > 1 THEN 0
    END""",
    "min_value": "min({0}.low)",
    "max_value": "max({0}.high)",
}


def build_daily_summary(
    trips: DataFrame, zones: DataFrame, profile: CleaningProfile = ANALYSIS_PROFILE
) -> DataFrame:
    """Aggregate raw trips into the daily summary. Pickups before the profile's year are also grouped by hour."""
    keys = {
        "is_clean": profile.condition().eqNullSafe(True),
        "early_hour": when(predates_year(profile.year or DEFAULT_YEAR), hour(PICKUP)),
    }
    return (
        select_analysis_columns(
            with_zone_ranks(trips, zones).withColumns(keys), *BOTH_ZONES.values(), *keys
        )
        .groupBy("pickup_date", col("payment_type").alias("payment_code"), *keys)
        .agg(
            trip_count(),
            *(expr(_SUMMARY_SQL_TEMPLATE.format(name)) for name in SUMMARIZED_COLUMNS),
        )
    )


def early_pickups(summary_df: DataFrame) -> DataFrame:
    """Return the date and hour of each pickup before the profile's year.

    A stuck meter clock can put many trips in one hour, so groups are chunked and repartitioned to avoid skew.
    """
    hours = summary_df.filter(isnotnull("early_hour")).selectExpr(
        "pickup_date", "early_hour AS pickup_time", "trips"
    )
    chunks = hours.withColumn(
        "first", explode(sequence(lit(1), "trips", lit(_ROWS_PER_RUN)))
    )
    last = least(col("first") + _ROWS_PER_RUN - 1, "trips")
    repartitioned = chunks.repartition(
        summary_df.sparkSession.sparkContext.defaultParallelism, "first"
    )
    return repartitioned.withColumn("number", explode(sequence("first", last))).select(
        "pickup_date", "pickup_time"
    )


def _pooled_statistic(column: str, statistic: str) -> Column:
    return expr(_POOLED_SQL_TEMPLATES[statistic].format(column))


def merge_summaries(
    summary_df: DataFrame, columns: Sequence[str] = SUMMARIZED_COLUMNS
) -> DataFrame:
    """Merge daily summary rows. Equivalent to ``summarize_numeric_columns`` on the underlying trips."""
    entries = (
        [
            lit(name).alias("column_name"),
            *(
                _pooled_statistic(name, statistic).alias(statistic)
                for statistic in _POOLED_SQL_TEMPLATES
            ),
        ]
        for name in columns
    )
    return aggregate_to_rows(summary_df, entries)


def build_usage_report(summary_df: DataFrame) -> DataFrame:
    """Build the ``month``, ``day``, ``weekday`` and ``payment`` reports as one DataFrame.

    The monthly report counts raw trips to expose out-of-range dates; the other reports count only clean trips.
    """
    day = col("pickup_date")
    report = col("report")
    dimensions = {
        "month": format_month(day),
        "day": day.cast("string"),
        "weekday": weekday_name(day),
        "payment": col("payment_code").cast("string"),
    }
    fare_stats = {
        f"{name}_fare_amount": _pooled_statistic("fare_amount", f"{name}_value")
        for name in ("mean", "stdev")
    }
    # Weekdays keep one row per date for the median. Every other item has a single row, so its median is a no-op.
    return (
        summary_df.withColumns(
            {name: coalesce(item, lit("none")) for name, item in dimensions.items()}
        )
        .unpivot(
            ["pickup_date", "is_clean", "trips", "fare_amount"],
            list(dimensions),
            "report",
            "item",
        )
        .filter(col("is_clean") | (report == "month"))
        .groupBy("report", "item", when(report == "weekday", day))
        .agg(
            F.sum("trips").alias("trips"),
            *(value.alias(name) for name, value in fare_stats.items()),
        )
        .groupBy("report", "item")
        .agg(
            median("trips").alias("trips"),
            *(
                when(report == "payment", F.max(name)).alias(name)
                for name in fare_stats
            ),
        )
    )
