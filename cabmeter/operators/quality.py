"""Data quality checks on raw trips: bad timestamps, outliers, unknown codes, duplicates, reversals and feed gaps."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_if,
    desc,
    hour,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from cabmeter.functions.numbers import whole_miles
from cabmeter.functions.payments import PAYMENT_LABELS
from cabmeter.functions.times import midnight, month_start
from cabmeter.operators.cleaning import ANALYSIS_PROFILE, DEFAULT_YEAR, CleaningProfile
from cabmeter.operators.joins import broadcast_if_small
from cabmeter.operators.usage import trip_count
from cabmeter.operators.zones import BOTH_ZONES, join_zone_attribute
from cabmeter.schemas import DROPOFF, PICKUP, RIDE_KEY_COLUMNS, TRIP_FIELDS

# Composite key used to match rides between the feed and the files.
RECONCILED_FIELDS = (PICKUP, DROPOFF, "trip_distance", "total_amount")

# The amounts that should add up to a trip's total.
TOTAL_COMPONENTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
)


def predates_year(year: int) -> Column:
    """Check whether a pickup is too early for a year's files. Pickups on the preceding December 31 are valid."""
    return col(PICKUP) < midnight(date(year - 1, 12, 31))


def pickups_before_year(trips: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Return the date and hour of pickups that are too early for the given year."""
    early_trips = trips.filter(predates_year(year))
    return early_trips.select(
        to_date(PICKUP).alias("pickup_date"), hour(PICKUP).alias("pickup_time")
    )


def summarize_file_coverage(trips: DataFrame) -> DataFrame:
    """Count the pickups in, before and after each file's month, and report the earliest and latest."""
    month = month_start(PICKUP)
    file_month = col("file_month")
    return trips.groupBy("file_month").agg(
        trip_count(),
        count_if(month == file_month).alias("in_month"),
        count_if(month < file_month).alias("before_month"),
        count_if(month > file_month).alias("after_month"),
        count_if(isnull(PICKUP)).alias("no_pickup"),
        F.min(PICKUP).alias("first_pickup"),
        F.max(PICKUP).alias("last_pickup"),
    )


def highest_charges(trips: DataFrame, zones: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the highest totals with their zone names. A per-partition top-N avoids a global sort."""
    tiebreakers = (PICKUP, "trip_distance", "pulocationid", "dolocationid")
    order_by = [desc("total_amount"), *map(asc_nulls_last, tiebreakers)]
    top = (
        trips.select("total_amount", *tiebreakers)
        .filter(isnotnull("total_amount"))
        .orderBy(*order_by)
        .limit(top_n)
    )
    ranked = top.withColumn("place", row_number().over(Window.orderBy(*order_by)))
    enriched = join_zone_attribute(ranked, zones, "zone", BOTH_ZONES)
    return enriched.select(
        "place", "total_amount", PICKUP, "trip_distance", *BOTH_ZONES.values()
    ).orderBy("place")


def find_unknown_codes(
    trips: DataFrame, zones: DataFrame, profile: CleaningProfile = ANALYSIS_PROFILE
) -> DataFrame:
    """Return location IDs missing from the lookup and payment codes without a label, with their trip counts."""
    code_cols = ["pulocationid", "dolocationid", "payment_type"]
    counts = (
        trips.select(profile.condition().alias("is_clean"), *code_cols)
        .unpivot("is_clean", code_cols, "column_name", "code")
        .groupBy("column_name", "code")
        .agg(trip_count(), count_if("is_clean").alias("clean_trips"))
    )
    is_payment = col("column_name") == "payment_type"
    has_label = col("code").isin(*PAYMENT_LABELS).eqNullSafe(True)
    matches_zone = ~is_payment & (col("code") == col("locationid"))
    known_ids = broadcast_if_small(zones.select("locationid"))
    return counts.filter(~(is_payment & has_label)).join(
        known_ids, matches_zone, "left_anti"
    )


def find_duplicate_records(trips: DataFrame) -> DataFrame:
    """Return duplicate records with their occurrence count and the first and last file month they appear in."""
    return (
        trips.groupBy(*TRIP_FIELDS)
        .agg(
            count("*").alias("copies"),
            F.min("file_month").alias("first_file_month"),
            F.max("file_month").alias("last_file_month"),
        )
        .filter(col("copies") > 1)
    )


def _count_charges_and_reversals(trips: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count positive and negative totals per ride and amount in one aggregate, avoiding self-join fan-out."""
    total = col("total_amount")
    return (
        trips.filter(total != 0)
        .groupBy(*RIDE_KEY_COLUMNS, F.abs(total).alias("amount"))
        .agg(
            count_if(total > 0).alias("charges"),
            count_if(total < 0).alias("reversals"),
            *extra_aggs
        )
    )


def match_reversals(trips: DataFrame) -> DataFrame:
    """Count charges, reversals and cancelled pairs for each ride and amount that has a negative record."""
    reversed_amounts = _count_charges_and_reversals(trips).filter(col("reversals") > 0)
    return reversed_amounts.withColumn("cancelled", least("charges", "reversals"))


def net_revenue(trips: DataFrame) -> DataFrame:
    """Compute gross revenue (all positive totals) and revenue net of duplicates and reversals per pickup date.

    Records are deduplicated on all trip fields. Each remaining reversal cancels at most one charge with the same
    ride key and amount.
    """
    total = col("total_amount")
    amount = col("amount")
    charges = col("charges")
    deduplicated = (
        trips.filter(total != 0).groupBy(*TRIP_FIELDS).agg(count("*").alias("copies"))
    )
    cancelled = least("charges", "reversals")
    return (
        _count_charges_and_reversals(
            deduplicated, F.sum(when(total > 0, col("copies"))).alias("recorded")
        )
        .filter(charges > 0)
        .groupBy(to_date(PICKUP).alias("pickup_date"))
        .agg(
            F.sum(amount * col("recorded")).alias("recorded_revenue"),
            F.sum(amount * (col("recorded") - charges)).alias("repeated_revenue"),
            F.sum(amount * cancelled).alias("reversed_revenue"),
            F.sum(amount * (charges - cancelled)).alias("net_revenue"),
        )
    )


def compare_totals_to_components(
    trips: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Count totals above or below the sum of their components, and sum the differences, per file month and vendor.

    Null components are treated as zero. A null total counts as neither above nor below.
    """
    difference = col("total_amount") - sum(map(zeroifnull, TOTAL_COMPONENTS))
    return trips.groupBy("file_month", "vendorid").agg(
        trip_count(),
        count_if(difference > tolerance).alias("above_parts"),
        count_if(difference < -tolerance).alias("below_parts"),
        F.sum(when(F.abs(difference) > tolerance, difference).otherwise(0)).alias(
            "unexplained_amount"
        ),
    )


def _union_with_flag(left: DataFrame, right: DataFrame, flag_col: str) -> DataFrame:
    """Union two DataFrames, adding a flag column that is true for rows from ``left``."""
    return left.withColumn(flag_col, lit(True)).unionByName(
        right.withColumn(flag_col, lit(False))
    )


def reconcile(file_trips: DataFrame, feed_trips: DataFrame) -> DataFrame:
    """Count the distinct rides in both sources, only in the files and only in the feed, per pickup date."""
    trips = _union_with_flag(
        file_trips.select(*RECONCILED_FIELDS),
        feed_trips.select(*RECONCILED_FIELDS),
        "from_file",
    )
    distinct_rides = (
        trips.filter(isnotnull(PICKUP))
        .groupBy(*RECONCILED_FIELDS)
        .agg(
            bool_or("from_file").alias("in_files"),
            bool_or(~col("from_file")).alias("in_feed"),
        )
    )
    return distinct_rides.groupBy(to_date(PICKUP).alias("pickup_date")).agg(
        count_if(col("in_files") & col("in_feed")).alias("in_both"),
        count_if(~col("in_feed")).alias("only_files"),
        count_if(~col("in_files")).alias("only_feed"),
    )


def feature_drift(
    train_df: DataFrame, serving_df: DataFrame, max_miles: int = 20
) -> DataFrame:
    """Build pickup hour and distance histograms to compare a model's training and serving data."""
    input_cols = (PICKUP, "trip_distance")
    bins = _union_with_flag(
        train_df.select(*input_cols), serving_df.select(*input_cols), "is_train"
    ).select(
        "is_train",
        hour(PICKUP).alias("trip_hour"),
        whole_miles(col("trip_distance"), max_miles).alias("trip_distance"),
    )
    counts = (
        bins.dropna()
        .unpivot("is_train", ["trip_hour", "trip_distance"], "feature", "bin")
        .groupBy("feature", "bin")
        .agg(
            count_if("is_train").alias("train_trips"),
            count_if(~col("is_train")).alias("served_trips"),
        )
    )
    window = Window.partitionBy("feature")
    return counts.withColumns(
        {
            "train_share": try_divide("train_trips", F.sum("train_trips").over(window)),
            "served_share": try_divide(
                "served_trips", F.sum("served_trips").over(window)
            ),
        }
    )
