"""Data quality queries: invalid timestamps, outliers, unknown codes, duplicates, reversals and feed gaps."""

from pyspark.sql import DataFrame, SparkSession

from cabmeter.operators import quality
from cabmeter.operators.features import PRICE_FIELDS, price_rows
from cabmeter.operators.parsing import parse_trip_messages
from cabmeter.plans.conversion import separate_rejects
from cabmeter.queries.folder import load_messages, table_path, load_trips, load_zones
from cabmeter.queries.sql_parts import (
    ZONE_JOINS,
    IS_PRICE_ROW,
    PROFILE_FILTERS,
    MESSAGE_TRIPS,
    PRICEABLE_MESSAGES,
    RULES,
    TRIP_FIELD_LIST,
)
from cabmeter.sources.routed import quarantined
from cabmeter.sources.scratch import create_scratch_folder
from cabmeter.sources.sizing import create_small_partition_session


def _load_trips_for_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw trips in a small-partition session, for jobs that group by ride."""
    return load_trips(
        create_small_partition_session(spark, table_path(data_dir, "trips")), data_dir
    )


def early_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips dated before the dataset's year, which suggest incorrect meter clocks."""
    return quality.pickups_before_year(load_trips(spark, data_dir))


EARLY_PICKUPS_SQL = """
SELECT tpep_pickup_datetime::DATE AS pickup_date, hour(tpep_pickup_datetime)::INT AS pickup_time
FROM trips WHERE pickup_date < DATE '2020-12-31'
"""


def costliest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 trips by total amount, with zone names, for manual outlier review."""
    return quality.highest_charges(
        load_trips(spark, data_dir), load_zones(spark, data_dir)
    )


COSTLIEST_TRIPS_SQL = f"""
SELECT row_number() OVER (
           ORDER BY total_amount DESC, tpep_pickup_datetime, trip_distance, pulocationid, dolocationid
       )::INT AS place,
       total_amount, tpep_pickup_datetime, trip_distance, pickup.zone AS pickup_zone, dropoff.zone AS dropoff_zone
FROM trips {ZONE_JOINS}
WHERE total_amount IS NOT NULL
QUALIFY place <= 20
"""


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean and rejected trips separately, and return the rejected trips with the rules they fail."""
    return quarantined(
        separate_rejects(
            spark,
            table_path(data_dir, "trips"),
            create_scratch_folder(spark, "rejects"),
        )
    )


_FAILED_RULES = ", ".join(
    f"CASE WHEN ({condition}) IS NOT TRUE THEN '{rule}' END"
    for rule, (_, condition) in RULES["analysis"].items()
)
QUARANTINE_REJECTED_TRIPS_SQL = f"SELECT *, concat_ws(',', {_FAILED_RULES}) AS reasons FROM trips WHERE reasons <> ''"


def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return location IDs missing from the zone lookup and unmapped payment codes, with affected trip counts."""
    return quality.find_unknown_codes(
        load_trips(spark, data_dir), load_zones(spark, data_dir)
    )


UNKNOWN_CODES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {name}::BIGINT AS code, count(*) AS trips,
            count(*) FILTER ({PROFILE_FILTERS["analysis"]}) AS clean_trips
        FROM trips WHERE ({name} IN ({valid_codes})) IS NOT TRUE GROUP BY ALL"""
    for name, valid_codes in (
        ("pulocationid", "SELECT locationid FROM zones"),
        ("dolocationid", "SELECT locationid FROM zones"),
        ("payment_type", "1, 2, 3, 4, 5, 6"),
    )
)


def repeated_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate records, within or across files, that inflate trip counts."""
    return quality.find_duplicate_records(_load_trips_for_matching(spark, data_dir))


REPEATED_TRIP_RECORDS_SQL = f"""
SELECT {TRIP_FIELD_LIST}, count(*) AS copies,
       min(file_month) AS first_file_month, max(file_month) AS last_file_month
FROM trips GROUP BY ALL HAVING copies > 1
"""


def reversed_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match negative-amount records to the charges they reverse, which cleaning alone would keep as revenue."""
    return quality.match_reversals(_load_trips_for_matching(spark, data_dir))


REVERSED_CHARGES_SQL = """
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
       abs(total_amount) AS amount, count(*) FILTER (total_amount > 0) AS charges,
       count(*) FILTER (total_amount < 0) AS reversals, least(charges, reversals) AS cancelled
FROM trips GROUP BY 1, 2, 3, 4, 5, 6 HAVING reversals > 0
"""


def net_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue, both as recorded and net of duplicates and reversed charges."""
    return quality.net_revenue(_load_trips_for_matching(spark, data_dir))


NET_DAILY_REVENUE_SQL = f"""
WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY {TRIP_FIELD_LIST}) > 1 AS is_copy,
           (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid) AS ride
    FROM trips
), matched AS (
    SELECT *, row_number() OVER (PARTITION BY ride, total_amount, is_copy)
              <= count(*) FILTER (total_amount < 0) OVER (PARTITION BY ride, abs(total_amount), is_copy) AS is_reversed
    FROM marked
)
SELECT tpep_pickup_datetime::DATE AS pickup_date, sum(total_amount) AS recorded_revenue,
       sum(if(is_copy, total_amount, 0)) AS repeated_revenue,
       sum(if(NOT is_copy AND is_reversed, total_amount, 0)) AS reversed_revenue,
       sum(if(NOT is_copy AND NOT is_reversed, total_amount, 0)) AS net_revenue
FROM matched WHERE total_amount > 0 GROUP BY ALL
"""


def unbalanced_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals that differ from the sum of their fare components, by file month and vendor."""
    return quality.compare_totals_to_components(load_trips(spark, data_dir))


UNBALANCED_TOTALS_SQL = """
SELECT file_month, vendorid, count(*) AS trips, count(*) FILTER (gap > 0.005) AS above_parts,
       count(*) FILTER (gap < -0.005) AS below_parts, sum(if(abs(gap) > 0.005, gap, 0)) AS unexplained_amount
FROM (
    SELECT *, total_amount - list_sum([0, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
                                       improvement_surcharge, congestion_surcharge]) AS gap
    FROM trips
)
GROUP BY ALL
"""


def feed_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile rides in the live feed against the monthly files, by pickup date."""
    spark = create_small_partition_session(
        spark, table_path(data_dir, "trips"), table_path(data_dir, "trip_messages")
    )
    feed_df = parse_trip_messages(
        load_messages(spark, data_dir), quality.RECONCILED_FIELDS
    )
    return quality.reconcile(load_trips(spark, data_dir), feed_df)


FEED_FILE_RECONCILIATION_SQL = f"""
WITH files AS (SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, total_amount FROM trips),
     feed AS (SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, total_amount FROM {MESSAGE_TRIPS})
SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*) FILTER (side = 'both') AS in_both,
       count(*) FILTER (side = 'files') AS only_files, count(*) FILTER (side = 'feed') AS only_feed
FROM (
    SELECT *, 'both' AS side FROM (FROM files INTERSECT FROM feed)
    UNION ALL SELECT *, 'files' FROM (FROM files EXCEPT FROM feed)
    UNION ALL SELECT *, 'feed' FROM (FROM feed EXCEPT FROM files)
)
WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL
"""


def training_serving_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pickup hour and distance distributions between the price model's training and serving data."""
    serving_df = parse_trip_messages(load_messages(spark, data_dir), PRICE_FIELDS)
    return quality.feature_drift(price_rows(load_trips(spark, data_dir)), serving_df)


TRAINING_SERVING_DRIFT_SQL = f"""
WITH sides AS (
    SELECT true AS is_train, tpep_pickup_datetime, trip_distance FROM trips WHERE {IS_PRICE_ROW}
    UNION ALL SELECT false, pickup_ts, trip_distance FROM {PRICEABLE_MESSAGES}
), bins AS (
    SELECT is_train, 'trip_hour' AS feature, hour(tpep_pickup_datetime)::INT AS bin FROM sides
    UNION ALL SELECT is_train, 'trip_distance', greatest(-1, least(20, floor(trip_distance)))::INT FROM sides
)
SELECT *, train_trips / nullif(sum(train_trips) OVER (PARTITION BY feature), 0) AS train_share,
       served_trips / nullif(sum(served_trips) OVER (PARTITION BY feature), 0) AS served_share
FROM (SELECT feature, bin, count(*) FILTER (is_train) AS train_trips, count(*) FILTER (NOT is_train) AS served_trips
      FROM bins GROUP BY ALL)
"""
