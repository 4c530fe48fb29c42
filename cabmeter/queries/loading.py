"""Reading, converting and maintaining the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from cabmeter.operators.parsing import flag_duplicate_ids
from cabmeter.operators.quality import summarize_file_coverage
from cabmeter.plans import conversion, monthly_table
from cabmeter.plans.daily_counts import update_daily_counts
from cabmeter.plans.zone_lookup import revise_zones
from cabmeter.queries.folder import table_path
from cabmeter.queries.sql_parts import CLEAN_TRIPS, CSV_TRIPS, TRIP_FIELD_LIST
from cabmeter.schemas import PICKUP
from cabmeter.sources.routed import accepted
from cabmeter.sources.scratch import create_scratch_folder
from cabmeter.sources.trips import read_trips


def load_monthly_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trips as monthly files, read them as one table, and count each file's late and misdated rows."""
    output_dir = create_scratch_folder(spark, "monthly-files")
    conversion.store_by_month(spark, table_path(data_dir, "trips"), output_dir)
    return summarize_file_coverage(read_trips(spark, output_dir, [PICKUP]))


LOAD_MONTHLY_TRIP_FILES_SQL = """
SELECT file_month, count(*) AS trips,
       count(*) FILTER (date_diff('month', file_month, tpep_pickup_datetime) = 0) AS in_month,
       count(*) FILTER (date_diff('month', file_month, tpep_pickup_datetime) < 0) AS before_month,
       count(*) FILTER (date_diff('month', file_month, tpep_pickup_datetime) > 0) AS after_month,
       count(*) - count(tpep_pickup_datetime) AS no_pickup,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM trips GROUP BY ALL
"""


def export_monthly_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each month's trips as CSV and read the files back."""
    return conversion.export_csv(
        spark, table_path(data_dir, "trips"), create_scratch_folder(spark, "csv-export")
    )


EXPORT_MONTHLY_CSV_SQL = """
SELECT * REPLACE (
    date_trunc('second', tpep_pickup_datetime) AS tpep_pickup_datetime,
    date_trunc('second', tpep_dropoff_datetime) AS tpep_dropoff_datetime,
    nullif(store_and_fwd_flag, '') AS store_and_fwd_flag
) FROM trips
"""


def read_trip_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read trip CSV files, with or without an index column, into one typed table. Invalid lines are quarantined."""
    csv_lines_path = table_path(data_dir, "trip_csv_lines")
    return accepted(
        conversion.import_trip_csv(
            spark, csv_lines_path, create_scratch_folder(spark, "trip-csv")
        )
    )


READ_TRIP_CSV_FILES_SQL = (
    f"SELECT file_name, line_no, {TRIP_FIELD_LIST} FROM {CSV_TRIPS}"
)


def read_zone_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid records from a zone CSV file and flag duplicate ids. Invalid lines are quarantined."""
    csv_lines_path = table_path(data_dir, "zone_csv_lines")
    return flag_duplicate_ids(
        accepted(
            conversion.import_zone_csv(
                spark, csv_lines_path, create_scratch_folder(spark, "zone-csv")
            )
        )
    )


READ_ZONE_CSV_SQL = """
WITH cut AS (
    SELECT line_no, line_text, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields
    FROM zone_csv_lines WHERE line_no > 1
), unquoted AS (
    SELECT line_no, [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '') FOR f IN fields] AS texts
    FROM cut WHERE len(fields) = 4 AND array_to_string(fields, ',') = line_text
)
SELECT line_no, texts[1]::BIGINT AS locationid, texts[2] AS borough, texts[3] AS zone, texts[4] AS service_zone,
       count(*) OVER (PARTITION BY texts[1]::BIGINT) > 1 AS repeated_id
FROM unquoted WHERE regexp_full_match(texts[1], '[0-9]{1,18}')
"""


def apply_zone_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the revision file into the zone lookup and return each zone's change status and pickup count."""
    zones_path, revision_path, trips_path = (
        table_path(data_dir, name) for name in ("zones", "zone_csv_lines", "trips")
    )
    return revise_zones(
        spark,
        zones_path,
        revision_path,
        trips_path,
        create_scratch_folder(spark, "zone-lookup"),
    )


APPLY_ZONE_REVISION_SQL = f"""
WITH revised AS (
    SELECT DISTINCT ON (locationid) locationid, borough, zone, service_zone
    FROM ({READ_ZONE_CSV_SQL}) ORDER BY locationid, line_no DESC
), merged AS (
    FROM revised UNION ALL FROM zones ANTI JOIN revised USING (locationid)
)
SELECT *,
       CASE WHEN locationid NOT IN (SELECT locationid FROM zones) THEN 'added'
            WHEN locationid IN (SELECT locationid FROM (FROM merged EXCEPT FROM zones)) THEN 'changed'
            ELSE 'kept' END AS status,
       (SELECT count(*) FROM trips WHERE pulocationid = locationid) AS pickups
FROM merged
"""


def reload_delivered_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the trips by month, apply the later deliveries, and return the table with each row's edition."""
    monthly_table_path = create_scratch_folder(spark, "trip-table")
    monthly_table.load_first_editions(
        spark, table_path(data_dir, "trips"), monthly_table_path
    )
    return monthly_table.load_deliveries(
        spark, table_path(data_dir, "trip_deliveries"), monthly_table_path
    )


RELOAD_DELIVERED_MONTHS_SQL = """
SELECT * EXCLUDE (arrival)
FROM (SELECT *, 1 AS edition, 1 AS arrival FROM trips UNION ALL SELECT *, 2 FROM trip_deliveries)
QUALIFY rank() OVER (PARTITION BY file_month ORDER BY edition DESC, arrival) = 1
"""


def upsert_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert clean trip counts and revenue per day and pickup location into a summary table, one file at a time."""
    return update_daily_counts(
        spark,
        table_path(data_dir, "trips"),
        create_scratch_folder(spark, "daily-counts"),
    )


UPSERT_DAILY_COUNTS_SQL = f"""
SELECT pickup_date, pulocationid, count(*) AS trips, sum(total_amount) AS revenue, max(file_month) AS last_file_month
FROM {CLEAN_TRIPS} GROUP BY ALL
"""
