"""Apply revisions to the stored zone lookup table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, when, zeroifnull

from cabmeter.operators.joins import latest_per_key, upsert
from cabmeter.plans.conversion import import_zone_csv
from cabmeter.schemas import ZONES_SCHEMA
from cabmeter.sources.files import child
from cabmeter.sources.routed import accepted
from cabmeter.sources.snapshots import read_snapshot, write_snapshot
from cabmeter.sources.trips import read_trips, read_zones

LAST_REVISION = "last_revision"


def revise_zones(
    spark: SparkSession,
    zones_path: str,
    revision_path: str,
    trips_path: str,
    lookup_path: str,
) -> DataFrame:
    """Upsert a revision CSV into the stored lookup and return each zone's change status and pickup count.

    The lookup is initialized from ``zones_path``. If the revision repeats an id, its last line is used.
    No zones are deleted. The revision is stored with the lookup as a routed table, including invalid lines.
    """
    snapshot = read_snapshot(spark, lookup_path)
    previous_zones = snapshot.rows if snapshot else read_zones(spark, zones_path)
    _check_unique_ids(previous_zones)
    updates = accepted(
        import_zone_csv(spark, revision_path, child(lookup_path, LAST_REVISION))
    )
    merged_zones = upsert(
        previous_zones,
        latest_per_key(updates, ["locationid"], "line_no"),
        ["locationid"],
    )
    _check_unique_ids(merged_zones)
    updated_zones = write_snapshot(merged_zones, lookup_path, snapshot).rows
    return _describe_changes(
        previous_zones, updated_zones, read_trips(spark, trips_path, ["pulocationid"])
    )


def _check_unique_ids(zones: DataFrame) -> None:
    if (
        duplicate := zones.groupBy("locationid")
        .count()
        .filter(col("count") > 1)
        .first()
    ):
        raise ValueError(
            f"Location id {duplicate.locationid} occurs more than once in the zone lookup"
        )


def _describe_changes(
    previous_zones: DataFrame, updated_zones: DataFrame, trips: DataFrame
) -> DataFrame:
    attributes = struct("borough", "zone", "service_zone")
    status = (
        when(isnull("old_texts"), "added")
        .when(col("old_texts") == attributes, "kept")
        .otherwise("changed")
    )
    pickup_counts = trips.groupBy(col("pulocationid").alias("locationid")).count()
    return (
        updated_zones.join(
            previous_zones.select("locationid", attributes.alias("old_texts")),
            "locationid",
            "left",
        )
        .join(pickup_counts, "locationid", "left")
        .select(
            *ZONES_SCHEMA, status.alias("status"), zeroifnull("count").alias("pickups")
        )
    )
