"""Reprocess quarantined messages and accept those that can be repaired.

Accepted and quarantined messages are partitions of one table, so a single commit moves a message between them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, isnull, lit, struct, when

from cabmeter.functions.trip_lines import normalize_line
from cabmeter.schemas import MESSAGES_SCHEMA
from cabmeter.sources.routed import OUTCOME, QUARANTINED, build_outcome_column
from cabmeter.sources.scratch import materialize
from cabmeter.sources.snapshots import Snapshot, read_snapshot, overwrite_partitions
from cabmeter.sources.tables import read_table
from cabmeter.streaming.pricing import validate_messages


def sort_messages(
    spark: SparkSession, messages_path: str, table_path: str
) -> DataFrame:
    """Validate messages and write a routed table, quarantining those that can't be priced with a rejection reason."""
    snapshot = read_snapshot(spark, table_path)
    validated = validate_messages(read_table(spark, messages_path, MESSAGES_SCHEMA))
    return _commit_messages(
        validated,
        table_path,
        snapshot,
        replaced=list(snapshot.parts) if snapshot else [],
    ).rows


def recover_messages(spark: SparkSession, table_path: str) -> DataFrame:
    """Repair a routed table's quarantined messages and accept those that pass validation, preserving their IDs.

    Returns every retried message with a ``recovered`` flag and, if recovered, its ``trip_line``. The rest keep their
    payload and reason. Previously accepted messages aren't read or rewritten, and a rerun recovers nothing more.
    """
    snapshot = read_snapshot(spark, table_path)
    if snapshot is None:
        raise FileNotFoundError(f"{table_path} holds no sorted messages")
    quarantined = snapshot.rows_of([QUARANTINED]).withColumns(
        {
            "original": struct("payload", "reason"),
            "trip_line": normalize_line(col("payload")),
        }
    )
    is_recovered = isnull("reason")
    revalidated = validate_messages(
        quarantined.drop("reason").withColumn(
            "payload", concat("trip_line", lit("\r\n"))
        )
    )
    result_columns = {
        "recovered": is_recovered,
        "trip_line": when(is_recovered, col("trip_line")),
        "payload": when(is_recovered, col("trip_line")).otherwise(
            col("original.payload")
        ),
        "reason": when(~is_recovered, col("original.reason")),
    }
    passthrough_columns = [
        name for name in MESSAGES_SCHEMA if name not in result_columns
    ]
    results = materialize(
        revalidated.withColumns(result_columns).select(
            *passthrough_columns, *result_columns
        ),
        "mended",
    )
    _commit_messages(results, table_path, snapshot, replaced=[QUARANTINED])
    return results.select("message_id", "sent_at", "recovered", "trip_line")


def _commit_messages(
    validated: DataFrame, path: str, snapshot: Snapshot | None, replaced: list[str]
) -> Snapshot:
    """Write quarantined messages to a single partition and accepted messages to a new partition per commit."""
    is_valid = isnull("reason")
    partition_key = concat_ws(
        "-", OUTCOME, when(is_valid, snapshot.version + 1 if snapshot else 0)
    )
    return overwrite_partitions(
        validated.select(*MESSAGES_SCHEMA, "reason", build_outcome_column(is_valid)),
        partition_key,
        path,
        snapshot,
        replaced,
    )
