"""Tables that store both accepted and quarantined rows.

A routed table is partitioned into ``outcome=accepted`` and ``outcome=quarantined``. Both partitions are written
in a single pass and commit, so every input row lands in exactly one of them, even after a failure.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

OUTCOME = "outcome"
ACCEPTED = "accepted"
QUARANTINED = "quarantined"

_REJECTION_COLUMN = "rejection"


def build_outcome_column(is_accepted: Column) -> Column:
    """Build the partition column of a routed table."""
    return when(is_accepted, ACCEPTED).otherwise(QUARANTINED).alias(OUTCOME)


def route_rows(
    df: DataFrame,
    output_columns: Iterable[str],
    evidence: Iterable[str],
    *shared_columns: Column,
) -> DataFrame:
    """Route rows by their ``reason`` column, which is null for valid rows.

    Valid rows keep ``output_columns``. Quarantined rows keep their rejection reason and the ``evidence`` columns.
    ``shared_columns`` are added to both.
    """
    is_valid = col("reason").isNull()
    return df.select(
        *(when(is_valid, col(name)).alias(name) for name in output_columns),
        when(~is_valid, struct(*evidence, "reason")).alias(_REJECTION_COLUMN),
        *shared_columns,
        build_outcome_column(is_valid),
    )


def filter_by_outcome(routed_df: DataFrame, outcome: str) -> DataFrame:
    """Filter a routed table to one outcome. For a stored table, partition pruning skips the other outcome's files."""
    return routed_df.filter(col(OUTCOME) == outcome)


def accepted(routed_df: DataFrame) -> DataFrame:
    """Return the accepted rows of a routed table."""
    return filter_by_outcome(routed_df, ACCEPTED).drop(OUTCOME, _REJECTION_COLUMN)


def quarantined(routed_df: DataFrame) -> DataFrame:
    """Return the quarantined rows of a routed table with their rejection reasons."""
    quarantined_df = filter_by_outcome(routed_df, QUARANTINED).drop(OUTCOME)
    return (
        quarantined_df.select(f"{_REJECTION_COLUMN}.*")
        if _REJECTION_COLUMN in quarantined_df.columns
        else quarantined_df
    )
