"""Helpers for filtering documents by an operator's per-document decisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct, xxhash64

from cabmeter.operators.joins import broadcast_if_small
from cabmeter.sources.scratch import materialize


def row_key() -> Column:
    """Build a composite key that distinguishes documents with null or duplicate ids. Keys sort by id, nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id").alias("id"),
        xxhash64("text").alias("hash"),
    )


def with_row_key(docs: DataFrame) -> DataFrame:
    """Replace ``doc_id`` with ``row_key`` so that operators propagate the key to their decisions."""
    return docs.withColumn("doc_id", row_key())


def exclude_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop documents whose key is a ``doc_id`` in ``decisions``. No text is shuffled if the keys fit in a broadcast."""
    return _join_decisions(docs, decisions, "left_anti")


def among(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Keep documents whose key is a ``doc_id`` in ``decisions``, the complement of ``exclude_documents``."""
    return _join_decisions(docs, decisions, "left_semi")


def _join_decisions(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    keys = materialize(
        decisions.select(col("doc_id").alias("decided")).distinct(), "decisions"
    )
    return docs.join(broadcast_if_small(keys), row_key() == keys["decided"], how)
