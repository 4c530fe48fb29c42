"""Split documents into chunks and assign each chunk a position in a training sequence."""

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cabmeter.llm.packing.plan import Pattern, plan_sequences
from cabmeter.llm.support.arrays import to_binary_array, concat_ranges
from cabmeter.llm.support.ranks import shuffled_ranks, pack_row_struct
from cabmeter.llm.support.tokens import SLICE_BYTES, Vocabulary
from cabmeter.llm.support.workers import (
    extend_schema,
    map_batches,
    iter_text_slices,
    sanitize_text,
)
from cabmeter.operators.joins import broadcast_if_small
from cabmeter.sources.scratch import materialize
from cabmeter.sources.tables import create_local_dataframe

CAPACITY = 1024

_PLACEMENT_SCHEMA = "length long, first_rank long, end_rank long, each long, first_sequence long, first_offset long"


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per chunk with ``doc_id``, ``piece`` (0-based), ``start`` in the document, ``length`` and ``ids``.

    Only documents longer than ``capacity`` tokens are split. The first chunk holds the remainder and the rest are full.
    A null or empty text produces one chunk containing only the end token.
    """
    if capacity < 1:
        raise ValueError("A sequence holds at least one token")

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, SLICE_BYTES):
            ids, offsets = vocabulary.encode(batch["text"])
            doc_lengths = np.diff(offsets)
            chunk_counts = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
            chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            starts = (
                doc_lengths[doc_indices]
                - (chunk_counts[doc_indices] - chunk_indices) * capacity
            ).clip(min=0)
            bounds = np.append(offsets[doc_indices] + starts, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": starts,
                    "length": np.diff(bounds),
                    "ids": to_binary_array(ids, bounds),
                }
            )

    schema = extend_schema(
        docs.select("doc_id"), "piece int, start long, length long, ids binary"
    )
    return map_batches(docs.select("doc_id", sanitize_text()), chunk_batches, schema)


def pack_chunks(
    chunks: DataFrame, capacity: int = CAPACITY, seed: int = 0
) -> DataFrame:
    """Add contiguous, 0-based ``sequence_id`` and ``offset`` columns to rows with ``doc_id``, ``piece`` and ``length``.

    Only the chunk count per length is collected to the driver. Chunks of each length are ranked in a seeded random
    order and joined to the packing plan on length and rank. Duplicate rows each get their own position, and other
    columns are preserved. Raises ``ValueError`` if a length is null or outside the range 1 to ``capacity``.
    """
    staged_df = materialize(chunks, "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(staged_df.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces don't have a length from 1 to {capacity}"
        )
    placements = list(_iter_placements(plan_sequences(length_counts, capacity)))
    plan_df = broadcast_if_small(
        create_local_dataframe(chunks.sparkSession, placements, _PLACEMENT_SCHEMA),
        known_rows=len(placements),
    )

    keyed_df = staged_df.select(
        pack_row_struct(staged_df, "sequence_id", "offset"),
        col("length").alias("group"),
        xxhash64(lit(seed), "doc_id", "piece").alias("draw"),
    )
    ranked_df = shuffled_ranks(keyed_df, sum(length_counts.values()))
    return ranked_df.join(
        plan_df, expr("group = length AND rank >= first_rank AND rank < end_rank")
    ).selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV each AS sequence_id",
        "first_offset + (rank - first_rank) % each * length AS offset",
    )


def _iter_placements(patterns: Iterable[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield one row per distinct length in each pattern, mapping a range of ranks to sequence positions."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for lengths, repeats in patterns:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            yield length, next_rank[length], next_rank[
                length
            ] + per_sequence * repeats, per_sequence, sequence_id, offset
            next_rank[length] += per_sequence * repeats
            offset += per_sequence * length
        sequence_id += repeats


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``n_tokens``, ``ids`` and per-chunk ``doc_ids`` and ``lengths``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    grouped_df = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    return grouped_df.select(
        "sequence_id",
        "n_tokens",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )
