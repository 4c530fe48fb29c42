"""Bundled n-grams: rows with a logical partition ID (``part``) and array columns holding one element per n-gram.

A corpus has about as many distinct n-grams as words, and shuffling one row per n-gram dominates the runtime. Spark
therefore shuffles bundles, and workers process one logical partition at a time as numpy arrays. The arrays are
passed to Spark as binary values, which it copies in bulk instead of element by element.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cabmeter.llm.support.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    sizes_to_offsets,
    concat_ranges,
)
from cabmeter.llm.support.sessions import with_early_cleanup
from cabmeter.llm.support.workers import map_short_tasks

Columns = dict[str, np.ndarray]

MAX_BUNDLE_ENTRIES = 128
PACKED_TYPE = pa.struct(dict.fromkeys(["low", "high", "wide"], pa.binary()))
PACKED_DDL = str(PACKED_TYPE)

_BATCH_BYTES = 4 * 2**20
_BLOCKS_PER_PASS, _MOST_PASSES = 12, 6
_PARTITIONS_PER_TASK = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOTS, _LOT_MIXER = 256, 157
_WIDE_SENTINEL = -(2**31)


def count_passes(num_blocks: int) -> int:
    """Return the number of passes for the largest shuffle at this input size. Only one pass is on disk at a time."""
    return min(num_blocks // _BLOCKS_PER_PASS + 1, _MOST_PASSES)


@dataclass(frozen=True)
class Share:
    """The subset of the vocabulary processed in one pass, defined as a range of hash buckets of word codes."""

    start: int
    stop: int

    @classmethod
    def split(cls, num_passes: int) -> list["Share"]:
        """Split the buckets into evenly sized shares, so that every word belongs to exactly one."""
        return [
            cls(*bounds)
            for bounds in pairwise(
                _LOTS * i // num_passes for i in range(num_passes + 1)
            )
        ]

    def holds(self, word_codes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the words that belong to this share."""
        buckets = word_codes.astype(np.uint8) * np.uint8(_LOT_MIXER)
        return (buckets >= self.start) & (buckets <= self.stop - 1)

    def of(self, df: DataFrame, column: str) -> DataFrame:
        """Filter to the rows whose word code in ``column`` belongs to this share."""
        return df.where(
            (col(column).bitwiseAND(_LOTS - 1) * _LOT_MIXER % _LOTS).between(
                self.start, self.stop - 1
            )
        )

    def overlaps(self, other: "Share") -> bool:
        """Return whether the two bucket ranges overlap."""
        return self.start < other.stop and other.start < self.stop


def configure_partitioning(
    texts_df: DataFrame, num_blocks: int
) -> tuple[DataFrame, int]:
    """Return the texts in a session tuned for their size, and the number of logical partitions per pass."""
    texts_df = with_early_cleanup(texts_df, num_blocks // count_passes(num_blocks))
    return texts_df, _PARTITIONS_PER_TASK * int(
        texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def hash_columns(columns: Columns, key_cols: Sequence[str]) -> np.ndarray:
    """Compute a 64-bit hash of the key columns. It only needs to be unique within a block or partition."""
    hashes = np.ones(len(next(iter(columns.values()))), np.uint64)
    for name in key_cols:
        hashes += columns[name].view(np.uint64)
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
        hashes *= _HASH_MULTIPLIER
    return hashes


def assign_partitions(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    """Map each hash to a partition ID."""
    return ((hashes >> 32) * num_partitions >> 32).astype(
        np.min_scalar_type(num_partitions)
    )


def take_entries(columns: Columns, indices: np.ndarray) -> Columns:
    """Select the entries at the given indices from every column."""
    return {name: values.take(indices) for name, values in columns.items()}


def factorize(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a group ID for each hash, and the index of one representative per group.

    A vectorized lookup on the low bits resolves most hashes. Only those that collide fall back to ``pd.factorize``.
    """
    indices = np.arange(len(hashes), dtype=np.min_scalar_type(len(hashes)))
    hash_table = np.empty(2 << len(hashes).bit_length(), indices.dtype)
    slots = hashes.view(np.int64) & len(hash_table) - 1
    hash_table[slots] = indices
    representatives = hash_table.take(slots).astype(np.int64)
    collisions = np.flatnonzero(hashes.take(representatives) != hashes)
    slots, _ = pd.factorize(hashes.take(collisions))
    hash_table[slots] = collisions
    representatives[collisions] = hash_table.take(slots)
    unique_indices = np.flatnonzero(representatives == indices)
    indices[unique_indices] = np.arange(len(unique_indices), dtype=indices.dtype)
    return indices.take(representatives).astype(np.int64), unique_indices


def totals(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each entry, the sum of all values with the same key, like a window sum partitioned by key."""
    group_ids, _ = pd.factorize(keys)
    return np.bincount(group_ids, values).astype(np.int64).take(group_ids)


def sum_by_key_with_inverse(
    columns: Columns, key_cols: Sequence[str]
) -> tuple[Columns, np.ndarray]:
    """Return the result of ``sum_by_key``, and the inverse indices that map each input entry to its group."""
    group_ids, unique_indices = factorize(hash_columns(columns, key_cols))
    result = {}
    for name, values in columns.items():
        if name in key_cols:
            result[name] = values.take(unique_indices)
        else:
            result[name] = np.zeros(len(unique_indices), np.int64)
            np.add.at(result[name], group_ids, values)
    return result, group_ids


def sum_by_key(columns: Columns, key_cols: Sequence[str]) -> Columns:
    """Group by the key columns and sum the remaining columns."""
    return sum_by_key_with_inverse(columns, key_cols)[0]


def bundle_schema(column_names: Iterable[str]) -> str:
    """Return the DDL schema of packed bundles with the given columns."""
    return ", ".join(["part long", *(f"{name} {PACKED_DDL}" for name in column_names)])


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
    """Pack runs of 64-bit values. Most fit in 16-bit ``low`` and (usually zero) ``high``; the rest go in ``wide``."""
    values = values.view(np.int64)
    narrow = values.astype(np.int32)
    wide_indices = np.flatnonzero((narrow != values) | (narrow == _WIDE_SENTINEL))
    narrow[wide_indices] = _WIDE_SENTINEL
    halves = [
        to_binary_array(half.astype(np.int16), offsets)
        for half in (narrow, narrow >> 16)
    ]
    wide_values = to_binary_array(
        values.take(wide_indices), np.searchsorted(wide_indices, offsets)
    )
    return pa.StructArray.from_arrays([*halves, wide_values], fields=list(PACKED_TYPE))


def unpack(runs: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack runs into int64 bit patterns and run offsets. The last offset is the total number of values."""
    (low, offsets), (high, _), (wide, _) = (
        get_bytes_and_offsets(runs.field(field.name)) for field in PACKED_TYPE
    )
    narrow = np.left_shift(high.view(np.int16), 16, dtype=np.int32)
    narrow |= low.view(np.uint16)
    values = narrow.astype(np.int64)
    if len(wide):
        values[np.flatnonzero(narrow == _WIDE_SENTINEL)] = wide.view(np.int64)
    return values, offsets // 2


def build_bundles(columns: Columns, partition_ids: np.ndarray) -> pa.RecordBatch:
    """Group entries by partition into bundles of at most ``MAX_BUNDLE_ENTRIES``."""
    indices = np.argsort(partition_ids, kind="stable")
    sizes = np.bincount(partition_ids)
    counts = -(-sizes // MAX_BUNDLE_ENTRIES)
    destinations = np.repeat(np.arange(len(sizes)), counts)
    starts = sizes_to_offsets(sizes)[destinations] + MAX_BUNDLE_ENTRIES * concat_ranges(
        np.zeros_like(counts), counts
    )
    offsets = pa.array(np.append(starts, len(partition_ids)), pa.int32())
    lists = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in take_entries(columns, indices).items()
    }
    return pa.record_batch({"part": destinations, **lists})


def pack_bundles(bundles: pa.RecordBatch) -> pa.RecordBatch:
    """Pack the list columns of bundles into the binary format passed to Spark."""
    lists = {name: bundles[name] for name in bundles.column_names if name != "part"}
    packed = {
        name: pack(column.values.to_numpy(), column.offsets.to_numpy())
        for name, column in lists.items()
    }
    return pa.record_batch({"part": bundles["part"], **packed})


def partition_into_bundles(
    columns: Columns, hashes: np.ndarray, num_partitions: int
) -> pa.RecordBatch:
    """Hash-partition entries into packed bundles."""
    return pack_bundles(
        build_bundles(columns, assign_partitions(hashes, num_partitions))
    )


def unpack_bundles(
    bundles: Iterable[pa.RecordBatch], column_names: Iterable[str]
) -> Columns:
    """Unpack the given columns and concatenate their entries across bundles."""
    if not (bundles := list(bundles)):
        return {name: np.zeros(0, np.int64) for name in column_names}
    return {
        name: unpack(pa.concat_arrays([batch[name] for batch in bundles]))[0]
        for name in column_names
    }


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of a few megabytes each."""

    def merge_buffered() -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(buffer).combine_chunks()
        return table.to_batches(
            len(table) // max(buffered_bytes // _BATCH_BYTES, 1) + 1
        )

    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.get_total_buffer_size()
        if buffered_bytes >= _BATCH_BYTES:
            yield from merge_buffered()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from merge_buffered()


def batch_to_columns(batch: pa.RecordBatch) -> Columns:
    """Convert a batch of plain numeric columns to numpy arrays."""
    return {name: batch[name].to_numpy() for name in batch.column_names}


def iter_partitions(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Return one iterator of bundles per logical partition. The input must be sorted by ``part``."""

    def slice_by_partition() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = np.flatnonzero(
                np.diff(batch["part"].to_numpy(), prepend=-1, append=-1)
            )
            yield from (batch[start:stop] for start, stop in pairwise(bounds.tolist()))

    return (
        bundles
        for _, bundles in groupby(
            slice_by_partition(), lambda batch: batch["part"][0].as_py()
        )
    )


def map_parts(
    bundles_df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Shuffle bundles by ``part`` and apply ``func`` to each logical partition."""

    def process_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for partition in iter_partitions(batches):
            yield from func(partition)

    return map_short_tasks(
        bundles_df.repartition("part").sortWithinPartitions("part"),
        process_partitions,
        schema,
    )
