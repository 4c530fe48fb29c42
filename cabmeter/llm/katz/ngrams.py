"""Extract n-grams from texts, with one code column per word. Short codes are positive and hashes are negative."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, rint

from cabmeter.llm.katz.bundles import PACKED_DDL, Columns, pack, take_entries, unpack
from cabmeter.llm.katz.words import START
from cabmeter.llm.support.arrays import sizes_to_offsets, concat_ranges
from cabmeter.llm.support.workers import extend_schema, map_batches, iter_text_slices

# The amount of text that a worker processes at once.
BLOCK_BYTES = 6 * 2**20

_CHUNK_CODES = 512
_COARSE, _FINE = 2.0**26, 2.0**30


def word_columns(order: int) -> list[str]:
    """Return the column names of an n-gram's words, from first to last."""
    return [f"w{position}" for position in range(1, order + 1)]


def count_blocks(texts_df: DataFrame, block_bytes: int) -> int:
    """Estimate the number of blocks the texts fill, with a minimum of one."""
    return (
        texts_df.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    ) // block_bytes + 1


def encode_texts(
    texts_df: DataFrame, codebook: Broadcast, block_bytes: int
) -> DataFrame:
    """Replace the ``text`` column with packed ``codes``. Already encoded input is returned unchanged."""
    if "codes" in texts_df.columns:
        return texts_df

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_slices(batches, block_bytes):
            yield block.append_column(
                "codes", pack(*get_block_codes(block, codebook))
            ).drop_columns("text")

    return map_batches(
        texts_df, encode, extend_schema(texts_df.drop("text"), f"codes {PACKED_DDL}")
    )


def get_block_codes(
    block: pa.RecordBatch, codebook: Broadcast
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's concatenated codes and per-text offsets. The last offset is the total number of codes."""
    codes = codebook.value.encode(block["text"]).view(np.int64)
    return codes, np.append(np.flatnonzero(codes == START), len(codes))


def pack_code_slices(
    codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.StructArray:
    """Pack the slices of ``codes`` defined by ``starts`` and ``sizes``."""
    return pack(codes.take(concat_ranges(starts, sizes)), sizes_to_offsets(sizes))


def split_overlapping_chunks(
    codes: np.ndarray, offsets: np.ndarray, order: int
) -> pa.ListArray:
    """Split each text into short chunks that overlap so that every n-gram of the given order is in exactly one."""
    counts = -(-np.diff(offsets) // _CHUNK_CODES)
    starts = np.repeat(offsets[:-1], counts) + _CHUNK_CODES * concat_ranges(
        np.zeros_like(counts), counts
    )
    sizes = np.minimum(
        np.repeat(offsets[1:], counts) - starts, _CHUNK_CODES + order - 1
    )
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(counts), pa.int32()),
        pack_code_slices(codes, starts, sizes),
    )


def extract_ngrams(
    block: pa.RecordBatch,
    order: int,
    predicate: Callable[[Columns], np.ndarray] | None = None,
) -> Columns:
    """Extract the n-grams within each encoded text that match ``predicate``, with the text's ``row`` ID if present."""
    codes, offsets = unpack(block["codes"])
    num_windows = max(len(codes) - order + 1, 0)
    grams = {
        name: codes[position : position + num_windows]
        for position, name in enumerate(word_columns(order))
    }
    mask = predicate(grams) if predicate else np.ones(num_windows, bool)
    boundary_crossings = (offsets[1:, None] - np.arange(1, order)).ravel()
    mask[
        boundary_crossings[
            (boundary_crossings >= 0) & (boundary_crossings < num_windows)
        ]
    ] = False
    if order == 1:
        mask &= codes != START
    indices = np.flatnonzero(mask)
    grams = take_entries(grams, indices)
    if "row" in block.column_names:
        grams["row"] = np.repeat(
            block["row"].to_numpy(), np.diff(np.searchsorted(indices, offsets))
        )
    return grams


def locate_ngrams(
    texts_df: DataFrame,
    codebook: Broadcast,
    order: int,
    block_bytes: int,
    predicate: Callable[[Columns], np.ndarray] | None = None,
) -> DataFrame:
    """Build a per-block inverted index of n-grams matching ``predicate``. ``rows`` has a ``row`` ID per occurrence."""
    word_cols = word_columns(order)

    def build_index(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            groups = pa.table(extract_ngrams(block, order, predicate)).group_by(
                word_cols, use_threads=False
            )
            yield from groups.aggregate([("row", "list")]).rename_columns(
                [*word_cols, "rows"]
            ).to_batches()

    codes_df = encode_texts(texts_df, codebook, block_bytes).select("row", "codes")
    return map_batches(codes_df, build_index, ngram_schema(order, "rows array<long>"))


def ngram_schema(order: int, values_ddl: str) -> str:
    """Return a DDL schema with an n-gram's word columns followed by the columns in ``values_ddl``."""
    return ", ".join(
        [*(f"{name} long not null" for name in word_columns(order)), values_ddl]
    )


def stable_sum(values: Column) -> Column:
    """Sum values as coarse and fine fixed-point integers, so the result is independent of row order."""
    coarse = (values * _COARSE).cast("long")
    return from_fixed_point(
        F.sum(coarse), F.sum(rint((values * _COARSE - coarse) * _FINE).cast("long"))
    )


def to_fixed_point(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split values into coarse and fine fixed-point components, which sum identically in any order."""
    scaled = values * _COARSE
    coarse = scaled.astype(np.int64)
    return coarse, np.rint((scaled - coarse) * _FINE).astype(np.int64)


def from_fixed_point(
    coarse: Column | np.ndarray, fine: Column | np.ndarray
) -> Column | np.ndarray:
    """Convert fixed-point components, or their sums, back to floating point."""
    return (coarse + fine / _FINE) / _COARSE
