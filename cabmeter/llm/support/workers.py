"""Helpers for running Python on executors, in text batches sized to fit in worker memory."""

import ctypes
import gc
import io
import platform
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType

from cabmeter.sources.files import child, write_bytes
from cabmeter.sources.scratch import create_scratch_folder

# Per-row overhead added to the text size, so that slices of empty texts stay bounded.
_ROW_BYTES = 256

# glibc mallopt options: how much freed memory to retain, and the allocation size at which mmap is used instead.
_M_TRIM_THRESHOLD, _M_MMAP_THRESHOLD = -1, -3
_KEPT_BYTES = 96 * 2**20
_LARGE_ARRAY_BYTES = 32 * 2**20

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so it doesn't need to be installed there."""
    if spark.sparkContext in _shipped_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(resources.files("cabmeter"), "cabmeter"):
            archive.writestr(name, source)
    folder = create_scratch_folder(spark, "code")
    path = child(folder, f"{folder.rpartition('/')[2]}.zip")
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def sanitize_text(col_name: str = "text") -> Column:
    """Return a text column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit(""))).alias(
        col_name
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets, end_offsets[start] - sizes[start] + limit, side="right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``max_bytes`` in their ``text`` column."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES, max_bytes
        ):
            yield batch[row_slice]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply a function from this package with ``mapInArrow``.

    Workers are reused across tasks, and Arrow and NumPy each retain their peak allocation. Unused memory is
    released after every task so that the peaks of different operators don't accumulate.
    """

    def run_with_cleanup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _freeze_gc()
        yield from func(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    ship_library(df.sparkSession)
    return df.mapInArrow(run_with_cleanup, schema)


def map_short_tasks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Variant of ``map_batches`` for a long sequence of short tasks with similar memory needs.

    Allocating from the OS would take up much of their runtime, so each task reuses the memory that NumPy freed in
    the previous one. The next ``map_batches`` task releases it.
    """

    def run_with_memory_reuse(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _freeze_gc()
        _tune_malloc()
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    ship_library(df.sparkSession)
    return df.mapInArrow(run_with_memory_reuse, schema)


@cache
def _tune_malloc() -> None:
    """Configure the allocator to retain some freed memory for reuse. Runs once per worker; glibc only."""
    if platform.libc_ver()[0] == "glibc":
        libc = ctypes.CDLL(None)
        libc.mallopt(_M_MMAP_THRESHOLD, _LARGE_ARRAY_BYTES)
        libc.mallopt(_M_TRIM_THRESHOLD, _KEPT_BYTES)


@cache
def _freeze_gc() -> None:
    """Exclude loaded modules from the full garbage collection that follows each task. Runs once per worker."""
    gc.collect()
    gc.freeze()


def extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    """Return the schema of ``df``, made nullable, with the columns in ``columns_ddl`` appended."""
    return StructType([*df.schema.toNullable(), *StructType.fromDDL(columns_ddl)])


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], dict], columns_ddl: str, max_bytes: int
) -> DataFrame:
    """Replace ``text`` with the columns in ``columns_ddl``, which ``func`` computes for each slice of texts."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, max_bytes):
            passthrough_cols = {
                name: batch[name] for name in batch.column_names if name != "text"
            }
            yield pa.record_batch(passthrough_cols | func(batch["text"]))

    return map_batches(
        df.withColumn("text", sanitize_text()),
        process_batches,
        extend_schema(df.drop("text"), columns_ddl),
    )
