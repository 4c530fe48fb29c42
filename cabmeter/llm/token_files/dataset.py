"""Read and write a corpus as a directory of token files, ordered by document id.

Each task tokenizes a range of document ids and writes its own files to any Arrow-supported filesystem. Only files
listed in the manifest belong to the dataset. The manifest is committed last, so task retries and failed jobs never
expose partial output.
"""

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from cabmeter.llm.support.arrays import to_binary_array, sizes_to_offsets
from cabmeter.llm.support.tokens import ID_TYPE, SLICE_BYTES, Vocabulary
from cabmeter.llm.support.workers import map_batches, iter_text_slices, sanitize_text
from cabmeter.llm.token_files.shard import TokenShard, encode_shard
from cabmeter.sources.files import child, exists, qualify_path
from cabmeter.sources.scratch import materialize
from cabmeter.sources.tables import write_table

TOKENS_PER_FILE = 2**23
MANIFEST = "manifest"

_WRITE_RESULT_SCHEMA = (
    "task long, number long, file string, documents long, tokens long"
)
_DOCUMENT_BATCH_SIZE = 1024


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    file_tokens: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Tokenize and write all documents. Return the manifest: ``file``, ``documents``, ``tokens``, ``first_token``.

    Files roll over at the first document boundary at or past ``file_tokens``. Documents sharing an id are ordered by
    text hash, and null ids sort last. Null or empty text is encoded as just the end-of-document token. If the
    directory already has a manifest, it is left unchanged and ``FileExistsError`` is raised.
    """
    spark = docs.sparkSession
    if exists(spark, child(path, MANIFEST)):
        raise FileExistsError(f"{path} already holds token files")
    texts_df = docs.select(col("doc_id").cast("long"), sanitize_text())
    # The hash lets rows with the same id span partitions, and avoids sampling full texts for the range bounds.
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    write_partition = partial(
        _write_files, qualify_path(spark, path), vocabulary, file_tokens
    )
    files_df = materialize(
        map_batches(sorted_df, write_partition, _WRITE_RESULT_SCHEMA), "token-files"
    )

    task_totals_df = files_df.groupBy("task").agg(F.sum("tokens").alias("own"))
    offsets_df = task_totals_df.select(
        "task", (F.sum("own").over(Window.orderBy("task")) - col("own")).alias("before")
    )
    first_token = (
        col("before")
        + F.sum("tokens").over(Window.partitionBy("task").orderBy("number"))
        - col("tokens")
    )
    manifest_df = files_df.join(offsets_df, "task").select(
        "file", "documents", "tokens", first_token.alias("first_token")
    )
    return write_table(manifest_df, child(path, MANIFEST), overwrite=False)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and token ``ids``."""
    manifest_df = spark.read.parquet(child(path, MANIFEST))
    files_df = manifest_df.repartitionByRange(
        max(1, manifest_df.count()), "first_token"
    )
    read_partition = partial(_read_files, qualify_path(spark, path))
    return map_batches(
        files_df, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, _, path = uri.partition("://")
    return FileSystem.from_uri(
        path if scheme == "file" else f"{scheme.replace('s3a', 's3')}://{path}"
    )


def _write_files(
    uri: str,
    vocabulary: Vocabulary,
    file_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, folder = _resolve_filesystem(uri)
    fs.create_dir(folder)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex[:12]
    for file_index, chunks in enumerate(
        _iter_file_batches(batches, vocabulary, file_tokens)
    ):
        token_ids, sizes, doc_ids = map(np.concatenate, zip(*chunks))
        name = f"tokens-{partition_id:06}-{file_index:04}-{attempt_id}.bin"
        with fs.open_output_stream(child(folder, name)) as stream:
            stream.write(encode_shard(token_ids, sizes_to_offsets(sizes), doc_ids))
        entry = {
            "task": partition_id,
            "number": file_index,
            "file": name,
            "documents": len(sizes),
            "tokens": len(token_ids),
        }
        yield pa.RecordBatch.from_pylist([entry])


def _iter_file_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, file_tokens: int
) -> Iterator[list[tuple]]:
    """Yield a list of (token ids, document lengths, non-null document ids) chunks for each output file."""
    chunks, remaining_tokens = [], file_tokens
    for batch in iter_text_slices(batches, SLICE_BYTES):
        token_ids, offsets = vocabulary.encode(batch["text"])
        start = 0
        while start < len(batch):
            stop = min(
                int(
                    np.searchsorted(offsets, offsets[start] + max(remaining_tokens, 1))
                ),
                len(batch),
            )
            doc_ids = batch["doc_id"][start:stop].drop_null().to_numpy()
            chunks.append(
                (
                    token_ids[offsets[start] : offsets[stop]],
                    np.diff(offsets[start : stop + 1]),
                    doc_ids,
                )
            )
            remaining_tokens = remaining_tokens - (offsets[stop] - offsets[start])
            start = stop
            if remaining_tokens <= 0:
                yield chunks
                chunks, remaining_tokens = [], file_tokens
    if chunks:
        yield chunks


def _read_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = _resolve_filesystem(uri)
    for entry in (row for batch in batches for row in batch.to_pylist()):
        with fs.open_input_file(child(folder, entry["file"])) as stream:
            shard = TokenShard.read(stream.read(), verify=True)
        for start in range(0, len(shard), _DOCUMENT_BATCH_SIZE):
            stop = min(start + _DOCUMENT_BATCH_SIZE, len(shard))
            offsets = shard.boundaries.select(start, stop + 1).astype(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard.doc_ids(start, stop), pa.int64()),
                    "start": entry["first_token"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(
                        shard.ids[offsets[0] : offsets[-1]].astype(ID_TYPE),
                        offsets - offsets[0],
                    ),
                }
            )
