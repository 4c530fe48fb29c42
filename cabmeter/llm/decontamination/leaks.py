"""Detect and remove documents that contain benchmark passages."""

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, length, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from cabmeter.llm.decontamination.qgrams import MatchRule, PassageIndex
from cabmeter.llm.support.selection import with_row_key, exclude_documents
from cabmeter.llm.support.workers import (
    extend_schema,
    map_batches,
    iter_text_slices,
    sanitize_text,
)
from cabmeter.sources.scratch import materialize

# An index uses about 8 bytes per character, plus up to 40 MB for its hash table.
MAX_INDEX_CHARS = 1_000_000

_SLICE_BYTES = 2**20
_LANES = 1024


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    max_index_chars: int = MAX_INDEX_CHARS,
) -> DataFrame:
    """Return one row for each (document, benchmark item) pair that shares a passage.

    The columns are ``doc_id``, ``item_id``, ``start`` and ``end`` (zero-based character offsets of the leak, end
    exclusive) and ``edits`` (edit distance of the best-matching passage). Null and empty texts on either side never
    match. Benchmark items are deduplicated; duplicate documents are reported separately.

    The corpus is never shuffled. The benchmark is broadcast sequentially in chunks of about ``max_index_chars``
    characters, and each chunk requires one scan of the corpus.
    """
    texts = docs.select("doc_id", sanitize_text())
    match_schema = extend_schema(
        benchmark.select("item_id"), "start long, end long, edits long"
    )
    schema = StructType([texts.schema["doc_id"], *match_schema])
    leak_dfs = []
    for chunk in _iter_benchmark_chunks(benchmark, max_index_chars):
        index = PassageIndex(chunk["text"].to_pylist(), rule)
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            (index, chunk["item_id"].combine_chunks())
        )
        leak_dfs.append(
            materialize(
                map_batches(texts, partial(_search, broadcast_index), schema), "leaks"
            )
        )
        broadcast_index.destroy()
    return reduce(DataFrame.union, leak_dfs)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop documents that contain a benchmark passage, preserving all columns."""
    return exclude_documents(docs, find_leaks(with_row_key(docs), benchmark, rule))


def _iter_benchmark_chunks(
    benchmark: DataFrame, max_index_chars: int
) -> Iterator[pa.Table]:
    """Chunk distinct items by cumulative length. A chunk may exceed ``max_index_chars`` by less than one item."""
    items = benchmark.select("item_id", sanitize_text()).distinct()
    bucket = pmod(xxhash64("item_id", "text"), lit(_LANES))
    bucketed = items.withColumns({"lane": bucket, "size": length("text") + 1})
    bucket_sizes = bucketed.groupBy("lane").agg(F.sum("size").alias("lane_size"))
    bucket_offset = F.sum("lane_size").over(Window.orderBy("lane")) - col("lane_size")
    offset_in_bucket = F.sum("size").over(
        Window.partitionBy("lane").orderBy("item_id", "text")
    ) - col("size")
    with_offsets = bucketed.join(
        bucket_sizes.select("lane", bucket_offset.alias("before")), "lane"
    )
    chunk_col = floor((col("before") + offset_in_bucket) / max_index_chars).alias(
        "part"
    )
    chunked = materialize(
        with_offsets.select("item_id", "text", chunk_col), "benchmark"
    )
    for chunk_id in sorted(
        row.part for row in chunked.select("part").distinct().collect()
    ) or [0]:
        yield chunked.filter(col("part") == chunk_id).toArrow()


def _search(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index, item_ids = shared.value
    for batch in iter_text_slices(batches, _SLICE_BYTES):
        for matches in index.search(batch["text"].to_pylist()).to_batches():
            id_columns = {
                "doc_id": batch["doc_id"].take(matches["text"]),
                "item_id": item_ids.take(matches["item"]),
            }
            yield pa.record_batch(
                id_columns | {name: matches[name] for name in ("start", "end", "edits")}
            )
