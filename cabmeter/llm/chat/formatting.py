"""Render a DataFrame of conversation turns as training text with loss masks."""

from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    left,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from cabmeter.llm.chat.compiler import ChatTemplate
from cabmeter.llm.support.workers import (
    extend_schema,
    map_batches,
    iter_text_slices,
    sanitize_text,
)
from cabmeter.operators.joins import broadcast_if_small
from cabmeter.operators.ranks import with_group_rank
from cabmeter.sources.scratch import materialize

TURNS_PER_PART = 256
SLICE_BYTES = 2**20

_PARTS_AT_ONCE = 64
_CROWD = 1024
_TURNS_PER_WINDOW = 2**15


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    The result has ``conv_id``, ``first_turn``, ``text`` and ``loss_spans``, the ``start`` and ``end`` character offsets
    of the text to train on. Most conversations produce one row. Those whose turn numbers reach ``turns_per_part`` are
    rendered across several tasks, in parts of at most that many turns, to be concatenated in ``first_turn`` order.

    Turns are ordered by turn number (nulls last), then by role and text. A null role or text is treated as empty,
    duplicate rows are kept as separate turns, and all rows with a null ``conv_id`` form one conversation.
    """
    output_ddl = (
        "first_turn long, text string, loss_spans array<struct<start long, end long>>"
    )
    schema = extend_schema(turns_df.select("conv_id"), output_ddl)
    arrow_schema = to_arrow_schema(schema)

    def get_part_key(indexed_row: tuple[int, dict]) -> tuple:
        # A bucket may be split across tasks, so a gap in the ranks also ends a part.
        index, row = indexed_row
        return (
            row["group"],
            row["bucket"],
            row["rank"] // turns_per_part,
            row["rank"] - index,
        )

    def render_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (
            row
            for batch in iter_text_slices(batches, SLICE_BYTES)
            for row in batch.to_pylist()
        )
        for _, part in groupby(enumerate(rows), get_part_key):
            first, *rest = (row for _, row in part)
            messages = [
                {"role": row["role"], "content": row["text"]} for row in (first, *rest)
            ]
            out = template.render(messages, first["rank"], first["group_size"])
            yield dict(
                zip(
                    schema.names,
                    (first["conv_id"], first["rank"], out.text, out.loss_spans),
                )
            )

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rendered_parts = render_parts(batches)
        while batch_rows := list(islice(rendered_parts, _PARTS_AT_ONCE)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    bucket = coalesce(expr(f"turn DIV {turns_per_part}"), lit(2**63 - 1)).alias(
        "bucket"
    )
    group_key = to_json(array("conv_id")).alias("group")
    bucketed_df = turns_df.select(
        group_key, bucket, "conv_id", "turn", sanitize_text("role"), sanitize_text()
    )
    ranked_df = with_group_rank(
        _split_skewed_buckets(bucketed_df),
        [asc_nulls_last("turn"), "role", "text"],
        _TURNS_PER_WINDOW,
    )
    return map_batches(
        ranked_df.sortWithinPartitions("group", "rank"), render_batches, schema
    )


def _split_skewed_buckets(rows: DataFrame) -> DataFrame:
    """Split buckets skewed by duplicate or null turn numbers, using a prefix of the sort key."""
    join_keys = ["group", "bucket"]
    skewed_df = materialize(
        rows.groupBy(join_keys).count().where(col("count") > _CROWD), "crowded-turns"
    )
    sort_prefix = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        "role",
        left("text", lit(3)).alias("opening"),
    )
    sub_bucket = struct(
        col("bucket").alias("turns"), when(isnotnull("count"), sort_prefix).alias("tie")
    )
    return (
        rows.join(broadcast_if_small(skewed_df), join_keys, "left")
        .withColumn("bucket", sub_bucket)
        .drop("count")
    )
