"""Render, parse and audit ChatML, the format in which ``<|im_start|>`` and ``<|im_end|>`` delimit each turn."""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from cabmeter.llm.chat.compiler import ChatTemplate, unescape
from cabmeter.llm.chat.formatting import SLICE_BYTES
from cabmeter.llm.support.workers import extend_schema, map_batches, iter_text_slices

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

TEMPLATE_SOURCE = r"""
{%- for message in messages %}
    {{- turn_start }}{{ message.role | escape_line }}{{ '\n' }}
    {%- if message.role in trained_roles %}
        {%- generation %}{{ message.content | escape }}{% endgeneration %}
    {%- else %}
        {{- message.content | escape }}
    {%- endif %}
    {{- turn_end ~ '\n' }}
{%- endfor %}
{%- if add_generation_prompt %}{{ turn_start ~ 'assistant\n' }}{% endif -%}
"""

_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_DIGEST_BATCH_SIZE = 4096


def build_chatml_template(add_generation_prompt: bool = False) -> ChatTemplate:
    """Build the ChatML template. The loss mask covers assistant content, and escaping prevents delimiter injection."""
    constants = {
        "turn_start": TURN_START,
        "turn_end": TURN_END,
        "trained_roles": ("assistant",),
    }
    return ChatTemplate(
        TEMPLATE_SOURCE, constants | {"add_generation_prompt": add_generation_prompt}
    )


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse ChatML text back into its original ``(role, content)`` pairs."""
    return [
        (unescape(role), unescape(content))
        for role, content in _TURN_PATTERN.findall(text)
    ]


def audit_conversations(formatted_df: DataFrame) -> DataFrame:
    """Compute per-conversation digests from the formatted output alone, for reconciliation with the source.

    ``turns_sha256`` hashes the role and text of each of the ``n_turns`` turns, each followed by a line feed.
    ``loss_sha256`` hashes the ``loss_chars`` unescaped characters in the loss spans. Digests are updated
    incrementally, one conversation part at a time.
    """
    schema = extend_schema(formatted_df.select("conv_id"), _DIGEST_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            row
            for batch in iter_text_slices(batches, SLICE_BYTES)
            for row in batch.to_pylist()
        )
        rows = (
            dict(zip(schema.names, (conv_id, *_compute_digest(conv_parts))))
            for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
        )
        while batch_rows := list(islice(rows, _DIGEST_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return map_batches(
        formatted_df.repartition("conv_id").sortWithinPartitions(
            "conv_id", "first_turn"
        ),
        audit_batches,
        schema,
    )


def _compute_digest(parts: Iterable[dict]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, content in parse_turns(part["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{content}\n".encode())
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
