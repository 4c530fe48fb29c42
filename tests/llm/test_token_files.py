"""Round-trip tests for Elias-Fano sequences and token files."""

import math
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabmeter.llm.queries import (
    EOS_TOKEN_ID,
    FILE_TOKENIZER,
    load_table,
    token_file_documents,
)
from cabmeter.llm.support.tokens import Vocabulary
from cabmeter.llm.token_files.dataset import read_token_files, write_token_files
from cabmeter.llm.token_files.elias_fano import EliasFano
from cabmeter.llm.token_files.shard import TokenShard, encode_shard
from cabmeter.session import create_isolated_session
from tests.llm.brute_force import token_ids
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_clean_documents,
    to_sorted_tuples,
)


def build_elias_fano(values) -> EliasFano:
    encoded, trailing_bytes = EliasFano.read(
        np.frombuffer(EliasFano.of(values).to_bytes() + b"rest", np.uint8)
    )
    assert trailing_bytes.tobytes() == b"rest"
    return encoded


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.integers(0, 5) | st.integers(0, 2**64 - 1)).map(sorted))
def test_sorted_integers_round_trip(values):
    assert build_elias_fano(values).select(0, len(values)).tolist() == values


def test_elias_fano_supports_range_select_in_near_minimal_space():
    rng = np.random.default_rng(1)
    values = np.cumsum(
        rng.choice([0, 1, 700, 3000, 500_000], 5120, p=[0.1, 0.2, 0.4, 0.299, 0.001])
    )
    encoded = build_elias_fano(values)
    assert [
        encoded.select(index, index + 1)[0] for index in range(len(values))
    ] == values.tolist()
    for start, stop in (
        *np.sort(rng.integers(0, len(values) + 1, (200, 2))).tolist(),
        (255, 257),
        (256, 512),
    ):
        assert (encoded.select(start, stop) == values[start:stop]).all()
    assert (
        8 * len(encoded.to_bytes()) / len(values)
        < math.log2(values[-1] / len(values)) + 2.2
    )
    with pytest.raises(IndexError):
        encoded.select(0, len(values) + 1)


def test_rejects_decreasing_values():
    with pytest.raises(ValueError, match="ascend"):
        EliasFano.of([2, 1])


@pytest.mark.parametrize(("largest", "width"), [(2**16 - 1, 2), (2**16, 4)])
def test_shard_uses_smallest_id_dtype_and_detects_corruption(largest, width):
    content = encode_shard(
        np.array([5, largest, 2, 2, 2]),
        np.array([0, 3, 4, 5]),
        np.array([-(2**63), 2**63 - 1]),
    )
    shard = TokenShard.read(content, verify=True)
    assert [ids.tolist() for ids in shard] == [[5, largest, 2], [2], [2]]
    assert (shard.ids.itemsize, shard.doc_ids(0, 3)) == (
        width,
        [-(2**63), 2**63 - 1, None],
    )
    # Deliberately corrupted inputs.
    for corrupted in (content[:-1], content[:33] + b"\xff" + content[34:], b"short"):
        with pytest.raises(ValueError, match="intact"):
            TokenShard.read(corrupted, verify=True)


def test_query_returns_reference_token_ids_in_order(spark, data_dir):
    docs = sorted(
        to_sorted_tuples(load_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    ids = [np.array(token_ids(FILE_TOKENIZER, text), "<u4") for _, text in docs]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (doc_id, start, len(tokens), zlib.crc32(tokens))
        for (doc_id, _), start, tokens in zip(docs, starts, ids)
    ]
    assert (
        sorted(map(tuple, token_file_documents(spark, data_dir).collect())) == expected
    )


@pytest.mark.parametrize("rows", [[*EDGE_CASE_ROWS, *make_clean_documents(80)], []])
def test_edge_case_rows_round_trip_across_files_and_partitions(spark, tmp_path, rows):
    multi_partition_session = create_isolated_session(
        spark,
        {"spark.sql.shuffle.partitions": "5", "spark.sql.adaptive.enabled": "false"},
    )
    path = tmp_path / "my tokens 100%"
    vocabulary = Vocabulary.named(FILE_TOKENIZER, EOS_TOKEN_ID)
    manifest_df = write_token_files(
        documents(multi_partition_session, rows),
        str(path),
        vocabulary,
        file_tokens=2000,
    )
    # Simulate a partial file left behind by a task that failed and was retried.
    (path / "tokens-000000-0000-lost.bin").write_bytes(b"half a file")

    actual = read_token_files(spark, str(path)).orderBy("start").collect()
    assert [row.doc_id for row in actual] == sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual), initial=0)
    )[:-1]
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in actual]
    expected = ((doc_id, token_ids(FILE_TOKENIZER, text)) for doc_id, text, *_ in rows)
    assert to_sorted_tuples(
        zip((row.doc_id for row in actual), ids)
    ) == to_sorted_tuples(expected)

    shards = [
        TokenShard.open(str(path / row.file))
        for row in manifest_df.orderBy("first_token").collect()
    ]
    assert [document.tolist() for shard in shards for document in shard] == ids
    assert all(len(shard.ids) - len(shard[len(shard) - 1]) < 2000 for shard in shards)
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), str(path), vocabulary)
