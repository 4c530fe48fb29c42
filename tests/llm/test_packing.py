"""Tests for packing plans and packed sequences, checked against the reference tokenizer's ids."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabmeter.llm.packing.plan import best_fit, plan_sequences
from cabmeter.llm.packing.sequences import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
)
from cabmeter.llm.queries import (
    EOS_TOKEN_ID,
    PACKING_TOKENIZER,
    packed_pieces,
    load_table,
)
from cabmeter.llm.support.tokens import Vocabulary
from cabmeter.sources.tables import create_local_dataframe
from tests.llm.brute_force import token_ids
from tests.llm.corpora import EDGE_CASE_ROWS, documents, to_sorted_tuples

LENGTH_COUNTS_STRATEGY = st.dictionaries(st.integers(1, 40), st.integers(1, 12))
HYPOTHESIS_SETTINGS = settings(
    deadline=None, database=None, derandomize=True, max_examples=300
)


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        if candidates := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    return sorted(loads)


def reference_chunks(rows: list[tuple], capacity: int) -> list[tuple]:
    chunks = []
    for doc_id, text, *_ in rows:
        ids = np.array(token_ids(PACKING_TOKENIZER, text), "<u4")
        boundaries = [
            0,
            *range(len(ids) % capacity or capacity, len(ids) + 1, capacity),
        ]
        chunks += [
            (doc_id, index, start, stop - start, ids[start:stop].tobytes())
            for index, (start, stop) in enumerate(zip(boundaries, boundaries[1:]))
        ]
    return chunks


def get_sequence_lengths(packed_rows: list, capacity: int) -> list[int]:
    """Return each sequence's token count, asserting contiguous sequence ids and offsets and no overflow."""
    lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert list(lengths) == list(range(len(lengths)))
    assert max(lengths.values(), default=0) <= capacity
    return list(lengths.values())


@HYPOTHESIS_SETTINGS
@given(LENGTH_COUNTS_STRATEGY)
def test_plan_uses_each_chunk_once_and_respects_capacity(length_counts):
    patterns = plan_sequences(length_counts, 40)
    assert (
        Counter(length for lengths, repeats in patterns for length in lengths * repeats)
        == length_counts
    )
    assert all(0 < sum(lengths) <= 40 and repeats > 0 for lengths, repeats in patterns)


@HYPOTHESIS_SETTINGS
@given(LENGTH_COUNTS_STRATEGY)
def test_best_fit_on_counts_matches_per_chunk_reference(length_counts):
    loads = sorted(
        sum(lengths)
        for lengths, repeats in best_fit(length_counts, 40)
        for _ in range(repeats)
    )
    assert loads == reference_best_fit(list(Counter(length_counts).elements()), 40)


def test_plan_finds_exact_combinations_that_best_fit_misses():
    length_counts = Counter(
        {
            length: 10**9 * count
            for length, count in {59: 1, 41: 1, 51: 1, 26: 1, 23: 3, 27: 2}.items()
        }
    )
    assert dict(plan_sequences(length_counts, 100)) == {
        (59, 41): 10**9,
        (51, 26, 23): 10**9,
        (27, 27, 23, 23): 10**9,
    }
    assert sum(repeats for _, repeats in best_fit(length_counts, 100)) > 3 * 10**9


def test_pattern_repeats_are_limited_by_available_chunks():
    assert dict(plan_sequences({4: 3, 3: 3}, 10)) == {(4, 3, 3): 1, (4, 4): 1, (3,): 1}


@pytest.mark.parametrize("typical", [30, 200, 600])
def test_plan_sequence_count_is_near_optimal(typical):
    rng = random.Random(typical)
    lengths = [
        int(rng.lognormvariate(math.log(typical), 1)) % 1024 + 1 for _ in range(50_000)
    ]
    assert (
        sum(repeats for _, repeats in plan_sequences(Counter(lengths), 1024))
        <= 1.002 * sum(lengths) / 1024 + 1
    )


def test_query_preserves_token_ids_and_packs_at_least_as_tightly_as_best_fit(
    spark, data_dir
):
    expected = reference_chunks(
        to_sorted_tuples(load_table(spark, data_dir, "documents")), 1024
    )
    packed_rows = packed_pieces(spark, data_dir).collect()
    assert to_sorted_tuples(row[:5] for row in packed_rows) == to_sorted_tuples(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    )
    assert len(get_sequence_lengths(packed_rows, 1024)) <= len(
        reference_best_fit([row.length for row in packed_rows], 1024)
    )


@pytest.mark.parametrize(
    "rows",
    [[*EDGE_CASE_ROWS, (1, " the" * 127), (2, " the" * 128), (3, " the" * 255)], []],
)
def test_edge_case_rows_round_trip_through_sequences(spark, rows):
    chunks_df = chunk_documents(
        documents(spark, rows),
        Vocabulary.named(PACKING_TOKENIZER, EOS_TOKEN_ID),
        capacity=128,
    )
    packed_df = pack_chunks(chunks_df, capacity=128)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    packed_rows = packed_df.collect()
    assert get_sequence_lengths(packed_rows, 128) == [
        sequences[sequence_id].n_tokens for sequence_id in range(len(sequences))
    ]
    unpacked_chunks = (
        (
            *row[:4],
            bytes(sequences[row.sequence_id].ids[4 * row.offset :][: 4 * row.length]),
        )
        for row in packed_rows
    )
    assert to_sorted_tuples(unpacked_chunks) == to_sorted_tuples(
        reference_chunks(rows, 128)
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_chunks(
            create_local_dataframe(
                spark, [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            capacity=10,
        )
