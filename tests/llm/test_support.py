"""Tests for ranking, connected components, tokenization and text normalization against reference results."""

import gc
import random
import resource
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, least, lit, struct, xxhash64
from tokenizers import Tokenizer, pre_tokenizers

from cabmeter.llm.queries import FILE_TOKENIZER, PACKING_TOKENIZER
from cabmeter.llm.support.arrays import fold
from cabmeter.llm.support.components import connected_components
from cabmeter.llm.support.ranks import shuffled_ranks
from cabmeter.llm.support.tokens import Vocabulary, CachingWordEncoder
from cabmeter.llm.support.workers import map_batches, map_short_tasks, slice_by_size
from cabmeter.sources.tables import create_local_dataframe
from tests.llm.brute_force import components, plain_tokenizer
from tests.llm.corpora import EDGE_CASE_TEXTS

# Characters that could cause incorrect splits at word boundaries.
EDGE_CASE_CHARS = "abST'sldm.,!<|>09 \t\n\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000éÀ×ßİΣς\u0301\u0338\u037e=漢😀_"


def test_connected_components_of_long_path_star_and_random_edges(spark):
    rng = random.Random(1)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(300, 600)),
        *((rng.randrange(-400, 0), rng.randrange(-400, 0)) for _ in range(180)),
        (1000, 1000),
    ]
    actual = dict(
        connected_components(
            create_local_dataframe(spark, edges, "a long, b long")
        ).collect()
    )
    expected = components({node for edge in edges for node in edge}, edges)
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_skewed_group_is_ranked_in_small_buckets_independent_of_partitioning(spark):
    def collect_ranks(num_partitions: int) -> list:
        group = least(col("id") % 30, lit(10)).alias("group")
        df = spark.range(0, 3000, 1, num_partitions).select(
            struct("id").alias("row"), group, xxhash64("id").alias("draw")
        )
        return sorted(
            shuffled_ranks(df, 3000)
            .select("group", "rank", "group_size", "bucket", "row.id")
            .collect()
        )

    ranked = collect_ranks(1)
    assert ranked == collect_ranks(7)
    assert [(row.rank, row.group_size) for row in ranked if row.group == 10] == [
        (rank, 2000) for rank in range(2000)
    ]
    assert max(Counter((row.group, row.bucket) for row in ranked).values()) < 100


def test_slices_respect_size_limit_without_splitting_items():
    batches = slice_by_size(np.array([3, 3, 3, 50, 1, 9]), limit=10)
    assert [(batch.start, batch.stop) for batch in batches] == [(0, 3), (3, 4), (4, 6)]


def test_worker_gc_skips_imported_libraries(spark):
    def check_gc_tracking(batches):
        for _ in batches:
            yield pa.record_batch(
                {"visited": [any(obj is vars(pa) for obj in gc.get_objects())]}
            )

    tasks = map_batches(
        spark.range(4, numPartitions=4), check_gc_tracking, "visited boolean"
    ).collect()
    assert [task.visited for task in tasks] == [False] * 4


def test_short_tasks_reuse_freed_memory(spark):
    def measure_page_faults(batches):
        for _ in batches:
            for _ in range(2):
                faults_before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
                allocated_bytes = sum(
                    array.nbytes for array in [np.ones(2**17) for _ in range(80)]
                )
            faulted_bytes = (
                resource.getrusage(resource.RUSAGE_SELF).ru_minflt - faults_before
            ) * resource.getpagesize()
            yield pa.record_batch({"fresh": [faulted_bytes / allocated_bytes]})

    tasks = map_short_tasks(
        spark.range(4, numPartitions=4), measure_page_faults, "fresh double"
    ).collect()
    assert [task.fresh < 0.1 for task in tasks] == [True] * 4


def test_normalized_positions_map_to_original_offsets():
    normalized = fold(["Äb,  C9!", "", "d"], keep_digits=True)
    assert "".join(map(chr, normalized.codes)) == " äb c9 \0 \0 d \0"
    positions = np.array([4, 11])
    assert normalized.original_place(
        positions, normalized.text_at(positions)
    ).tolist() == [5, 0]


def encode_to_id_lists(
    encoder: CachingWordEncoder, texts: list[str]
) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, FILE_TOKENIZER])
def test_caching_encoder_matches_reference_tokenizer(name):
    reference = plain_tokenizer(name)
    encoder = CachingWordEncoder(
        Tokenizer.from_file(Vocabulary.named(name, 2).path), memory_bytes=4000
    )
    assert encoder.wordwise

    def assert_ids_match(texts: list[str]) -> None:
        assert encode_to_id_lists(encoder, texts) == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_ids_match([text or "" for text in EDGE_CASE_TEXTS])
    assert_ids_match(
        [f"a{chr(code)}  b{chr(code)}\n.{chr(code)}" for code in range(0x3100)]
    )
    texts_strategy = st.lists(
        st.text(EDGE_CASE_CHARS, max_size=30) | st.text(max_size=20),
        min_size=1,
        max_size=5,
    )
    settings(max_examples=500, deadline=None, database=None, derandomize=True)(
        given(texts_strategy)(assert_ids_match)
    )()


def test_falls_back_to_full_text_encoding_for_context_dependent_tokenizer():
    tokenizer = Tokenizer.from_file(Vocabulary.named(PACKING_TOKENIZER, 2).path)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = CachingWordEncoder(tokenizer)
    texts = ["one, two.\nthree", "", "four"]
    assert not encoder.wordwise
    assert encode_to_id_lists(encoder, texts) == [
        tokenizer.encode(text).ids for text in texts
    ]
