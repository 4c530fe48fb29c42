"""Tests for SimHash near-duplicate groups, checked against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cabmeter.llm.queries import simhash_groups, load_table
from cabmeter.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    group_near_duplicates,
)
from cabmeter.sources.scratch import materialize
from cabmeter.sources.tables import create_local_dataframe
from tests.llm.brute_force import components
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_clean_documents,
    to_sorted_tuples,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def test_query_matches_pairwise_comparison(spark, large_dir):
    docs = sorted(
        load_table(spark, large_dir, "documents").select("doc_id", "text").collect()
    )
    fingerprints = np.array(
        [reference_fingerprint(text) for _, text in docs], np.uint64
    )
    similar_pairs = (
        (a, b)
        for a, value in enumerate(fingerprints)
        for b in np.flatnonzero(np.bitwise_count(fingerprints ^ value) <= 2)
    )
    roots = components(range(len(docs)), similar_pairs)
    assert len(set(roots.values())) < len(set(fingerprints))
    expected = (
        (docs[index].doc_id, f"{fingerprints[index]:016x}", docs[root].doc_id)
        for index, root in roots.items()
    )
    assert to_sorted_tuples(simhash_groups(spark, large_dir)) == to_sorted_tuples(
        expected
    )


@pytest.mark.parametrize(
    ("max_distance", "crowd"),
    [(0, 32), (1, 32), (2, 1000), (2, 3), (2, 0), (3, 3), (4, 20)],
)
def test_edges_yield_exact_components_for_any_bucket_size_limit(
    spark, max_distance, crowd
):
    rng = random.Random(max_distance)
    fingerprints = set()
    for centre in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))):
        flippable_bits = [0, 31, 32, 63, *rng.sample(range(64), rng.choice([4, 20]))]
        for _ in range(rng.choice([4, 40])):
            fingerprints.add(
                (
                    centre
                    ^ sum(
                        {
                            1 << bit
                            for bit in rng.sample(flippable_bits, rng.randint(0, 6))
                        }
                    )
                )
                - 2**63
            )
    fingerprints_df = create_local_dataframe(
        spark, [[value] for value in fingerprints], "fingerprint long"
    )
    edges = link_similar_fingerprints(fingerprints_df, max_distance, crowd).collect()
    assert all(hamming_distance(*edge) <= max_distance for edge in edges)
    similar_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert components(fingerprints, edges) == components(fingerprints, similar_pairs)


def test_links_dense_cluster_without_emitting_all_pairs(spark):
    hypercube_df = spark.range(2**16).toDF("fingerprint")
    num_similar_pairs = 2**16 * (16 + 16 * 15 // 2) // 2
    assert link_similar_fingerprints(hypercube_df).count() < num_similar_pairs / 2


def test_variants_of_small_materialized_table_are_not_broadcast(spark, capsys):
    fingerprints_df = materialize(
        spark.range(100).selectExpr("xxhash64(id) AS fingerprint"), "prints"
    )
    link_similar_fingerprints(fingerprints_df).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_handles_edge_case_rows(spark):
    groups = group_near_duplicates(documents(spark, EDGE_CASE_ROWS)).collect()
    expected = to_sorted_tuples(
        (doc_id, reference_fingerprint(text)) for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert (
        to_sorted_tuples((row.doc_id, row.fingerprint % 2**64) for row in groups)
        == expected
    )
    assert {(doc_id, root) for doc_id, _, root in groups if doc_id != root} == {
        (1001, 1000),
        (1002, 1000),
    }


def test_deduplication_keeps_one_document_per_group(spark):
    unique_rows = [*make_clean_documents(20), *EDGE_CASE_ROWS[-9:-3]]
    duplicate_rows = [(5000, LONG_TEXT.upper() + " tail"), (None, unique_rows[0][1])]
    duplicate_rows += [(6000 + i, unique_rows[1][1]) for i in range(50)]
    docs_df = documents(
        spark, [*duplicate_rows, *unique_rows, unique_rows[-1], unique_rows[-1]]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(
        deduplicated_df, "doc_id", "text", "lang", "source"
    ) == to_sorted_tuples(unique_rows)


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0


def test_assigns_group_ids_without_broadcasting_all_fingerprints(spark, capsys):
    group_near_duplicates(documents(spark, make_clean_documents(5))).explain()
    assert (
        re.findall(r"(\w+Join) .* Inner", capsys.readouterr().out)
        == ["SortMergeJoin"] * 2
    )
