"""Tests for the cover tree and duplicate grouping against brute-force cosine similarity. All vectors are synthetic."""

import math

import numpy as np
import pytest

from cabmeter.llm.embeddings.cells import traverse_cells
from cabmeter.llm.embeddings.cover_tree import (
    CoverTree,
    find_linked_nodes,
    l2_normalize,
)
from cabmeter.llm.embeddings.duplicates import group_similar_embeddings
from cabmeter.llm.queries import embedding_duplicates, load_table
from cabmeter.sources.tables import create_local_dataframe
from tests.llm.brute_force import components
from tests.llm.corpora import to_sorted_tuples, with_clashing_columns


def make_clustered_vectors(count: int, dimensions: int, seed: int = 0) -> np.ndarray:
    """Generate clusters ranging from exact duplicates to near-threshold similarity. One has a third of the vectors."""
    rng = np.random.default_rng(seed)
    cluster_ids = rng.integers(0, 18, count).clip(max=12)
    noise_scale = np.array(
        [0, 1e-7, 0.05, 0.15, 0.22, 0.25, 0.3, 0.4, 1, 3, 3, 3, 0.02]
    )[cluster_ids, None]
    centres = np.random.default_rng(0).normal(size=(13, dimensions))
    return (
        centres[cluster_ids] + noise_scale * rng.normal(size=(count, dimensions))
    ).astype(np.float32)


def build_cover_tree(vectors: np.ndarray) -> CoverTree:
    return CoverTree.build(
        vectors, np.arange(len(vectors)), np.ones(len(vectors), np.int64)
    )


def reference_duplicate_groups(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    is_similar = unit_vectors @ unit_vectors.T >= 0.95
    roots = components(
        range(len(vectors)), np.argwhere(np.triu(is_similar, 1)).tolist()
    )
    return to_sorted_tuples(
        (vec_id, int(is_similar[vec_id].sum()) - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    )


@pytest.mark.parametrize("dimensions", [2, 5, 64])
def test_cover_tree_satisfies_nesting_covering_and_separation_invariants(dimensions):
    tree = CoverTree.from_bytes(
        build_cover_tree(make_clustered_vectors(500, dimensions)).to_bytes()
    )
    for node in np.flatnonzero((tree.size > 1) & (tree.radius > 1e-4)):
        children = tree.below(np.array([node]))
        centres = tree.points[tree.start[children]]
        members = tree.points[tree.start[node] :][: tree.size[node]]
        assert (tree.start[children[0]], tree.size[children].sum()) == (
            tree.start[node],
            tree.size[node],
        )
        assert np.linalg.norm(members - centres[0], axis=1).max() == pytest.approx(
            tree.radius[node], abs=1e-7
        )
        level_radius = min(0.5, 2.0 ** math.floor(math.log2(0.99 * tree.radius[node])))
        centre_distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
            np.triu_indices(len(centres), 1)
        ]
        assert (
            tree.radius[children].max() - 1e-7
            <= level_radius
            <= centre_distances.min() + 1e-7
        )


@pytest.mark.parametrize("dimensions", [2, 5, 64])
@pytest.mark.parametrize("threshold", [0.3, 0.95, 0.9999])
def test_traversal_yields_exactly_the_similar_pairs_without_duplicates(
    dimensions, threshold
):
    left, right = (
        build_cover_tree(make_clustered_vectors(300, dimensions, seed))
        for seed in (1, 2)
    )
    match_counts = np.zeros((300, 300), int)
    num_node_pairs = 0
    for left_nodes, right_nodes in find_linked_nodes(left, right, threshold):
        num_node_pairs += len(left_nodes)
        for a, b in zip(left_nodes, right_nodes):
            match_counts[
                left.start[a] : left.start[a] + left.size[a],
                right.start[b] : right.start[b] + right.size[b],
            ] += 1
    assert (match_counts == (left.points @ right.points.T >= threshold)).all()
    assert num_node_pairs < match_counts.sum()


@pytest.mark.parametrize(
    ("dimensions", "cell_vectors"), [(64, 10_000), (64, 60), (3, 40)]
)
def test_groups_match_brute_force_regardless_of_cell_size(
    spark, dimensions, cell_vectors
):
    vectors = make_clustered_vectors(500, dimensions)
    df = create_local_dataframe(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<float>"
    )
    assert to_sorted_tuples(
        group_similar_embeddings(df, cell_values=dimensions * cell_vectors)
    ) == reference_duplicate_groups(vectors)


def test_tight_clusters_are_linked_without_pairwise_comparison(spark):
    rng = np.random.default_rng(4)
    vectors = l2_normalize(
        np.repeat(np.eye(8)[:2], 400, axis=0) + rng.normal(0, 0.005, (800, 8))
    )
    nodes = ((node, 1, vector) for node, vector in enumerate(vectors.tolist()))
    df = create_local_dataframe(
        spark, nodes, "node long, copies long, vector array<double>"
    )
    cells = traverse_cells(df, 0.95, cell_values=8 * 100)
    assert cells.undecided.count() == 0 < cells.linked.count()
    assert (
        max(size for _, size in cells.members.groupBy("cell").count().collect()) <= 100
    )


def test_embedding_duplicates_query_matches_brute_force(spark, data_dir):
    vectors = np.array(
        [
            row.embedding
            for row in load_table(spark, data_dir, "embeddings")
            .orderBy("vec_id")
            .collect()
        ]
    )
    assert to_sorted_tuples(
        embedding_duplicates(spark, data_dir)
    ) == reference_duplicate_groups(vectors)


@pytest.mark.parametrize("cell_values", [1000, 6])
def test_handles_edge_case_vectors(spark, cell_values):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, math.inf],
    ]
    scales = [(10, 1.0), (10, 1.0), (11, 8e307), (12, 1e-300), (None, 2.0)]
    collinear_rows = [(vec_id, [scale, 2 * scale]) for vec_id, scale in scales]
    unmatched_rows = [(20, [-1.0, -2.0]), (21, [1.0, 2.0, 0.0]), (None, [5.0, -1.0])]
    df = create_local_dataframe(
        spark,
        [*enumerate(invalid_vectors), *collinear_rows, *unmatched_rows],
        "vec_id long, embedding array<double>",
    )
    assert to_sorted_tuples(
        group_similar_embeddings(with_clashing_columns(df), cell_values=cell_values)
    ) == to_sorted_tuples(
        [
            *(
                (vec_id, 0, vec_id, True)
                for vec_id in (*range(len(invalid_vectors)), 20, 21)
            ),
            *((vec_id, 4, 10, vec_id == 10) for vec_id, _ in collinear_rows),
            (None, 0, None, False),
        ]
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        group_similar_embeddings(
            create_local_dataframe(spark, [], "vec_id long, embedding array<float>")
        ).count()
        == 0
    )
