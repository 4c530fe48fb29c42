"""Group near-duplicate embeddings into connected components by cosine similarity."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from cabmeter.llm.embeddings.cells import CellTraversal, to_matrix, traverse_cells
from cabmeter.llm.embeddings.cover_tree import CoverTree, find_linked_nodes
from cabmeter.llm.support.arrays import sizes_to_offsets
from cabmeter.llm.support.components import with_roots
from cabmeter.llm.support.workers import ship_library
from cabmeter.sources.scratch import materialize

THRESHOLD = 0.95
MAX_CELL_VALUES = 2**20

# Floating-point rounding can make a vector's cosine similarity with itself slightly less than one.
_MAX_THRESHOLD = 1 - 1e-12

# Comparison result for a vector: the number of rows linked to it and a node in the same connected component.
_MATCH_SCHEMA = pa.schema(
    {"node": pa.int64(), "links": pa.int64(), "partner": pa.int64()}
)


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    cell_values: int = MAX_CELL_VALUES,
) -> DataFrame:
    """Group (``vec_id``, ``embedding``) rows by linking every pair with cosine similarity of at least ``threshold``.

    Returns, per input row, ``vec_id``, ``n_links`` (number of other rows linked directly), ``component_id`` (smallest
    id in its connected component) and ``kept`` (whether that id is its own). The result is exact. Pairs are counted
    without being materialized, and identical vectors are deduplicated before comparison. Each task holds two cells of
    at most ``cell_values`` vector components each.

    Vectors that are null, empty, all zero or contain a null or non-finite value are never linked, nor are pairs with
    different dimensions. Duplicate rows are linked like any identical vectors. A null id never identifies a group
    and is never marked ``kept``.
    """
    if not 0 < threshold <= _MAX_THRESHOLD:
        raise ValueError("The threshold must lie between 0 and 1")
    is_valid = expr(
        "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    )
    vectors = embeddings.select(
        "vec_id", when(is_valid, col("embedding")).alias("vector")
    )
    valid = vectors.filter("vector IS NOT NULL")
    invalid = vectors.filter("vector IS NULL")
    vector_counts = valid.groupBy("vector").agg(
        count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    distinct_vectors = materialize(
        vector_counts.withColumn("node", monotonically_increasing_id()), "vectors"
    )

    cells = traverse_cells(
        distinct_vectors.select("node", "copies", "vector"), threshold, cell_values
    )
    matches = materialize(
        _compare_cell_pairs(cells, threshold).union(_link_whole_cells(cells)),
        "findings",
    )
    link_counts = matches.groupBy("node").agg((F.sum("links") - 1).alias("n_links"))
    node_roots = with_roots(
        distinct_vectors, "node", matches.selectExpr("node AS a", "partner AS b")
    )
    component_ids = node_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    node_results = (
        node_roots.select("node", "root")
        .join(link_counts, "node")
        .join(component_ids, "root")
    )

    with_node_ids = valid.join(distinct_vectors.select("vector", "node"), "vector")
    valid_results = with_node_ids.join(node_results, "node").select(
        "vec_id", "n_links", "component_id"
    )
    all_results = valid_results.union(invalid.selectExpr("vec_id", "0L", "vec_id"))
    return all_results.withColumn(
        "kept", coalesce(col("vec_id") == col("component_id"), lit(False))
    )


def _compare_cell_pairs(cells: CellTraversal, threshold: float) -> DataFrame:
    """Build each cell's cover tree once, then compare the two trees of every undecided pair."""
    ship_library(cells.members.sparkSession)
    trees = materialize(
        cells.members.groupBy("cell").applyInArrow(
            _build_tree, "cell string, tree binary"
        ),
        "trees",
    )
    pairs = cells.undecided.selectExpr(
        "a.cell a", "b.cell b", "explode(array_distinct(array(a.cell, b.cell))) cell"
    )
    n_partitions = max(1, min(cells.undecided.count(), 64 * trees.count()))
    tree_pairs = (
        pairs.join(trees.hint("merge"), "cell")
        .repartition(n_partitions, "a", "b")
        .groupBy("a", "b")
    )
    return tree_pairs.applyInArrow(
        lambda pair: _compare_trees(pair, threshold),
        "node long, links long, partner long",
    )


def _build_tree(members: pa.Table) -> pa.Table:
    members = members.sort_by("node")
    tree = CoverTree.build(
        to_matrix(members["vector"]),
        members["node"].to_numpy(),
        members["copies"].to_numpy(),
    )
    return pa.table({"cell": members["cell"][:1], "tree": [tree.to_bytes()]})


def _compare_trees(pair: pa.Table, threshold: float) -> pa.Table:
    """Compare two trees, or one tree with itself, and return a match row for each linked point."""
    trees = [CoverTree.from_bytes(data.as_py()) for data in pair["tree"]]
    left, right = trees[0], trees[-1]
    ids = np.concatenate([tree.ids for tree in trees])
    row_offsets = sizes_to_offsets(np.concatenate([tree.copies for tree in trees]))
    # Each node is a range of points. Record range updates in difference arrays and prefix-sum them after the traversal.
    links, merge_deltas = np.zeros((2, len(ids) + 1), np.int64)
    labels = np.arange(len(ids))
    for a, b in find_linked_nodes(left, right, threshold):
        ranges = [
            (left.start[a], left.size[a]),
            (right.start[b] + len(ids) - len(right.ids), right.size[b]),
        ]
        for (start, size), (peer_start, peer_size) in zip(
            ranges[: len(trees)], reversed(ranges)
        ):
            _add_range_deltas(
                links,
                start,
                start + size,
                row_offsets[peer_start + peer_size] - row_offsets[peer_start],
            )
            _add_range_deltas(merge_deltas, start, start + size - 1, 1)
        labels = _union_sets(labels, ranges[0][0], ranges[1][0])
    merge_with_next = np.flatnonzero(np.cumsum(merge_deltas))
    labels = _union_sets(labels, merge_with_next, merge_with_next + 1)
    links = np.cumsum(links)[:-1]
    return pa.table([ids, links, ids[labels]], schema=_MATCH_SCHEMA).filter(links > 0)


def _add_range_deltas(
    deltas: np.ndarray, starts: np.ndarray, stops: np.ndarray, amounts: np.ndarray | int
) -> None:
    np.add.at(deltas, starts, amounts)
    np.subtract.at(deltas, stops, amounts)


def _union_sets(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run union-find on the pairs ``a``, ``b`` and label each point with the smallest index in its set."""
    while (is_disjoint := labels[a] != labels[b]).any():
        a = labels[a[is_disjoint]]
        b = labels[b[is_disjoint]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _link_whole_cells(cells: CellTraversal) -> DataFrame:
    """Return match rows for fully linked cell pairs without comparing individual vectors."""
    symmetric_pairs = cells.linked.union(
        cells.linked.filter("a.cell != b.cell").select("b", "a")
    )
    cell_links = symmetric_pairs.groupBy("a.cell").agg(
        F.sum("b.copies").alias("links"), F.min("b.anchor").alias("partner")
    )
    ancestors = "explode(transform(split(cell, '/'), (step, depth) -> substring_index(cell, '/', depth + 1))) AS cell"
    matches = (
        cells.members.selectExpr("node", ancestors)
        .join(cell_links, "cell")
        .select("node", "links", "partner")
    )
    return matches.union(cells.linked.selectExpr("a.anchor", "0L", "b.anchor"))
