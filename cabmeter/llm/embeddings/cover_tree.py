"""A cover tree over unit vectors (Beygelzimer, Kakade and Langford, 2006), with dual-tree traversal.

The Euclidean distance between unit vectors is ``sqrt(2 - 2 cos)``. By the triangle inequality, the distance between two
nodes' centres, plus or minus their covering radii, bounds the distance of every pair of points across their subtrees.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np

from cabmeter.llm.support.arrays import sizes_to_offsets, concat_ranges

# Distances computed from cosines are accurate to about 1e-8. Bounds include this margin so that borderline pairs
# are decided only by their own cosine similarity.
TOLERANCE = 1e-6

# Unrelated unit vectors are about 1.4 apart, so balls with a larger radius would all overlap and never be pruned.
_MAX_LEVEL_RADIUS = 0.5
_COSINE_BATCH_SIZE = 2**20


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length in double precision, avoiding overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


@dataclass(frozen=True)
class CoverTree:
    """A cover tree rooted at node 0. Each node covers ``size`` points from index ``start``; the first is its centre.

    A node's children cover the same points with half the radius, and their centres are separated by more than that.
    The first child shares its parent's centre. A leaf holds a single point and is stored as its own only child.
    """

    vectors: np.ndarray
    ids: np.ndarray
    copies: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    children: np.ndarray

    @classmethod
    def build(
        cls, vectors: np.ndarray, ids: np.ndarray, copies: np.ndarray
    ) -> "CoverTree":
        """Build a tree from vectors, their ids and the number of rows each one represents."""
        points = l2_normalize(vectors)
        order = np.arange(len(vectors))
        ranges, nodes = [(0, len(vectors))], []
        for node_idx, (start, size) in enumerate(ranges):
            if size == 1:
                nodes.append((start, 1, 0.0, node_idx, 1))
                continue
            members = order[start : start + size]
            radius = float(distance((points[members] @ points[members[0]]).min()))
            labels = (
                _greedy_cover(points[members], _level_below(radius))
                if radius > TOLERANCE
                else np.arange(size)
            )
            members[:] = members[np.argsort(labels, kind="stable")]
            child_sizes = np.unique(labels, return_counts=True)[1]
            nodes.append((start, size, radius, len(ranges), len(child_sizes)))
            ranges.extend(
                zip(
                    (start + sizes_to_offsets(child_sizes)).tolist(),
                    child_sizes.tolist(),
                )
            )
        return cls(
            vectors[order], ids[order], copies[order], *map(np.array, zip(*nodes))
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "CoverTree":
        """Deserialize a tree written by ``to_bytes``."""
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the tree for storage in a binary column."""
        buffer = io.BytesIO()
        np.savez(
            buffer, **{field.name: getattr(self, field.name) for field in fields(self)}
        )
        return buffer.getvalue()

    @cached_property
    def points(self) -> np.ndarray:
        """The L2-normalized vectors."""
        return l2_normalize(self.vectors)

    def below(self, nodes: np.ndarray) -> np.ndarray:
        """Return the child indices of the given nodes."""
        return concat_ranges(self.first_child[nodes], self.children[nodes])


def _level_below(radius: float) -> float:
    """Return the largest allowed power of two safely below ``radius``, so that a node has at least two children."""
    return min(_MAX_LEVEL_RADIUS, 2.0 ** math.floor(math.log2(0.99 * radius)))


def _greedy_cover(points: np.ndarray, radius: float) -> np.ndarray:
    """Return the index of each point's centre. A point not covered by an earlier centre becomes a new centre."""
    labels = np.arange(len(points))
    unassigned = np.ones(len(points), bool)
    batch_size = max(1, _COSINE_BATCH_SIZE // len(points))
    for start in range(0, len(points), batch_size):
        candidates = start + np.flatnonzero(unassigned[start : start + batch_size])
        coverage = points[candidates] @ points[start:].T >= 1 - radius**2 / 2
        for centre, covered in zip(candidates, coverage):
            if unassigned[centre]:
                members = start + np.flatnonzero(covered & unassigned[start:])
                labels[members], unassigned[members] = centre, False
    return labels


def find_linked_nodes(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs in which every (left, right) pair of points has cosine similarity of at least ``threshold``.

    Each matching pair of points belongs to exactly one node pair. Node pairs entirely out of range are pruned and those
    entirely in range are yielded, both without comparing their points. Only the remaining pairs are expanded.
    """
    max_distance = distance(threshold)
    root = np.zeros(1, np.int64)
    stack = [(root, root)]
    while stack:
        left_nodes, right_nodes = stack.pop()
        centres = right.points[right.start[right_nodes]].T
        max_radius = right.radius[right_nodes].max()
        batch_size = max(1, _COSINE_BATCH_SIZE // len(right_nodes))
        for batch in np.split(
            left_nodes, range(batch_size, len(left_nodes), batch_size)
        ):
            cosines = left.points[left.start[batch]] @ centres
            search_radius = max_distance + left.radius[batch] + max_radius + TOLERANCE
            hits = np.flatnonzero(cosines >= 1 - search_radius[:, None] ** 2 / 2)
            a = batch[hits // len(right_nodes)]
            b = right_nodes[hits % len(right_nodes)]
            cosines = cosines.ravel()[hits]

            centre_distance = distance(cosines)
            radius_sum = left.radius[a] + right.radius[b] + TOLERANCE
            is_leaf_pair = (left.size[a] == 1) & (right.size[b] == 1)
            is_linked = np.where(
                is_leaf_pair,
                cosines >= threshold,
                centre_distance + radius_sum <= max_distance,
            )
            if is_linked.any():
                yield a[is_linked], b[is_linked]
            should_expand = (
                ~is_leaf_pair
                & ~is_linked
                & (centre_distance - radius_sum <= max_distance)
            )
            left_parents, group_starts = np.unique(a[should_expand], return_index=True)
            for left_parent, right_parents in zip(
                left_parents[:, None], np.split(b[should_expand], group_starts[1:])
            ):
                stack.append((left.below(left_parent), right.below(right_parents)))
