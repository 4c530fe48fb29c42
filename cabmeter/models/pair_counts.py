"""Label co-occurrence counts, stored as a sparse symmetric matrix."""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np

# The highest-degree labels co-occur with nearly all others, so their submatrix multiplies faster as a dense block.
_BLOCK_LABELS = 640


class _Layout(NamedTuple):
    hubs: np.ndarray
    block: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True, eq=False)
class PairCounts:
    """Co-occurrence counts in coordinate (COO) format.

    Each column of ``entries`` holds two label indices and their count. Duplicate pairs are summed.
    """

    entries: np.ndarray

    def __add__(self, other: Self) -> Self:
        return PairCounts(np.concatenate([self.entries, other.entries], axis=1))

    def times(self, vectors: np.ndarray) -> np.ndarray:
        """Multiply the matrix by ``vectors``, which has one row per label."""
        hubs, block, rows, columns, counts = self._layout
        product = np.zeros_like(vectors)
        product[hubs] = block @ vectors[hubs]
        if len(rows):
            product += np.transpose(
                [
                    np.bincount(rows, counts * vec[columns], len(vec))
                    for vec in vectors.T.copy()
                ]
            )
        return product

    @cached_property
    def _layout(self) -> _Layout:
        rows, columns, counts = np.concatenate(
            [self.entries, self.entries[[1, 0, 2]]], axis=1
        )
        degrees = np.bincount(rows)
        hubs = np.sort(np.argsort(-degrees, kind="stable")[:_BLOCK_LABELS])
        block_index = np.full(len(degrees), -1)
        block_index[hubs] = np.arange(len(hubs))
        in_block = (block_index[rows] >= 0) & (block_index[columns] >= 0)
        block = np.zeros((len(hubs), len(hubs)))
        np.add.at(
            block,
            (block_index[rows[in_block]], block_index[columns[in_block]]),
            counts[in_block],
        )
        return _Layout(
            hubs,
            block,
            rows[~in_block],
            columns[~in_block],
            counts[~in_block].astype(float),
        )


NO_PAIRS = PairCounts(np.zeros((3, 0), np.int64))
