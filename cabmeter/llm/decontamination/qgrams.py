"""Approximate passage matching using the q-gram lemma (Jokinen and Ukkonen, 1991; Rasmussen et al., 2006).

A passage of ``m`` characters that matches with at most ``k`` edits keeps at least ``m + 1 - q * (k + 1)`` of its
q-grams intact, on at most ``k + 1`` adjacent diagonals. Shared q-grams are counted in diagonal bands that overlap by
half, so each match falls entirely within one band. In each band, a window of ``m`` characters slides over the item,
and passages that reach the minimum q-gram count are verified by alignment.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cabmeter.llm.support.arrays import NormalizedTexts, fold, concat_ranges
from cabmeter.llm.support.workers import slice_by_size

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHAR_BATCH_SIZE = 2**16
_HIT_BATCH_SIZE = 2**20
_BAND_BATCH_SIZE = 2**13


@dataclass(frozen=True)
class MatchRule:
    """Match criteria, applied after normalizing case, punctuation and whitespace.

    A passage is any ``passage_chars`` consecutive characters of an item, or the whole item if it is shorter. A match
    allows one edit per ``chars_per_edit`` characters. Items shorter than ``min_chars`` are ignored, because such short
    phrases are too common to indicate a leak.

    With ``stride`` above one, only passages starting at multiples of the stride are checked, plus the final passage.
    An excerpt that starts between these positions uses part of its edit budget on the offset.
    """

    passage_chars: int = 80
    stride: int = 1
    chars_per_edit: int = 10
    min_chars: int = 32
    q: int = 8

    def __post_init__(self) -> None:
        if (
            min(self.stride, self.chars_per_edit, self.min_chars, self.q) < 1
            or self.min_chars > self.passage_chars
        ):
            raise ValueError(
                "All sizes must be positive, and min_chars at most passage_chars"
            )
        if (
            self.shared_qgrams(np.arange(self.min_chars, self.passage_chars + 1)).min()
            < 1
        ):
            raise ValueError(
                "So many edits could spoil every q-gram of a passage; choose a smaller q"
            )

    @property
    def half_band(self) -> int:
        """The maximum number of diagonals that a single match can span."""
        return self.passage_chars // self.chars_per_edit + 1

    def shared_qgrams(self, lengths: np.ndarray) -> np.ndarray:
        """Return the q-gram lemma's lower bound on shared q-grams for each passage length."""
        return lengths + 1 - self.q * (lengths // self.chars_per_edit + 1)


class PassageIndex:
    """Inverted index from q-grams to their positions in the benchmark items.

    Q-grams are looked up by hash. Collisions can only increase a count, so they never cause false negatives.

    Items are concatenated, and a passage is identified by its start offset. A diagonal is a text offset minus an item
    offset. A run holds a band's first diagonal and the first and last of a range of consecutive passages in one item.
    """

    def __init__(self, items: list[str], rule: MatchRule):
        self.rule = rule
        normalized = fold(items, keep_digits=True)
        sizes = np.diff(normalized.starts) - 3
        self._codes = normalized.codes
        self._start = normalized.starts[:-1] + 1
        self._length = np.minimum(sizes, rule.passage_chars)
        self._last_start = self._start + sizes - self._length
        self._bound = rule.shared_qgrams(self._length)
        self._least_bound = self._bound[sizes >= rule.min_chars].min(
            initial=rule.passage_chars
        )

        positions = concat_ranges(
            self._start, np.where(sizes >= rule.min_chars, sizes - rule.q + 1, 0)
        )
        self._slot_bits = min(len(self._codes).bit_length() + 4, 23)
        slots = self._slots(self._codes)[positions]
        self._place = positions[np.argsort(slots, kind="stable")].astype(np.int32)
        self._first = np.zeros(2**self._slot_bits + 1, np.int32)
        np.cumsum(np.bincount(slots, minlength=2**self._slot_bits), out=self._first[1:])
        self._used = self._first[1:] > self._first[:-1]

    def search(self, texts: list[str]) -> pa.Table:
        """Return one row per (text index, item index) pair that shares a passage, with the minimum ``edits``.

        ``start`` and ``end`` (exclusive) are offsets in the original text that span all of the item's matches.
        """
        # Crossing a gap this wide exceeds the edit budget, so no match can span two texts.
        normalized = fold(texts, keep_digits=True, gap=self.rule.half_band)
        matches = [self._located(normalized, *np.zeros((3, 0), np.int64))]
        for runs in self._runs(normalized.codes):
            for diagonals, passages in self._candidates(normalized.codes, runs):
                items = self._item_at(passages)
                edits, ends = self._align(
                    normalized.codes, diagonals, passages, self._length[items]
                )
                is_match = edits <= self._length[items] // self.rule.chars_per_edit
                matches.append(
                    self._located(
                        normalized, items[is_match], edits[is_match], ends[is_match]
                    )
                )
        return _merge_matches_by_pair(pa.concat_tables(matches))

    def _located(
        self,
        normalized: NormalizedTexts,
        items: np.ndarray,
        edits: np.ndarray,
        ends: np.ndarray,
    ) -> pa.Table:
        starts = ends - self._length[items]
        text_idx = normalized.text_at((starts + ends) // 2)
        first_pos = normalized.starts[text_idx] + 1
        last_pos = normalized.starts[text_idx + 1] - self.rule.half_band - 2
        matches = {
            "text": text_idx,
            "item": items,
            "start": normalized.original_place(np.maximum(starts, first_pos), text_idx),
            "end": normalized.original_place(np.minimum(ends - 1, last_pos), text_idx)
            + 1,
            "edits": edits,
        }
        return _merge_matches_by_pair(pa.table(matches))

    def _item_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._start, positions, side="right") - 1

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(codes) - self.rule.q + 1, 0), np.uint32)
        for offset in range(self.rule.q):
            hashes += codes[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        return hashes >> np.uint32(32 - self._slot_bits)

    def _runs(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of runs whose passages reach their minimum q-gram count.

        The text is processed in overlapping chunks. Chunks with too many q-gram hits are split in half.
        """
        overlap = self.rule.passage_chars + self.rule.half_band
        chunks = [
            (start, _CHAR_BATCH_SIZE)
            for start in range(0, len(codes), _CHAR_BATCH_SIZE)
        ]
        pending_runs = np.zeros((3, 0), np.int64)
        while chunks:
            start, size = chunks.pop()
            slots = self._slots(codes[start : start + size + overlap])
            positions = np.flatnonzero(self._used.take(slots))
            posting_starts = self._first[slots[positions]]
            hit_counts = self._first[slots[positions] + 1] - posting_starts
            # Each hit is counted in two bands.
            if 2 * hit_counts.sum() > _HIT_BATCH_SIZE and size > overlap:
                chunks += [(start, size // 2), (start + size // 2, size - size // 2)]
                continue
            item_positions = self._place[concat_ranges(posting_starts, hit_counts)]
            diagonals = np.repeat(positions + start, hit_counts) - item_positions
            pending_runs = np.concatenate(
                [pending_runs, self._slide(item_positions, diagonals)], axis=1
            )
            while pending_runs.shape[1] >= (_BAND_BATCH_SIZE if chunks else 1):
                yield pending_runs[:, :_BAND_BATCH_SIZE]
                pending_runs = pending_runs[:, _BAND_BATCH_SIZE:]

    def _slide(self, positions: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
        """Sort hits by band and position; return runs of passages with enough hits, counting from each one's first."""
        width = self.rule.half_band
        diagonal_offset = len(self._codes) + self.rule.half_band
        hits = (diagonals + diagonal_offset) // width << 32 | positions
        hits = np.sort(np.concatenate([hits, hits - 2**32]))
        lookahead = hits[self._least_bound - 1 :]
        dense_idx = np.flatnonzero(
            lookahead - hits[: len(lookahead)] <= self.rule.passage_chars - self.rule.q
        )

        band = hits[dense_idx] >> 32 << 32
        items = self._item_at(hits[dense_idx] & 0xFFFFFFFF)
        padded = np.concatenate([[-1], hits, [2**63 - 1]])
        prev_hit = padded[dense_idx]
        last_required_hit = padded.take(dense_idx + self._bound[items], mode="clip")
        first = np.maximum(
            last_required_hit + (self.rule.q - self._length[items]), prev_hit + 1
        )
        first = np.maximum(first, band + self._start[items])
        last = np.minimum(hits[dense_idx], band + self._last_start[items])
        first, last = first[first <= last], last[first <= last]

        is_run_start = first != np.roll(last, 1) + 1
        first = first[is_run_start]
        last = last[np.roll(is_run_start, -1)]
        return np.stack(
            [
                (first >> 32) * width - diagonal_offset,
                first & 0xFFFFFFFF,
                last & 0xFFFFFFFF,
            ]
        )

    def _candidates(
        self, codes: np.ndarray, runs: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate bands and passages for alignment, in batches of a few thousand.

        Adjacent passages share a core substring whose edit distance is a lower bound on theirs. One short alignment
        can therefore prune a whole group of passages that only share a common phrase with the text.
        """
        diagonals, first, last = runs
        core_length = self.rule.passage_chars // 2 + 1
        group_size = self.rule.passage_chars - core_length + 1
        n_groups = (last - first) // group_size + 1
        first = (
            np.repeat(first, n_groups)
            + concat_ranges(np.zeros_like(n_groups), n_groups) * group_size
        )
        diagonals = np.repeat(diagonals, n_groups)
        last = np.minimum(np.repeat(last, n_groups), first + group_size - 1)
        lengths = self._length[self._item_at(first)]
        edits, _ = self._align(codes, diagonals, last, np.minimum(lengths, core_length))
        is_candidate = edits <= lengths // self.rule.chars_per_edit
        diagonals, first, sizes = (
            diagonals[is_candidate],
            first[is_candidate],
            (last - first + 1)[is_candidate],
        )
        for batch in slice_by_size(sizes, _BAND_BATCH_SIZE):
            passages = concat_ranges(first[batch], sizes[batch])
            items = self._item_at(passages)
            mask = ((passages - self._start[items]) % self.rule.stride == 0) | (
                passages == self._last_start[items]
            )
            yield np.repeat(diagonals[batch], sizes[batch])[mask], passages[mask]

    def _align(
        self,
        codes: np.ndarray,
        diagonals: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Return the banded edit distance and the end offset in the text for each item substring."""
        width = 2 * self.rule.half_band
        n_rows = int(lengths.max(initial=0))
        positions = diagonals + starts + np.arange(n_rows + width)[:, None]
        text = np.where(positions < 0, 0, codes.take(positions, mode="clip"))
        patterns = self._codes.take(starts + np.arange(n_rows)[:, None], mode="clip")
        costs, final_costs = np.zeros(
            (2, width, len(starts)), np.min_scalar_type(n_rows + 1)
        )
        for row, pattern_chars in enumerate(patterns):
            deletion_costs = costs[1:] + 1
            costs += text[row : row + width] != pattern_chars
            np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
            for prev_costs, next_costs in zip(costs, costs[1:]):
                np.minimum(next_costs, prev_costs + 1, out=next_costs)
            if (is_last_row := lengths == row + 1).any():
                np.copyto(final_costs, costs, where=is_last_row)
        return np.stack(
            [
                final_costs.min(axis=0),
                diagonals + starts + final_costs.argmin(axis=0) + lengths,
            ]
        )


def _merge_matches_by_pair(matches: pa.Table) -> pa.Table:
    grouped = matches.group_by(["text", "item"], use_threads=False)
    merged = grouped.aggregate([("start", "min"), ("end", "max"), ("edits", "min")])
    return merged.rename_columns(matches.column_names)
