"""Utilities for ragged arrays and for representing texts as byte or code point arrays."""

import sys
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = ord(" ")
GAP = 0


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of a string or binary array, and the value offsets."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive offsets."""
    offset_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    large_array = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(data)]
    )
    return large_array.cast(pa.binary())


class NormalizedTexts(NamedTuple):
    """Texts stored as one array of code points: lowercase words, separated and surrounded by single spaces."""

    codes: np.ndarray
    starts: np.ndarray
    origins: np.ndarray

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each position in ``codes``."""
        return np.searchsorted(self.starts, positions, side="right") - 1

    def original_place(
        self, positions: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Map positions in ``codes`` to character offsets in the original, unnormalized texts."""
        return self.origins[positions] - self.origins[self.starts[text_indices]] - 1


def fold(texts: list[str], keep_digits: bool, gap: int = 1) -> NormalizedTexts:
    """Normalize case, punctuation and whitespace. Each text is followed by ``gap`` separators that occur in no text."""
    joined = "".join(f" {text} " + " " * gap for text in texts)
    starts = sizes_to_offsets(np.array([len(text) + 2 + gap for text in texts]))
    codes = _build_normalization_table(keep_digits).take(
        np.frombuffer(joined.encode("utf-32-le"), "<u4")
    )
    codes[starts[1:, None] - np.arange(1, gap + 1)] = GAP
    keep_mask = codes != SPACE
    keep_mask[1:] |= codes[:-1] != SPACE
    keep_mask[:1] = True
    source_positions = np.flatnonzero(keep_mask)
    return NormalizedTexts(
        codes[source_positions],
        np.searchsorted(source_positions, starts),
        source_positions,
    )


@cache
def _build_normalization_table(keep_digits: bool) -> np.ndarray:
    codes = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = codes.view("<U1")
    table = np.where(
        np.char.isalnum(characters) if keep_digits else np.char.isalpha(characters),
        codes,
        SPACE,
    )
    uppercase_codes = np.flatnonzero(np.char.isupper(characters) & (table != SPACE))
    table[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return table.astype(np.uint32)
