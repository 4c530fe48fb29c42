"""Tokenize texts and encode them as sequences of word codes.

A word's code is its 64-bit hash, so no full vocabulary table is needed. The most frequent words get short codes
instead, which doesn't affect results but lets n-grams be stored and shuffled in a few bytes.
"""

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from xxhash import xxh3_64_intdigest

from cabmeter.llm.support.arrays import SPACE, get_bytes_and_offsets

START, END = 0, 1
MAX_SHORT_CODES = 2**21

_HASHED_FLAG = np.uint64(1 << 63)
_SHORT_WORD_BYTES = 16
_WORD_BATCH_SIZE = 2**14
_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# The multipliers of the SplitMix64 finalizer.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def text_bytes() -> Column:
    """Cast ``text`` to binary, treating null as empty. Words are compared as bytes, so no UTF-8 validation is needed."""
    return coalesce(col("text").cast("binary"), lit(b"")).alias("text")


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize texts and return a flat array of word hashes with each text's offset into it.

    Only ASCII letters are lowercased, and words are split on ASCII whitespace.
    """
    lowercased = pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    content, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise("", lowercased, " ", null_handling="replace")
    )
    padded = np.append(content, np.full(_SHORT_WORD_BYTES + 1, SPACE, np.uint8))
    is_whitespace = (padded == SPACE) | (padded - np.uint8(9) <= 4)
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    batch_splits = range(_WORD_BATCH_SIZE, len(starts), _WORD_BATCH_SIZE)
    hashes = map(
        partial(_hash_words, padded),
        np.split(starts, batch_splits),
        np.split(ends, batch_splits),
    )
    return np.concatenate(list(hashes)), np.searchsorted(starts, offsets)


def _hash_words(
    content: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash short words in a vectorized pass as two 64-bit integers each, and the few longer words individually."""
    uint64_view = np.ndarray(len(content) - 7, "<u8", content, strides=1)
    sizes = ends - starts
    hashes = sizes.astype(np.uint64) * _HASH_MULTIPLIERS[0]
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        hashes ^= uint64_view[starts + offset] & _BYTE_MASKS.take(
            sizes - offset, mode="clip"
        )
        for multiplier in _HASH_MULTIPLIERS:
            hashes ^= hashes >> 31
            hashes *= multiplier
    long_indices = np.flatnonzero(sizes > _SHORT_WORD_BYTES)
    buffer = memoryview(content)
    hashes[long_indices] = [
        xxh3_64_intdigest(buffer[start:end])
        for start, end in zip(
            starts[long_indices].tolist(), ends[long_indices].tolist()
        )
    ]
    return hashes | _HASHED_FLAG


@dataclass(frozen=True)
class Codebook:
    """Mapping from frequent word hashes, sorted in ascending order, to their short codes."""

    hashes: np.ndarray
    codes: np.ndarray

    @classmethod
    def read(cls, word_counts: DataFrame) -> "Codebook":
        """Build a codebook from ``word`` and ``count`` rows, assigning codes in descending order of frequency."""
        table = word_counts.toArrow().sort_by(
            [("count", "descending"), ("word", "ascending")]
        )
        hashes = table["word"].to_numpy().view(np.uint64)
        sort_order = np.argsort(hashes)
        return cls(hashes[sort_order], (sort_order + END + 1).astype(np.uint32))

    def encode(self, texts: pa.Array) -> np.ndarray:
        """Encode texts as a flat array of word codes, wrapping each text in ``START`` and ``END``."""
        hashes, offsets = split_words(texts)
        return np.insert(
            self.shorten(hashes),
            np.repeat(offsets, 2)[1:-1],
            np.tile([START, END], len(texts)),
        )

    def shorten(self, hashes: np.ndarray) -> np.ndarray:
        """Map word hashes to codes. A lookup on the low bits resolves most, and misses fall back to binary search."""
        code_by_bucket, hash_by_code = self._guesses
        codes = code_by_bucket.take(
            hashes.view(np.int64) & len(code_by_bucket) - 1
        ).astype(np.uint64)
        misses = np.flatnonzero(hash_by_code.take(codes.view(np.int64)) != hashes)
        codes[misses] = self._search(hashes.take(misses))
        return codes

    @cached_property
    def _guesses(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables from a hash's low bits to the most frequent matching word's code, and from code to hash."""
        hash_by_code = np.arange(END + 1 + len(self.hashes), dtype=np.uint64)
        hash_by_code[self.codes] = self.hashes
        code_by_bucket = np.zeros(1 << len(hash_by_code).bit_length(), np.uint32)
        code_by_bucket[hash_by_code.view(np.int64)[::-1] & len(code_by_bucket) - 1] = (
            np.arange(len(hash_by_code), dtype=np.uint32)[::-1]
        )
        return code_by_bucket, hash_by_code

    def _search(self, hashes: np.ndarray) -> np.ndarray:
        codes = hashes.copy()
        if len(self.hashes):
            sort_order = np.argsort(codes)
            positions = np.searchsorted(self.hashes, codes[sort_order]).clip(
                max=len(self.hashes) - 1
            )
            is_match = self.hashes[positions] == codes[sort_order]
            codes[sort_order[is_match]] = self.codes[positions[is_match]]
        return codes
