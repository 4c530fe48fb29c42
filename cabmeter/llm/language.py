"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter is assigned a random vector of +1 and -1. A trigram is encoded by rotating its letter vectors by position
and multiplying them (binding). A text's profile is the sum of its trigram vectors (bundling), and a language's
prototype is the same sum over all its texts. The predicted language is the one whose prototype has the highest cosine
similarity to the text's profile.
"""

import hashlib
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from cabmeter.llm.support.arrays import GAP, fold
from cabmeter.llm.support.ranks import pack_row_struct
from cabmeter.llm.support.workers import (
    map_batches,
    map_texts,
    iter_text_slices,
    sanitize_text,
)

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 2000

# The cosine similarity of unrelated vectors has a standard deviation of 1 / sqrt(dimensions). A match must be at least
# this many standard deviations above zero.
MIN_Z_SCORE = 3

_LETTER_BITS = 21
_SLICE_BYTES = 2**18
_CHAR_BATCH_SIZE = 2**16
_TRIGRAM_BATCH_SIZE = 256
_COMMON_TRIGRAMS = 2**14


class TrigramCounts(NamedTuple):
    """A sparse count matrix in coordinate (COO) format, with one column per trigram and entries sorted by column."""

    trigrams: np.ndarray
    columns: np.ndarray
    rows: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class LetterSpace:
    """Random letter vectors derived from the seed, so no lookup table needs to be stored or broadcast."""

    dimensions: int = DIMENSIONS
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions < 64 or self.dimensions % 8:
            raise ValueError("The dimensions must be a multiple of 8, and at least 64")

    def bind(self, trigrams: np.ndarray) -> np.ndarray:
        """Encode trigrams as bit-packed vectors, where a set bit represents -1 and multiplication is XOR."""
        shifts = _LETTER_BITS * np.arange(3)
        letters, inverse = np.unique(
            (trigrams[:, None] >> shifts & (1 << _LETTER_BITS) - 1).ravel(),
            return_inverse=True,
        )
        digests = (
            hashlib.shake_128(f"{self.seed}:{code}".encode()).digest(
                self.dimensions // 8
            )
            for code in letters
        )
        vectors = np.frombuffer(b"".join(digests), np.uint8).reshape(
            -1, self.dimensions // 8
        )
        last, middle, first = (
            np.roll(vectors, rotation, axis=1)[inverse[rotation::3]]
            for rotation in range(3)
        )
        return first ^ middle ^ last

    def bundle(self, trigram_counts: TrigramCounts, num_profiles: int) -> np.ndarray:
        """Build a profile vector for each row of trigram counts.

        Each trigram is weighted by the square root of its count so that a few frequent ones don't dominate. Weights
        are rounded up to integers to make the sums independent of summation order.
        """
        weights = np.ceil(np.sqrt(trigram_counts.counts))
        totals = np.bincount(trigram_counts.rows, weights, num_profiles)
        exact_dtype = np.float32 if totals.max(initial=0) < 2**24 else np.float64
        negative_sums = np.zeros((num_profiles, self.dimensions), exact_dtype)
        vectors = self.bind(trigram_counts.trigrams)
        for start in range(0, len(vectors), _TRIGRAM_BATCH_SIZE):
            bits = np.unpackbits(
                vectors[start : start + _TRIGRAM_BATCH_SIZE], axis=1
            ).astype(exact_dtype)
            batch_slice = slice(
                *np.searchsorted(trigram_counts.columns, [start, start + len(bits)])
            )
            rows, inverse = np.unique(
                trigram_counts.rows[batch_slice], return_inverse=True
            )
            dense_weights = np.zeros((len(rows), len(bits)), exact_dtype)
            dense_weights[inverse, trigram_counts.columns[batch_slice] - start] = (
                weights[batch_slice]
            )
            negative_sums[rows] += dense_weights @ bits
        return totals[:, None] - 2 * negative_sums


@dataclass(frozen=True)
class LanguageProfiles:
    """The learned languages in sorted order, each with a unit-length prototype vector."""

    space: LetterSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def identify(self, texts: pa.Array) -> dict:
        """Return the nearest language and its cosine similarity for each text. Ties resolve to the first language."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            trigram_counts = count_trigrams(texts, np.arange(len(texts)))
            has_letters = np.bincount(trigram_counts.rows, minlength=len(texts)) > 0
            similarities = (
                _l2_normalize(
                    self.space.bundle(trigram_counts, len(texts))[has_letters]
                )
                @ self.prototypes.T
            )
            predictions[has_letters] = np.array(self.languages, object)[
                similarities.round(12).argmax(axis=1)
            ]
            scores[has_letters] = similarities.max(axis=1).clip(0, 1)
        return {"lang_pred": pa.array(predictions, pa.string()), "score": scores}


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1)


def count_trigrams(texts: pa.Array, row_indices: np.ndarray) -> TrigramCounts:
    """Count trigrams of letters and word boundaries. ``row_indices`` gives the output matrix row for each text."""
    normalized = fold(texts.to_pylist(), keep_digits=False)
    row_by_char = np.repeat(row_indices.astype(np.int32), np.diff(normalized.starts))
    num_rows = int(row_indices.max()) + 1

    def count_chunk(start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        codes = normalized.codes[start : start + _CHAR_BATCH_SIZE + 2].astype(np.int64)
        valid_starts = np.flatnonzero(
            (codes[:-2] != GAP) & (codes[1:-1] != GAP) & (codes[2:] != GAP)
        )
        trigrams = (codes[:-2] << _LETTER_BITS | codes[1:-1]) << _LETTER_BITS | codes[
            2:
        ]
        columns, trigrams = pd.factorize(
            trigrams.take(valid_starts), size_hint=_COMMON_TRIGRAMS
        )
        flat_indices, counts = np.unique(
            columns * num_rows + row_by_char[start:].take(valid_starts),
            return_counts=True,
        )
        return trigrams[flat_indices // num_rows], flat_indices % num_rows, counts

    trigrams, entry_rows, counts = map(
        np.concatenate,
        zip(*map(count_chunk, range(0, len(normalized.codes), _CHAR_BATCH_SIZE))),
    )
    columns, trigrams = pd.factorize(trigrams, size_hint=_COMMON_TRIGRAMS)
    flat_indices, inverse = np.unique(
        columns * num_rows + entry_rows, return_inverse=True
    )
    return TrigramCounts(
        trigrams,
        *np.divmod(flat_indices, num_rows),
        np.bincount(inverse, counts).astype(np.int64),
    )


def learn_languages(
    docs: DataFrame, space: LetterSpace = LetterSpace()
) -> LanguageProfiles:
    """Learn one prototype per ``lang`` from the full ``text`` of its documents.

    Rows with a null or ``und`` language, or with no letters, are ignored. Trigrams are counted and bundled on the
    executors, and only the prototypes are collected. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages.
    """

    def count_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, 2 * _SLICE_BYTES):
            languages = batch["lang"].dictionary_encode()
            trigram_counts = count_trigrams(batch["text"], languages.indices.to_numpy())
            columns = [
                languages.dictionary.take(trigram_counts.rows),
                trigram_counts.trigrams[trigram_counts.columns],
                trigram_counts.counts,
            ]
            yield pa.record_batch(columns, ["lang", "trigram", "count"])

    def build_partial_profiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch["lang"].dictionary_encode()
            for index, language in enumerate(languages.dictionary.to_pylist()):
                lang_batch = batch.filter(languages.indices.to_numpy() == index)
                columns = np.arange(len(lang_batch))
                trigram_counts = TrigramCounts(
                    lang_batch["trigram"].to_numpy(),
                    columns,
                    0 * columns,
                    lang_batch["count"].to_numpy(),
                )
                yield pa.record_batch(
                    {
                        "lang": [language],
                        "profile": list(space.bundle(trigram_counts, 1)),
                    }
                )

    labelled_df = docs.where(col("lang") != UNDETERMINED).select(
        sanitize_text("lang"), sanitize_text()
    )
    counts = map_batches(
        labelled_df, count_by_language, "lang string, trigram long, count long"
    )
    totals = counts.groupBy("lang", "trigram").agg(F.sum("count").alias("count"))
    sums = (
        map_batches(
            totals, build_partial_profiles, "lang string, profile array<double>"
        )
        .select("lang", posexplode("profile").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
    )
    prototype = sort_array(collect_list(struct("dimension", "value")))["value"]
    prototype_rows = sorted(
        sums.groupBy("lang").agg(prototype).limit(MAX_LANGUAGES + 1).collect()
    )
    if len(prototype_rows) > MAX_LANGUAGES:
        raise ValueError(f"The lang column holds more than {MAX_LANGUAGES} languages")
    prototypes = np.array([values for _, values in prototype_rows]).reshape(
        -1, space.dimensions
    )
    return LanguageProfiles(
        space,
        tuple(language for language, _ in prototype_rows),
        _l2_normalize(prototypes),
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return one row per document with ``doc_id``, ``lang_pred`` and ``score`` (cosine similarity from 0 to 1).

    Predictions depend only on the text. A text that is null or has no letters gets ``und`` with a score of 0, as does
    every text if no language was learned.
    """
    return _predict_languages(docs.select("doc_id", "text"), profiles)


def keep_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, wanted: Collection[str] | None = None
) -> DataFrame:
    """Filter to documents that match a learned language significantly better than chance, preserving all columns.

    ``wanted`` restricts the accepted languages. If no language was learned, every text containing a letter is kept.
    """
    if not profiles.languages:
        return docs.where(sanitize_text().rlike(r"\p{L}"))
    predictions_df = _predict_languages(
        docs.select(pack_row_struct(docs), "text"), profiles
    )
    matched_df = predictions_df.where(
        col("score") >= MIN_Z_SCORE / profiles.space.dimensions**0.5
    )
    return (
        matched_df
        if wanted is None
        else matched_df.where(col("lang_pred").isin(*wanted))
    ).select("row.*")


def _predict_languages(df: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    return map_texts(
        df, profiles.identify, "lang_pred string, score double", _SLICE_BYTES
    )
