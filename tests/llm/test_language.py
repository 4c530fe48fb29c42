"""Tests for hyperdimensional language profiles: reference encoding and accuracy on held-out documents."""

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cabmeter.llm.language import (
    LetterSpace,
    count_trigrams,
    identify_languages,
    keep_known_languages,
    learn_languages,
)
from cabmeter.llm.queries import document_languages, load_table
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    make_clean_documents,
    generate_text,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def profiles(spark):
    unusable_rows = [(1, None, "no text"), (2, "7", "no letter"), (3, "a", "und")]
    return learn_languages(
        documents(spark, [*make_clean_documents(60), *unusable_rows])
    )


def test_profile_is_sum_of_bound_and_rotated_letter_vectors():
    def letter_vector(character: str, rotations: int) -> np.ndarray:
        bits = np.unpackbits(
            np.frombuffer(
                hashlib.shake_128(f"0:{ord(character)}".encode()).digest(32), np.uint8
            )
        )
        return np.roll(1 - 2 * bits.astype(int), 8 * rotations)

    normalized = " anna änna anna "
    expected = sum(
        math.ceil(math.sqrt(count))
        * letter_vector(first, 2)
        * letter_vector(middle, 1)
        * letter_vector(last, 0)
        for (first, middle, last), count in Counter(
            zip(normalized, normalized[1:], normalized[2:])
        ).items()
    )
    actual = LetterSpace(256).bundle(
        count_trigrams(pa.array(["other", "Anna, ÄNNA 12\nanna!"]), np.arange(2)), 2
    )
    assert (actual[1] == expected).all()


def test_counts_each_trigram_of_long_text_once():
    normalized = f" {LONG_TEXT.lower().replace(',', '').replace('.', '')} "
    trigrams = count_trigrams(pa.array([LONG_TEXT]), np.zeros(1, int))
    assert trigrams.counts.tolist() == list(
        Counter(zip(normalized, normalized[1:], normalized[2:])).values()
    )


def test_predicts_language_of_held_out_documents(spark, data_dir):
    rows = (
        document_languages(spark, data_dir)
        .join(load_table(spark, data_dir, "documents"), "doc_id")
        .collect()
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) / 4 < len(is_correct) < len(rows) / 2
    assert np.mean(is_correct) > 0.98
    assert all(0 <= row.score <= 1 for row in rows)


def test_prototypes_are_independent_of_partitioning(spark, profiles):
    retrained = learn_languages(
        documents(spark, make_clean_documents(60)).repartition(7)
    )
    assert retrained.languages == profiles.languages == tuple(SYLLABLES)
    assert (retrained.prototypes == profiles.prototypes).all()


def test_prediction_uses_full_text_and_ignores_metadata(spark, profiles):
    rows = [
        (
            1,
            f"{generate_text(300, 1, 'aa')} {generate_text(6000, 2, 'cc')}",
            "aa",
            "site0",
        ),
        (2, "Bergung", "aa", "site0"),
    ]
    assert to_sorted_tuples(
        identify_languages(documents(spark, rows), profiles), "doc_id", "lang_pred"
    ) == [(1, "cc"), (2, "bb")]


def test_handles_edge_case_rows(spark, profiles):
    predictions_df = identify_languages(documents(spark, EDGE_CASE_ROWS), profiles)
    assert to_sorted_tuples(predictions_df, "doc_id") == to_sorted_tuples(
        row[:1] for row in EDGE_CASE_ROWS
    )
    assert to_sorted_tuples(
        predictions_df.filter("lang_pred = 'und'"), "doc_id", "score"
    ) == [(doc_id, 0) for doc_id in (1000, 1001, 1002, 1005)]


def test_ties_resolve_to_first_language_alphabetically(spark):
    same_text_df = documents(
        spark, [(1, "the same words", "zz"), (2, "the same words", "yy")]
    )
    assert (
        to_sorted_tuples(
            identify_languages(same_text_df, learn_languages(same_text_df)), "lang_pred"
        )
        == [("yy",)] * 2
    )


def test_keeps_only_documents_in_known_languages(spark, profiles):
    known_language_rows = [*make_clean_documents(9, words=3), *EDGE_CASE_ROWS[-8:]]
    docs_df = documents(
        spark,
        [
            *known_language_rows,
            (50, None),
            (51, "123"),
            (52, "ελληνικές λέξεις που κανείς δεν έμαθε"),
        ],
    )
    filtered_df = keep_known_languages(docs_df, profiles)
    assert filtered_df.columns == docs_df.columns
    assert to_sorted_tuples(
        filtered_df, "doc_id", "text", "lang", "source"
    ) == to_sorted_tuples(known_language_rows)
    assert to_sorted_tuples(
        keep_known_languages(docs_df, profiles, wanted=["bb"]), "doc_id"
    ) == [(1,), (4,), (7,)]


def test_handles_empty_training_set(spark):
    empty_profiles = learn_languages(documents(spark, []))
    docs_df = documents(spark, [(1, "word"), (2, "42")])
    assert to_sorted_tuples(identify_languages(docs_df, empty_profiles)) == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert to_sorted_tuples(
        keep_known_languages(docs_df, empty_profiles), "doc_id"
    ) == [(1,)]
