"""Tests for the text classifier and the host and path posteriors. Sites and low-quality texts are synthetic."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit

from cabmeter.llm.quality.classifier import TextClassifier, fit_classifier
from cabmeter.llm.quality.sites import (
    estimate_variance_components,
    keep_good_documents,
    score_quality,
    extract_host_and_path,
)
from cabmeter.llm.queries import document_quality, load_table
from cabmeter.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_clean_documents,
    generate_text,
    to_sorted_tuples,
)

SITE_COLUMNS = ("source", "lang")
LABEL_SCHEMA = "doc_id long, quality int"


class StubEvidenceModel(TextClassifier):
    """Stub classifier that parses each text as its numeric evidence score."""

    def weigh(self, texts: pa.Array) -> dict:
        return {
            "evidence": texts.cast(pa.float64()),
            "blank": np.zeros(len(texts), bool),
        }


def test_predicts_held_out_labels(spark, large_dir):
    docs_df, labels_df = (
        load_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    classifier = fit_classifier(
        docs_df, labels_df.filter("doc_id % 4 != 0"), max_training_rows=2000
    )
    scores_df = score_quality(docs_df, classifier, *map(col, SITE_COLUMNS)).select(
        "doc_id", "kept"
    )
    held_out_df = scores_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id")
    keep_rate_by_label = dict(
        held_out_df.groupBy("quality").agg(expr("avg(int(kept))")).collect()
    )
    assert keep_rate_by_label[1] > 0.99
    assert keep_rate_by_label[0] < 0.05


def test_query_scores_every_document(spark, data_dir):
    scores_df = document_quality(spark, data_dir)
    assert to_sorted_tuples(scores_df, "doc_id") == to_sorted_tuples(
        load_table(spark, data_dir, "documents"), "doc_id"
    )
    assert all(
        0 <= row.quality <= 1 and row.kept == (row.quality >= 0.5)
        for row in scores_df.collect()
    )


def test_ambiguous_text_uses_site_prior_weighted_by_sample_size(spark):
    rng = random.Random(2)
    site_means = {
        ("good", "a"): 3,
        ("good", "b"): 3,
        ("good", "c"): 3,
        ("good", "forum"): -2,
        ("fine", "a"): 2,
    }
    site_means |= {
        ("fine", "b"): 2,
        ("farm", "a"): -3,
        ("farm", "b"): -3,
        ("farm", "c"): -3,
    }
    rows = [
        (0, str(rng.gauss(mean, 2)), path, host)
        for (host, path), mean in site_means.items()
        for _ in range(60)
    ]
    probe_sites = [
        ("good", "a"),
        ("good", "new"),
        ("unknown", "a"),
        ("sparse", "a"),
        ("good", "forum"),
        ("farm", "a"),
    ]
    rows += [
        (doc_id, "0", path, host)
        for doc_id, (host, path) in enumerate([*probe_sites, ("farm", "new")], 1)
    ]
    rows += [(0, "-1", "a", "sparse"), (8, "9", "a", "farm"), (9, "-9", "a", "good")]

    scores = score_quality(
        documents(spark, rows),
        StubEvidenceModel(None, 0, good_share=0.5),
        *map(col, SITE_COLUMNS)
    ).collect()
    quality = {row.doc_id: row.quality for row in scores}
    assert all(quality[doc_id] > quality[doc_id + 1] for doc_id in range(1, 6))
    assert quality[3] == pytest.approx(np.mean([row.text_quality for row in scores]))
    assert quality[6] < quality[7] < quality[3]
    assert quality[9] < 0.5 < quality[8]
    for row in scores:
        odds = math.prod(
            prob / (1 - prob) for prob in (row.text_quality, max(row.path_quality, 0.1))
        )
        assert row.quality == pytest.approx(odds / (1 + odds))


def test_recovers_variance_components_of_known_hierarchy(spark):
    rng, path_stats = np.random.default_rng(3), []
    for host, host_mean in enumerate(rng.normal(0.6, 0.1, 1500)):
        for path_mean in rng.normal(host_mean, 0.05, rng.integers(1, 6)):
            values = rng.normal(path_mean, 0.2, rng.integers(1, 40))
            path_stats.append(
                (str(host), float(len(values)), values.sum(), values @ values)
            )
    estimates = estimate_variance_components(
        create_local_dataframe(
            spark, path_stats, "host string, n double, total double, squares double"
        )
    )
    assert vars(estimates) == pytest.approx(
        {"mean": 0.6, "hosts": 0.01, "paths": 0.0025, "documents": 0.04}, rel=0.15
    )


def test_extracts_host_and_top_level_directory_from_url(spark):
    sources = [
        "https://WWW.Example.org/wiki/a/b?c",
        "http://example.org/top.html",
        "archive 7",
        None,
    ]
    sources_df = create_local_dataframe(
        spark, [[source] for source in sources], "source string"
    )
    assert list(
        map(
            tuple,
            sources_df.select(
                *extract_host_and_path(col("source"), lit("en"))
            ).collect(),
        )
    ) == [
        ("example.org", "wiki"),
        ("example.org", ""),
        ("archive 7", "en"),
        (None, "en"),
    ]


def test_handles_edge_case_rows_and_labels(spark):
    low_quality_rows = [
        (500 + i, generate_text(80, i).replace(" ", "$$$ "), "aa", "site1")
        for i in range(30)
    ]
    labels = [
        *((doc_id, 1) for doc_id in range(90)),
        *((row[0], 0) for row in low_quality_rows),
    ]
    labels += [(None, 0), (1, None), (2, 1), (9999, 0)]
    same_id_good_row = (3000, generate_text(60, 1), "aa", "odd")
    same_id_bad_row = (3000, low_quality_rows[0][1], "aa", "odd")
    docs_df = documents(
        spark,
        [
            *make_clean_documents(90),
            *low_quality_rows,
            *EDGE_CASE_ROWS,
            same_id_good_row,
            same_id_bad_row,
        ],
    )
    classifier = fit_classifier(
        docs_df, create_local_dataframe(spark, labels, LABEL_SCHEMA)
    )

    scores_df = score_quality(docs_df, classifier, *map(col, SITE_COLUMNS))
    assert to_sorted_tuples(scores_df, "doc_id") == to_sorted_tuples(docs_df, "doc_id")
    assert (
        to_sorted_tuples(
            scores_df.filter("doc_id BETWEEN 1000 AND 1002"), "quality", "kept"
        )
        == [(0.0, False)] * 3
    )
    filtered_df = keep_good_documents(docs_df, classifier, *map(col, SITE_COLUMNS))
    assert filtered_df.columns == docs_df.columns
    filtered_rows = to_sorted_tuples(filtered_df, "doc_id", "text", "lang", "source")
    assert {*make_clean_documents(90), *EDGE_CASE_ROWS[-8:], same_id_good_row} <= set(
        filtered_rows
    )
    assert not {*low_quality_rows, same_id_bad_row} & set(filtered_rows)


@pytest.mark.parametrize("rows", [[], make_clean_documents(1), make_clean_documents(5)])
def test_keeps_all_documents_when_labels_are_empty(spark, rows):
    docs_df = documents(spark, rows)
    classifier = fit_classifier(
        docs_df, create_local_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert keep_good_documents(
        docs_df, classifier, *map(col, SITE_COLUMNS)
    ).count() == len(rows)
