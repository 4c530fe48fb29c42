"""Per-stage and end-to-end corpus pipeline tests. Low-quality, duplicate and contaminated rows are synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

import corpus_pipeline
from cabmeter.llm.queries import PACKING_TOKENIZER, load_table
from cabmeter.sources.scratch import materialize
from cabmeter.sources.tables import create_local_dataframe
from tests.llm.brute_force import token_ids
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_clean_documents,
    generate_text,
    to_sorted_tuples,
)

BENCHMARK_ITEM = generate_text(25, 800, "bb")
CLEAN_ROWS = [*make_clean_documents(60), (60, generate_text(3000, 60), "aa", "site0")]
REJECTED_ROWS_BY_STAGE = {
    "quality": [
        *(
            (doc_id, generate_text(80, doc_id).replace(" ", "### "), "aa", "site0")
            for doc_id in range(100, 120)
        ),
        (199, None),
    ],
    "language": [
        (
            200,
            generate_text(80, 200).translate(
                str.maketrans("takalominupesri", "qwqwxjyjvfgfzdb")
            ),
        )
    ],
    "near_duplicates": [
        (300, CLEAN_ROWS[0][1], "aa"),
        (301, CLEAN_ROWS[-1][1] + " tail", "aa"),
        CLEAN_ROWS[1],
    ],
    "decontamination": [
        (400, f"{generate_text(80, 400, 'bb')} {BENCHMARK_ITEM}", "bb")
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    examples = (
        REJECTED_ROWS_BY_STAGE["quality"][::2],
        [*CLEAN_ROWS[::2], *REJECTED_ROWS_BY_STAGE["language"]],
    )
    labels = [
        (row[0], quality) for quality, rows in enumerate(examples) for row in rows
    ]
    create_local_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    create_local_dataframe(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_removes_only_expected_rows(spark, folder):
    expected = [
        *CLEAN_ROWS,
        *(row for rows in REJECTED_ROWS_BY_STAGE.values() for row in rows),
    ]
    docs_df = documents(spark, expected)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs_df.columns
        docs_df = materialize(stage(spark, docs_df, folder), name)
        for row in REJECTED_ROWS_BY_STAGE[name]:
            expected.remove(row)
        assert docs_df.columns == columns
        assert to_sorted_tuples(docs_df, "doc_id", "text") == to_sorted_tuples(
            row[:2] for row in expected
        ), name


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    output_ids = {
        doc_id
        for (doc_id,) in to_sorted_tuples(
            stage(spark, documents(spark, EDGE_CASE_ROWS), folder), "doc_id"
        )
    }
    assert (
        {None, 2000, 2001, 2**63 - 1}
        <= output_ids
        <= {row[0] for row in EDGE_CASE_ROWS}
    )
    assert stage(spark, documents(spark, []), folder).count() == 0


def test_pipeline_cleans_corpus_and_packs_complete_documents(spark, data_dir):
    tokens_by_doc = {}
    chunks_df = corpus_pipeline.run(spark, data_dir)
    results_dir = Path(urlparse(chunks_df.inputFiles()[0]).path).parents[1]
    assert [entry.name for entry in results_dir.iterdir()] == ["packing"]
    for chunk in chunks_df.orderBy("piece").collect():
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    texts = dict(
        to_sorted_tuples(load_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    assert tokens_by_doc == {
        doc_id: token_ids(PACKING_TOKENIZER, texts[doc_id]) for doc_id in tokens_by_doc
    }

    benchmark_items = [
        text
        for (text,) in to_sorted_tuples(
            load_table(spark, data_dir, "benchmark"), "text"
        )
    ]
    low_quality_ids = {
        doc_id
        for (doc_id,) in to_sorted_tuples(
            load_table(spark, data_dir, "labels").filter("quality = 0"), "doc_id"
        )
    }
    assert (
        len({texts[doc_id] for doc_id in tokens_by_doc})
        == len(tokens_by_doc)
        > 0.7 * len(texts)
    )
    assert not any(
        item in texts[doc_id] for doc_id in tokens_by_doc for item in benchmark_items
    )
    assert len(low_quality_ids & set(tokens_by_doc)) < 0.05 * len(low_quality_ids)
