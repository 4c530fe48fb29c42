"""Tests for the partitioned Katz backoff model against a recursive in-memory reference implementation."""

import math
import re
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, sin

from cabmeter.llm.katz.bundles import (
    MAX_BUNDLE_ENTRIES,
    Share,
    build_bundles,
    count_passes,
    map_parts,
    pack_bundles,
    sum_by_key,
    unpack_bundles,
)
from cabmeter.llm.katz.model import KatzModel, fit_katz
from cabmeter.llm.katz.ngrams import (
    BLOCK_BYTES,
    locate_ngrams,
    stable_sum,
    word_columns,
)
from cabmeter.llm.katz.scoring import score_documents
from cabmeter.llm.katz.smoothing import discount_ratios
from cabmeter.llm.katz.words import Codebook, text_bytes
from cabmeter.llm.queries import language_model_scores, load_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_clean_documents,
    generate_text,
    to_sorted_tuples,
)

START, END = 0, 1


def reference_tokenize(text: str | None) -> list:
    return [
        *re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ),
        END,
    ]


class ReferenceKatz:
    def __init__(self, texts: list, order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, token in self.events(text):
                for start in range(len(context) + 1):
                    self.followers[context[start:]][token] += 1
        spectra = [Counter() for _ in range(order)]
        for context, counts in self.followers.items():
            spectra[len(context)].update(counts.values())
        self.ratios = [
            discount_ratios([spectrum[count] for count in range(1, 7)])
            for spectrum in spectra
        ]
        self.unseen = max(
            1, spectra[0][1] * (spectra[0][1] - 1) // (2 * spectra[0][2] + 2)
        )
        self.totals = {
            context: counts.total() for context, counts in self.followers.items()
        }
        self.weight = cache(self.weight)

    def events(self, text: str | None) -> list[tuple]:
        tokens = (START, *reference_tokenize(text))
        return [
            (tokens[max(0, index - self.order + 1) : index], tokens[index])
            for index in range(1, len(tokens))
        ]

    def weight(self, context: tuple) -> float:
        seen_tokens = self.followers.get(context, ())
        leftover_mass = 1 - math.fsum(
            self.probability(context, token) for token in seen_tokens
        )
        if not context:
            return leftover_mass / self.unseen
        return leftover_mass / (
            1 - math.fsum(self.probability(context[1:], token) for token in seen_tokens)
        )

    def probability(self, context: tuple, token: str | int) -> float:
        if count := self.followers.get(context, {}).get(token):
            return (
                self.ratios[len(context)][min(count, 6)] * count / self.totals[context]
            )
        return self.weight(context) * (
            self.probability(context[1:], token) if context else 1
        )

    def describe(self, text: str | None) -> tuple:
        unigram_counts = self.followers[()]
        counts = [unigram_counts[token] for token in reference_tokenize(text)]
        base_score = sum(
            math.log10((count + 1) / (self.totals[()] + len(unigram_counts) + 1))
            for count in counts
        )
        score = sum(math.log10(self.probability(*event)) for event in self.events(text))
        return len(counts), sum(map(bool, counts)), base_score, score


def assert_scores(scores_df, rows: list[tuple], reference: ReferenceKatz) -> None:
    def sort_rows(score_rows) -> list:
        return sorted(score_rows, key=lambda row: (str(row[0]), row[1:]))

    actual = sort_rows(
        scores_df.select(
            "doc_id", "n_tokens", "n_known", "base_score", "score"
        ).collect()
    )
    expected = sort_rows(
        (doc_id, *reference.describe(text)) for doc_id, text, *_ in rows
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    np.testing.assert_allclose(
        [row[3:] for row in actual], [row[3:] for row in expected], rtol=1e-9
    )


def test_discounts_follow_good_turing_and_reserve_singleton_mass():
    spectrum = [1000, 300, 140, 80, 52, 36]
    ratios = discount_ratios(spectrum)
    assert ratios[1] == pytest.approx(
        (2 * 300 / 1000 - 6 * 36 / 1000) / (1 - 6 * 36 / 1000)
    )
    assert sum(
        count * spectrum[count - 1] * (1 - ratios[count]) for count in range(1, 6)
    ) == pytest.approx(1000)


@pytest.mark.parametrize(
    "spectrum",
    [[0] * 6, [9] + [0] * 5, [0, 9] * 3, [1, 50, 1, 1, 1, 1], [90, 20, 8, 9, 1, 0]],
)
def test_degenerate_frequency_spectra_yield_valid_discounts(spectrum):
    assert all(0 < ratio < 1 for ratio in discount_ratios(spectrum)[1:])


def test_counts_and_backoff_weights_are_stored_as_parquet_columns(spark, tmp_path):
    texts = [generate_text(12, seed % 20) for seed in range(25)]
    model = fit_katz(documents(spark, enumerate(texts)), str(tmp_path / "model"))
    reference = ReferenceKatz(texts, 3)
    codes = model.tables.codebook(spark).value.encode(pa.array(texts)).tolist()
    token_by_code = dict(
        zip(
            codes,
            (token for text in texts for token in (START, *reference_tokenize(text))),
            strict=True,
        )
    )

    def read_model_values(table: str, column: str, orders: list[int]) -> dict:
        return {
            tuple(
                token_by_code[row[word_column]] for word_column in word_columns(order)
            ): row[column]
            for order in orders
            for row in spark.read.parquet(f"{tmp_path}/model/{table}/{order}").collect()
        }

    counts = {
        (*context, token): count
        for context, token_counts in reference.followers.items()
        for token, count in token_counts.items()
    }
    assert read_model_values("ngrams", "count", [1, 2, 3]) == counts | {
        (START,): len(texts)
    }
    weights = {
        context: math.log10(reference.weight(context))
        for context in reference.followers
        if context
    }
    assert read_model_values("weights", "weight", [1, 2]) == pytest.approx(
        weights, rel=1e-9
    )


def test_hot_ngram_is_emitted_once_per_block_with_all_occurrences(spark):
    texts_df = (
        spark.range(500, numPartitions=1)
        .selectExpr("id AS row", "'a a a a' AS text")
        .select("row", text_bytes())
    )
    codebook = spark.sparkContext.broadcast(
        Codebook(np.zeros(0, np.uint64), np.zeros(0, np.uint32))
    )
    ngrams = locate_ngrams(texts_df, codebook, 2, BLOCK_BYTES).collect()
    assert sorted(len(ngram.rows) for ngram in ngrams) == [500, 500, 1500]


def test_stable_sum_is_independent_of_partition_count(spark):
    (total,) = {
        spark.range(5000, numPartitions=num_partitions)
        .agg(stable_sum(sin("id")))
        .first()[0]
        for num_partitions in (1, 3, 7)
    }
    assert total == pytest.approx(math.fsum(map(math.sin, range(5000))), abs=1e-13)


@pytest.mark.parametrize(
    ("order", "short_codes"), [(1, 0), (2, 10**6), (3, 50), (4, 50)]
)
def test_scores_match_reference_with_multiple_partitions_and_edge_cases(
    spark, tmp_path, order, short_codes
):
    training_rows = [
        *make_clean_documents(90),
        *EDGE_CASE_ROWS[:10],
        *EDGE_CASE_ROWS[-8:],
    ]
    fit_katz(
        documents(spark, training_rows),
        str(tmp_path / "it's a model"),
        order,
        30_000,
        short_codes,
    )
    model = KatzModel.load(spark, str(tmp_path / "it's a model"))
    assert model.tables.parts > 2
    rows = [*make_clean_documents(120), *EDGE_CASE_ROWS]
    reference = ReferenceKatz([row[1] for row in training_rows], order)
    assert_scores(
        score_documents(documents(spark, rows), model, block_bytes=50_000),
        rows,
        reference,
    )


def test_bundles_batch_ngrams_within_size_limit_under_partition_skew():
    partition_ids = np.minimum(np.arange(10_000) % 100, 3)
    bundles = build_bundles({"w1": np.arange(10_000)}, partition_ids).to_pylist()
    assert len(bundles) < 100
    assert max(len(bundle["w1"]) for bundle in bundles) == MAX_BUNDLE_ENTRIES
    assert sorted(
        (word, bundle["part"]) for bundle in bundles for word in bundle["w1"]
    ) == list(enumerate(partition_ids))


@pytest.mark.parametrize("size", [0, 1, 255, 256, 65_535, 70_000])
def test_sum_by_key_is_exact_and_factorizes_few_keys(monkeypatch, size):
    factorized_sizes = []
    original_factorize = pd.factorize
    monkeypatch.setattr(
        pd,
        "factorize",
        lambda keys: factorized_sizes.append(len(keys)) or original_factorize(keys),
    )
    first_words, second_words, counts = np.random.default_rng(0).integers(
        -200, 200, (3, size)
    )
    expected = Counter()
    for *bigram, count in zip(first_words, second_words, counts):
        expected[tuple(bigram)] += count
    actual = sum_by_key(
        {"w1": first_words, "w2": second_words, "count": counts}, ["w1", "w2"]
    )
    assert sorted(zip(zip(actual["w1"], actual["w2"]), actual["count"])) == sorted(
        expected.items()
    )
    assert sum(factorized_sizes) <= size / 4


def test_codebook_encodes_all_words_with_few_binary_searches(monkeypatch):
    rng = np.random.default_rng(0)
    search_sizes = []
    original_searchsorted = np.searchsorted
    hashes = rng.integers(2**63, 2**64, 6000, np.uint64)
    order = np.argsort(hashes[:5000])
    codebook = Codebook(hashes[order], (order + END + 1).astype(np.uint32))
    ranks = np.append(np.arange(6000), rng.zipf(1.3, 50_000) % 6000).tolist()
    monkeypatch.setattr(
        np,
        "searchsorted",
        lambda array, values: search_sizes.append(len(values))
        or original_searchsorted(array, values),
    )
    codes = codebook.shorten(
        np.append(hashes[ranks], np.array([START, END], np.uint64))
    )
    assert codes.tolist() == [
        *(rank + END + 1 if rank < 5000 else int(hashes[rank]) for rank in ranks),
        START,
        END,
    ]
    assert sum(search_sizes) < len(ranks) / 10


def test_bundle_packing_is_lossless_and_halves_small_integer_storage():
    boundary_values = [
        sign * 2**bits + offset
        for bits in (0, 15, 16, 31, 32, 62)
        for sign in (1, -1)
        for offset in (-1, 0, 1)
    ]
    words = np.array([*boundary_values, -(2**63), 2**63 - 1] * 10)
    columns = {"w1": words, "weight": np.sin(np.arange(len(words)))}
    bundles = pack_bundles(build_bundles(columns, np.zeros(len(words), np.uint8)))
    unpacked = unpack_bundles([bundles[:1], bundles[1:]], columns)
    assert all(
        unpacked[name].tobytes() == values.tobytes() for name, values in columns.items()
    )
    small_int_bundles = build_bundles(
        {"w1": np.arange(100_000)}, np.arange(100_000) % 7
    )
    assert pack_bundles(small_int_bundles).nbytes < 0.52 * small_int_bundles.nbytes


@pytest.mark.parametrize("passes", [1, 3, 6])
def test_spark_and_numpy_assign_each_word_to_the_same_single_shard(spark, passes):
    words = np.arange(-300, 300)
    shards = Share.split(passes)
    assert np.all(sum(shard.holds(words) for shard in shards) == 1)
    for shard in shards:
        shard_rows = shard.of(spark.range(-300, 300), "id").collect()
        assert [row.id for row in shard_rows] == words[shard.holds(words)].tolist()


def test_shard_read_prunes_other_partitions(spark, tmp_path):
    texts = [generate_text(60, seed) for seed in range(20)]
    tables = fit_katz(
        documents(spark, enumerate(texts)),
        str(tmp_path / "model"),
        3,
        len("".join(texts)) // 40,
    ).tables
    first_shard, second_shard = Share.split(tables.shares)
    expected = to_sorted_tuples(first_shard.of(tables.ngrams(spark, 3), "w2"))
    assert 0 < len(expected) < tables.ngrams(spark, 3).count()
    # Deliberately corrupt the files that should be pruned, so reading any of them fails the test.
    for file in (tmp_path / f"model/ngrams/3/share={second_shard.start}").glob(
        "*.parquet"
    ):
        file.write_text("no longer a table")
    assert to_sorted_tuples(tables.ngrams(spark, 3, first_shard)) == expected


def test_fit_shuffles_about_one_ngram_per_token(spark, tmp_path, monkeypatch):
    shuffled_counts = []

    def map_parts_spy(bundles, func, schema):
        if "w1" in bundles.columns:
            shuffled_counts.append(
                len(unpack_bundles(bundles.toArrow().to_batches(), ["w1"])["w1"])
            )
        return map_parts(bundles, func, schema)

    monkeypatch.setattr("cabmeter.llm.katz.model.map_parts", map_parts_spy)
    texts = [
        " ".join(map(str, words))
        for words in np.random.default_rng(0).integers(500, size=(100, 200))
    ]
    model = fit_katz(documents(spark, enumerate(texts)), str(tmp_path / "model"))
    assert 0.9 < sum(shuffled_counts) / model.smoothing.tokens < 1.2


@pytest.mark.parametrize("short_codes", [0, 40])
def test_scores_match_reference_when_trigrams_with_same_middle_word_span_multiple_runs(
    spark, tmp_path, short_codes
):
    texts = [
        " ".join(f"a{first} of b{last}" for last in range(90 + first % 20))
        for first in range(100)
    ]
    model = fit_katz(
        documents(spark, enumerate(texts)),
        str(tmp_path / "model"),
        short_codes=short_codes,
    )
    rows = list(
        enumerate(
            [
                *texts[:3],
                *(
                    f"a{index} of a{index} b{index} a{index} new"
                    for index in range(100)
                ),
            ]
        )
    )
    assert_scores(
        score_documents(documents(spark, rows), model), rows, ReferenceKatz(texts, 3)
    )


def test_end_of_text_bigram_read_prunes_other_partitions(spark, tmp_path):
    texts = [generate_text(60, seed) for seed in range(20)]
    tables = fit_katz(
        documents(spark, enumerate(texts)), str(tmp_path / "model")
    ).tables
    expected = to_sorted_tuples(tables.ngrams(spark, 2).where(col("w2") == END))
    endings_df = tables.endings(spark, 2, *Share.split(1))
    files = list(tmp_path.glob("model/ngrams/2/outer=0/*.parquet"))
    assert expected and files
    # Deliberately corrupt the files that should be pruned, so reading any of them fails the test.
    for file in files:
        file.write_text("no longer a table")
    assert to_sorted_tuples(endings_df) == expected


def test_scores_match_reference_with_multiple_passes_and_skewed_contexts(
    spark, tmp_path
):
    texts = [
        *(generate_text(60, seed).replace(" ", " of the ") for seed in range(20)),
        generate_text(1500, 20),
        "a " * 1023,
    ]
    model = fit_katz(
        documents(spark, enumerate(texts)),
        str(tmp_path / "model"),
        3,
        len("".join(texts)) // 40,
        50,
    )
    assert count_passes(model.tables.parts) == 4
    rows = list(
        enumerate(
            [
                *texts,
                *(generate_text(num_words, num_words) for num_words in range(509, 514)),
                None,
            ]
        )
    )
    assert_scores(
        score_documents(documents(spark, rows), model), rows, ReferenceKatz(texts, 3)
    )


@pytest.mark.parametrize(
    "texts", [[generate_text(12, seed) for seed in range(25)], ["a b"] * 9, [""]]
)
def test_probabilities_sum_to_one_for_every_context(texts):
    reference = ReferenceKatz(texts, 3)
    for context in (*reference.followers, ("never", "seen")):
        in_vocab_mass = math.fsum(
            reference.probability(context, token) for token in reference.followers[()]
        )
        assert in_vocab_mass + reference.unseen * reference.probability(
            context, "unknown"
        ) == pytest.approx(1, abs=1e-12)


@pytest.mark.parametrize("texts", [["a b"] * 9, [None]])
def test_tiny_corpus_assigns_nonzero_probability_to_unseen_text(spark, tmp_path, texts):
    model = fit_katz(documents(spark, enumerate(texts)), str(tmp_path / "model"))
    rows = [(1, "a b"), (2, "b a a"), (3, "new"), (4, "")]
    assert_scores(
        score_documents(documents(spark, rows), model), rows, ReferenceKatz(texts, 3)
    )


def test_handles_empty_input_and_invalid_model_paths(spark, tmp_path):
    model = fit_katz(documents(spark, []), str(tmp_path / "model"))
    assert to_sorted_tuples(
        score_documents(documents(spark, [(1, "two words")]), model)
    ) == [(1, 3, 0, 0, 0)]
    assert score_documents(documents(spark, []), model).count() == 0
    with pytest.raises(FileExistsError):
        fit_katz(documents(spark, []), model.tables.path)
    with pytest.raises(FileNotFoundError):
        KatzModel.load(spark, str(tmp_path))
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("cabmeter")
    ]


def test_query_excludes_held_out_documents_from_training(spark, data_dir):
    rows = to_sorted_tuples(load_table(spark, data_dir, "documents"), "doc_id", "text")
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows}
    reference = ReferenceKatz(
        [text for doc_id, text in rows if not held_out[doc_id]], 3
    )
    scores_df = language_model_scores(spark, data_dir)
    assert_scores(scores_df, rows, reference)
    expected = to_sorted_tuples(
        (*row, reference.totals[()]) for row in held_out.items()
    )
    assert to_sorted_tuples(scores_df, "doc_id", "held_out", "train_tokens") == expected
