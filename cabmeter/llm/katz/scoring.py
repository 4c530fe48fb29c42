"""Score texts with a stored Katz backoff model.

The backoff recursion runs one step per n-gram order, from highest to lowest. Each step co-partitions tokens and model
n-grams by context. A token whose n-gram was seen in training is resolved in that step. Only unmatched tokens back off
to the next step, with their first word dropped. Their context is also an n-gram of that lower order, so its backoff
weight is looked up there and each step shuffles only one model table.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from typing import ClassVar

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    zeroifnull,
)

from cabmeter.llm.katz.bundles import (
    PACKED_DDL,
    PACKED_TYPE,
    Columns,
    Share,
    bundle_schema,
    batch_to_columns,
    count_passes,
    partition_into_bundles,
    iter_partitions,
    coalesce_batches,
    configure_partitioning,
    hash_columns,
    map_parts,
    pack,
    sum_by_key,
    take_entries,
    unpack_bundles,
)
from cabmeter.llm.katz.model import KatzModel
from cabmeter.llm.katz.ngrams import (
    BLOCK_BYTES,
    get_block_codes,
    count_blocks,
    pack_code_slices,
    from_fixed_point,
    split_overlapping_chunks,
    extract_ngrams,
    to_fixed_point,
    word_columns,
)
from cabmeter.llm.katz.words import text_bytes
from cabmeter.llm.support.sessions import create_short_row_session
from cabmeter.llm.support.workers import (
    extend_schema,
    map_batches,
    map_short_tasks,
    iter_text_slices,
)
from cabmeter.sources.files import child
from cabmeter.sources.scratch import create_scratch_folder, create_temp_folder
from cabmeter.sources.tables import write_table

_SUM_COLUMNS = ["coarse", "fine", "rare", "gain_coarse", "gain_fine"]
_TOKEN_BATCH_SIZE = 2**19

# Number of low bits in a monotonically increasing id that hold the row's position within its partition.
_POSITION_BITS = 33


def score_documents(
    docs: DataFrame, model: KatzModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Tokens are the words plus an end marker, so a null or empty text has one token. Known tokens are those seen in
    training. ``score`` is the log10 probability of the text, and ``base_score`` is its log10 probability under a
    unigram model with add-one smoothing.
    """
    texts, tables = docs.select("doc_id", text_bytes()), model.tables
    num_blocks = max(tables.parts, count_blocks(texts, block_bytes))
    texts, num_partitions = configure_partitioning(texts, num_blocks)
    spark, num_passes = texts.sparkSession, count_passes(num_blocks)
    output_path = child(create_scratch_folder(spark, "scores"), "rows")
    short_row_session = create_short_row_session(spark)

    with create_temp_folder(spark, "terms") as temp_dir:
        texts = _stage_encoded_texts(
            texts, model, block_bytes, child(temp_dir, "texts"), short_row_session
        )

        def run_steps(
            steps: list[_NgramScoringStep],
            codes: Column,
            previous_df: DataFrame | None,
            name: str,
        ) -> DataFrame:
            for step in steps:
                step_df = step.apply(
                    texts.select("row", codes.alias("codes")), previous_df
                )
                step_df.write.mode("append").parquet(child(temp_dir, name))
            return short_row_session.read.schema(step_df.schema).parquet(
                child(temp_dir, name)
            )

        step_dfs = []
        for order in range(tables.order, 0, -1):
            frequent_contexts = _find_frequent_contexts(
                spark, model, order, num_partitions * num_passes
            )
            steps = [
                _NgramScoringStep(
                    model, order, frequent_contexts, num_partitions, share
                )
                for share in Share.split(num_passes if order > 1 else 1)
            ]
            codes = (
                explode("stretches")
                if order == tables.order
                else col(f"opening{order}")
            )
            step_dfs.append(
                run_steps(steps, codes, step_dfs[-1] if step_dfs else None, str(order))
            )
            # Far fewer tokens back off to the next order, so it needs fewer passes.
            num_passes = (num_passes + 2) // 3
        step_dfs.append(
            run_steps(
                [
                    _RareWordScoringStep(
                        model, 1, frequent_contexts, num_partitions, *Share.split(1)
                    )
                ],
                col("hashed"),
                None,
                "rare",
            )
        )

        sums = _union_by_name(step_dfs).where(isnotnull("row")).groupBy("row")
        sums = sums.agg(*(zeroifnull(F.sum(name)).alias(name) for name in _SUM_COLUMNS))
        scores = texts.join(sums.hint("merge"), "row").select(
            "doc_id",
            "n_tokens",
            (col("n_known") + col("rare")).alias("n_known"),
            (
                col("base_score")
                + from_fixed_point(col("gain_coarse"), col("gain_fine"))
            ).alias("base_score"),
            from_fixed_point(col("coarse"), col("fine")).alias("score"),
        )
        scores.write.parquet(output_path)
    return docs.sparkSession.read.schema(scores.schema).parquet(output_path)


def _stage_encoded_texts(
    texts: DataFrame,
    model: KatzModel,
    block_bytes: int,
    path: str,
    read_session: SparkSession,
) -> DataFrame:
    """Encode and stage each text with its ``row`` id, token counts, base score and a code column for each step.

    ``stretches`` holds overlapping chunks that cover the whole text. The leading tokens have too little context for
    the highest order, so each lower order gets an ``opening`` prefix column. Words without a short code are listed in
    ``hashed`` and treated as unknown until the rare-word step.
    """
    spark = texts.sparkSession
    order = model.tables.order
    codebook = model.tables.codebook(spark)
    frequent_counts = model.tables.frequent_counts(spark)
    prefix_lengths = {f"opening{length}": length for length in range(1, order)}

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_slices(batches, block_bytes):
            codes, offsets = get_block_codes(block, codebook)
            counts, starts, sizes = (
                frequent_counts.value.take(codes, mode="clip"),
                offsets[:-1],
                np.diff(offsets),
            )
            log_probs, hashed_indices = np.log10(
                model.smoothing.add_one_probability(counts)
            ), np.flatnonzero(codes < 0)
            log_probs[starts] = 0
            known_counts, base_scores = (
                np.add.reduceat(values, starts)
                for values in (np.sign(counts), log_probs)
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_tokens": sizes - 1,
                    "n_known": known_counts,
                    "base_score": base_scores,
                }
                | {"stretches": split_overlapping_chunks(codes, offsets, order)}
                | {
                    "hashed": pack(
                        codes[hashed_indices], np.searchsorted(hashed_indices, offsets)
                    )
                }
                | {
                    name: pack_code_slices(codes, starts, sizes.clip(max=length))
                    for name, length in prefix_lengths.items()
                }
            )

    packed_fields = ", ".join(
        f"{name} {PACKED_DDL}" for name in ("hashed", *prefix_lengths)
    )
    added_fields = f"n_tokens long, n_known long, base_score double, stretches array<{PACKED_DDL}>, {packed_fields}"
    encoded_df = map_batches(
        texts, encode_batches, extend_schema(texts.select("doc_id"), added_fields)
    )
    # Document ids may be null or duplicated, so add a surrogate key. Writing it out keeps it stable across retries.
    staged_df = write_table(
        encoded_df.withColumn("row", monotonically_increasing_id()),
        path,
        overwrite=False,
    )
    codebook.destroy()
    frequent_counts.destroy()
    # Every token carries its row id, so compact the gaps between partitions to keep the ids small.
    partition_id = shiftright("row", _POSITION_BITS)
    position = col("row") % 2**_POSITION_BITS
    stride = staged_df.agg(zeroifnull(F.max(position)) + 1).first()[0]
    return (
        read_session.read.schema(staged_df.schema)
        .parquet(path)
        .withColumn("row", partition_id * stride + position)
    )


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _find_frequent_contexts(
    spark: SparkSession, model: KatzModel, order: int, num_partitions: int
) -> Columns:
    """Collect the skewed contexts that would each fill a whole partition. There are fewer than ``num_partitions``."""
    smoothing = model.smoothing
    if order == 1:
        return {
            "total": np.array([smoothing.tokens]),
            "weight": np.array([math.log10(smoothing.unseen_probability)]),
        }
    contexts = (
        model.tables.weights(spark, order - 1)
        .where(col("total") > smoothing.tokens / num_partitions)
        .toArrow()
    )
    return {name: contexts[name].to_numpy() for name in contexts.column_names}


@dataclass(frozen=True)
class _NgramScoringStep:
    """A single scoring pass for one n-gram order.

    The skewed contexts in ``common`` are sent to every task, and their n-grams are spread across all partitions.
    """

    model: KatzModel
    order: int
    common: Columns
    parts: int
    share: Share

    terms: ClassVar[tuple[str, ...]] = ("row", "coarse", "fine")

    @property
    def words(self) -> list[str]:
        return word_columns(self.order)

    @property
    def context(self) -> list[str]:
        return self.words[:-1]

    @property
    def unsettled(self) -> list[str]:
        return ["owner", *self.context]

    def apply(self, texts: DataFrame, previous_df: DataFrame | None) -> DataFrame:
        """Return two kinds of rows: fixed-point partial scores keyed by ``row``, and packed n-grams for the next step.

        An n-gram's ``owner`` is the row id of its text, bitwise inverted if it is only a backoff weight lookup.
        """
        schema = bundle_schema([*self.words, "row"])
        input_dfs = [
            map_short_tasks(texts, self._bundle_texts, schema),
            *self._ngrams(texts.sparkSession),
        ]
        if previous_df is not None:
            backoff_df = previous_df.where(isnotnull("owner")).select(
                *self.words, col("owner").alias("row")
            )
            input_dfs.append(
                map_short_tasks(backoff_df, self._bundle_left_over, schema)
            )
        shuffled_df = (
            _union_by_name(input_dfs)
            .repartition("part")
            .sortWithinPartitions("part", isnotnull("row"))
        )
        scored_df = map_short_tasks(
            shuffled_df, self._look_up, bundle_schema([*self.terms, *self.unsettled])
        )
        fields = [
            *(f"{name} long" for name in self.terms),
            *(f"{name} {PACKED_DDL}" for name in self.unsettled),
        ]
        return map_parts(scored_df, self._add_up, ", ".join(fields))

    def _ngrams(self, spark: SparkSession) -> list[DataFrame]:
        """Load this pass's n-grams as bundles with their ``count`` and, below the highest order, their ``weight``."""
        tables = self.model.tables
        columns = [*self.words, "count"]
        if self.order == tables.order:
            return [
                self._from_files(
                    tables.files(spark, "ngrams", self.order, self.share),
                    columns,
                    columns,
                )
            ]
        # An n-gram that doesn't end a text is always followed by a token, so its total as a context equals its count.
        files = tables.files(spark, "weights", self.order, self.share)
        contexts = self._from_files(
            files, [*self.words, "total", "weight"], [*columns, "weight"]
        )
        endings = tables.endings(spark, self.order, self.share).select(
            *columns, lit(0.0).alias("weight")
        )
        return [contexts, self._from_rows(endings)]

    def _from_files(
        self, files: DataFrame, source_columns: list[str], output_columns: list[str]
    ) -> DataFrame:
        """Read and bundle ``source_columns`` of a large table, using Arrow to avoid Spark's per-value conversion."""

        def read_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for content in chain.from_iterable(batch["content"] for batch in batches):
                for file_batch in pq.ParquetFile(content.as_buffer()).iter_batches(
                    columns=source_columns, use_threads=False
                ):
                    ngrams = batch_to_columns(
                        file_batch.select(source_columns).rename_columns(output_columns)
                    )
                    yield pa.record_batch(
                        take_entries(ngrams, np.flatnonzero(self._is_due(ngrams)))
                    )

        return map_short_tasks(
            files,
            lambda batches: self._bundle_rows(read_ngrams(batches)),
            bundle_schema(output_columns),
        )

    def _from_rows(self, df: DataFrame) -> DataFrame:
        return map_short_tasks(df, self._bundle_rows, bundle_schema(df.columns))

    def _is_due(self, ngrams: Columns) -> np.ndarray:
        return self.share.holds(ngrams[(self.context or self.words)[-1]])

    def _bundle_texts(
        self, blocks: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return (
            self._bundle(extract_ngrams(block, self.order, self._is_due))
            for block in coalesce_batches(blocks)
        )

    def _bundle_rows(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return (
            self._bundle(batch_to_columns(batch)) for batch in coalesce_batches(batches)
        )

    def _bundle_left_over(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches):
            ngrams = unpack_bundles([batch], batch.column_names)
            yield self._bundle(
                take_entries(ngrams, np.flatnonzero(self._is_due(ngrams)))
            )

    def _bundle(self, entries: Columns) -> pa.RecordBatch:
        partition_keys = hash_columns(entries, self.context)
        skewed_indices = np.flatnonzero(
            pd.Index(partition_keys).isin(hash_columns(self.common, self.context))
        )
        partition_keys[skewed_indices] = hash_columns(
            take_entries(entries, skewed_indices), self.words
        )
        return partition_into_bundles(entries, partition_keys, self.parts)

    def _look_up(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Score each partition's tokens, buffering results across partitions and pre-aggregating them per text."""
        buffer, buffered_tokens = [], 0
        for partition in iter_partitions(batches):
            for scored_tokens in self._score_part(partition):
                buffer.append(scored_tokens)
                buffered_tokens += len(scored_tokens["row"])
                if buffered_tokens >= _TOKEN_BATCH_SIZE:
                    yield from self._bundle_outcome(buffer)
                    buffer, buffered_tokens = [], 0
        if buffer:
            yield from self._bundle_outcome(buffer)

    def _score_part(self, bundles: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Score one partition by buffering the model bundles, which sort first, and streaming the token batches."""
        model_batches, scorer = [], None
        for batch in bundles:
            if num_model_rows := batch["row"].null_count:
                model_batches.append(batch[:num_model_rows])
            if num_model_rows == len(batch):
                continue
            scorer = scorer or self._scorer(
                unpack_bundles(model_batches, set(batch.column_names) - {"part", "row"})
            )
            yield scorer(unpack_bundles([batch[num_model_rows:]], ["row", *self.words]))

    def _scorer(self, ngrams: Columns) -> Callable[[Columns], Columns]:
        """Index a partition's n-grams and return a function that maps its tokens to score terms and backoff n-grams."""
        ngram_index = pd.Index(hash_columns(ngrams, self.words))
        frequent_index = pd.Index(hash_columns(self.common, self.context))
        context_ids, context_index = pd.Index(
            hash_columns(ngrams, self.context)
        ).factorize()
        totals = np.append(self.common["total"], 0).take(
            frequent_index.get_indexer(context_index)
        )
        totals = np.maximum(totals, np.bincount(context_ids, ngrams["count"])).take(
            context_ids
        )
        # Lookup misses return index -1, which selects the appended zero.
        log_probs = np.append(
            np.log10(
                self.model.smoothing.discounted(self.order, ngrams["count"]) / totals
            ),
            0,
        )
        weights = np.append(ngrams.get("weight", np.zeros(0)).view(np.float64), 0)
        frequent_weights = np.append(self.common["weight"], 0)

        def score_tokens(tokens: Columns) -> Columns:
            row_ids = tokens["row"]
            positions = ngram_index.get_indexer(hash_columns(tokens, self.words))
            weight_lookups = np.flatnonzero(row_ids < 0)
            misses = np.flatnonzero((positions < 0) & (row_ids >= 0))
            terms = log_probs.take(positions)
            unmatched = take_entries(tokens, misses)
            context_keys = hash_columns(unmatched, self.context)
            frequent_positions = frequent_index.get_indexer(context_keys)
            terms[weight_lookups], terms[misses] = weights.take(
                positions[weight_lookups]
            ), frequent_weights.take(frequent_positions)
            weight_requests = take_entries(
                unmatched,
                np.flatnonzero(
                    (frequent_positions < 0)
                    & (context_index.get_indexer(context_keys) >= 0)
                ),
            )
            backoff = {
                target: np.append(unmatched[source], weight_requests[target])
                for target, source in zip(self.context, self.words[1:])
            }
            backoff["owner"] = (
                np.append(unmatched["row"], ~weight_requests["row"])
                if self.context
                else row_ids[:0]
            )
            return (
                dict(
                    zip(
                        self.terms,
                        [np.maximum(row_ids, ~row_ids), *to_fixed_point(terms)],
                        strict=True,
                    )
                )
                | backoff
            )

        return score_tokens

    def _bundle_outcome(
        self, scored_batches: list[Columns]
    ) -> Iterator[pa.RecordBatch]:
        def concat_columns(names: Sequence[str]) -> Columns:
            return {
                name: np.concatenate([batch[name] for batch in scored_batches])
                for name in names
            }

        for entries, keys in (
            (sum_by_key(concat_columns(self.terms), ["row"]), ["row"]),
            (concat_columns(self.unsettled), self.unsettled),
        ):
            yield self._widened(
                partition_into_bundles(
                    entries, hash_columns(entries, keys), self.parts
                ),
                PACKED_TYPE,
            )

    def _add_up(self, bundles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = unpack_bundles([], self.terms)
        for batch in bundles:
            partial_sums = unpack_bundles([batch], self.terms)
            sums = sum_by_key(
                {
                    name: np.concatenate([sums[name], partial_sums[name]])
                    for name in self.terms
                },
                ["row"],
            )
            yield self._widened(batch.select(self.unsettled).drop_null(), pa.int64())
        yield self._widened(pa.record_batch(sums), pa.int64())

    def _widened(self, batch: pa.RecordBatch, term_type: pa.DataType) -> pa.RecordBatch:
        """Align a batch of score terms or backoff n-grams to the combined schema, filling missing columns with nulls."""
        types = dict.fromkeys(self.terms, term_type) | dict.fromkeys(
            self.unsettled, PACKED_TYPE
        )
        columns = dict(zip(batch.column_names, batch.columns))
        partition_column = {"part": columns["part"]} if "part" in columns else {}
        return pa.record_batch(
            partition_column
            | {name: pa.nulls(len(batch), dtype) for name, dtype in types.items()}
            | columns
        )


class _RareWordScoringStep(_NgramScoringStep):
    """Scoring step that corrects each text's known-token count and base score for words without short codes."""

    terms = ("row", "rare", "gain_coarse", "gain_fine")

    def _ngrams(self, spark: SparkSession) -> list[DataFrame]:
        return [self._from_rows(self.model.tables.ngrams(spark, 1).where("w1 < 0"))]

    def _scorer(self, ngrams: Columns) -> Callable[[Columns], Columns]:
        word_index = pd.Index(ngrams["w1"])
        counts = np.append(ngrams["count"], 0)

        def score_tokens(tokens: Columns) -> Columns:
            row_ids = tokens["row"]
            token_counts = counts.take(word_index.get_indexer(tokens["w1"]))
            terms = [
                row_ids,
                np.sign(token_counts),
                *to_fixed_point(np.log10(token_counts + 1)),
            ]
            return dict(zip(self.terms, terms, strict=True)) | {"owner": row_ids[:0]}

        return score_tokens
