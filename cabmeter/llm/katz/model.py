"""Train and persist a Katz backoff model.

A seen n-gram has the probability ``discounted count / count of its context``. An unseen one has that of its suffix,
times its context's backoff weight. The weight is the probability mass freed by discounting in that context, divided by
the mass the shorter context assigns to the same unseen words, so the probabilities in every context sum to exactly one.

A model is a directory: ``ngrams`` and ``weights`` hold one table per order with one row per n-gram, ``words`` lists the
words with short codes, and ``model.json``, written last, holds the metadata. Rare n-grams are never pruned. Orders
above bigrams are partitioned by the share of the context's last word, so each pass skips most files. Most bigrams are
derived from trigram suffixes, and are partitioned separately from the ``outer`` ones, which are counted directly.
"""

from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if, desc, lit, zeroifnull

from cabmeter.llm.katz.bundles import (
    PACKED_DDL,
    Columns,
    Share,
    bundle_schema,
    count_passes,
    partition_into_bundles,
    sum_by_key_with_inverse,
    configure_partitioning,
    hash_columns,
    map_parts,
    pack,
    sum_by_key,
    take_entries,
    totals,
    unpack_bundles,
    unpack,
)
from cabmeter.llm.katz.ngrams import (
    BLOCK_BYTES,
    count_blocks,
    encode_texts,
    from_fixed_point,
    extract_ngrams,
    ngram_schema,
    to_fixed_point,
    word_columns,
)
from cabmeter.llm.katz.smoothing import MAX_DISCOUNTED_COUNT, SmoothingStats
from cabmeter.llm.katz.words import (
    END,
    MAX_SHORT_CODES,
    START,
    Codebook,
    split_words,
    text_bytes,
)
from cabmeter.llm.support.workers import map_batches, map_short_tasks, iter_text_slices
from cabmeter.sources.files import child, exists, read_json, write_json
from cabmeter.sources.scratch import create_temp_folder
from cabmeter.sources.tables import write_table

ORDER = 3

# Keep files small enough for a worker to load whole. Each file spans the entire vocabulary, so only the column
# statistics on ``total`` are useful for data skipping.
_TABLE_OPTIONS = {
    "maxRecordsPerFile": str(2**20),
    "parquet.column.statistics.enabled#total": "true",
}

# A word is a hot key if its n-grams would fill more than this fraction of a partition.
_SKEW_THRESHOLD = 1 / 4

# The target length of a stored run of n-grams, and the most it may grow by to keep an anchor's n-grams together.
_RUN_ENTRIES, _WHOLE_ENTRIES = 512, 2**13


@dataclass(frozen=True)
class ModelTables:
    """Locates and reads a model's tables. Splitting them into ``parts`` partitions gives about a block's worth each."""

    path: str
    order: int
    parts: int
    shares: int = 1

    def folder(self, table_name: str, order: int) -> str:
        """Return the path of the ``ngrams`` or ``weights`` table for an order."""
        return child(self.path, f"{table_name}/{order}")

    def ngrams(
        self, spark: SparkSession, order: int, share: Share | None = None
    ) -> DataFrame:
        """Read the words and ``count`` of an order's n-grams, optionally only those whose context ends in ``share``."""
        df = self._pruned(spark.read.parquet(self.folder("ngrams", order)), share)
        return (share.of(df, f"w{order - 1}") if share and order > 1 else df).drop(
            "share", "outer"
        )

    def files(
        self, spark: SparkSession, table_name: str, order: int, share: Share
    ) -> DataFrame:
        """Read the binary ``content`` of the table's Parquet files that may contain rows for ``share``."""
        files_df = spark.read.load(
            self.folder(table_name, order), "binaryFile", pathGlobFilter="*.parquet"
        )
        return self._pruned(files_df, share).select("content")

    def _pruned(self, df: DataFrame, share: Share | None) -> DataFrame:
        if not share or "share" not in df.columns:
            return df
        partition_values = [
            stored.start
            for stored in Share.split(self.shares)
            if stored.overlaps(share)
        ]
        return df.filter(F.col("share").isin(partition_values))

    def endings(self, spark: SparkSession, order: int, share: Share) -> DataFrame:
        """Read the subset of ``ngrams`` whose last token is ``END``."""
        if (
            order == 2
            and "outer"
            in (bigrams_df := spark.read.parquet(self.folder("ngrams", 2))).columns
        ):
            df = share.of(bigrams_df.filter(F.col("outer") == 1).drop("outer"), "w1")
        else:
            df = self.ngrams(spark, order, share)
        return df.filter(F.col(f"w{order}") == END)

    def weights(self, spark: SparkSession, order: int) -> DataFrame:
        """Read each context's words, continuation ``total`` and log10 ``weight``, for an order below the highest."""
        return spark.read.parquet(self.folder("weights", order))

    def codebook(self, spark: SparkSession) -> Broadcast:
        """Broadcast the codebook of frequent words, which has at most ``MAX_SHORT_CODES`` entries."""
        return spark.sparkContext.broadcast(
            Codebook.read(spark.read.parquet(child(self.path, "words")))
        )

    def frequent_counts(self, spark: SparkSession) -> Broadcast:
        """Broadcast the counts of the words with short codes, indexed by code."""
        unigrams = self.ngrams(spark, 1).filter(F.col("w1") >= END).toArrow()
        counts = np.bincount(
            unigrams["w1"].to_numpy(), unigrams["count"].to_numpy(), END + 1
        )
        return spark.sparkContext.broadcast(counts.astype(np.int64))


@dataclass(frozen=True)
class KatzModel:
    """A persisted Katz backoff model."""

    tables: ModelTables
    smoothing: SmoothingStats

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        """Load a model saved by ``fit_katz``. Raises ``FileNotFoundError`` if it is missing or incomplete."""
        if not (metadata := read_json(spark, child(path, "model.json"))):
            raise FileNotFoundError(f"{path} holds no language model")
        return cls(
            ModelTables(**metadata["tables"] | {"path": path}),
            SmoothingStats(**metadata["smoothing"]),
        )


def fit_katz(
    docs_df: DataFrame,
    path: str,
    order: int = ORDER,
    block_bytes: int = BLOCK_BYTES,
    short_codes: int = MAX_SHORT_CODES,
) -> KatzModel:
    """Train a model on the full ``text`` of every document and save it to ``path``, which must not exist yet.

    A text's tokens are its words plus one end token; a null or empty text has only the end token. Duplicate rows are
    counted each time. A model trained on no rows assigns probability one to every text.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    if exists(docs_df.sparkSession, path):
        raise FileExistsError(f"{path} is taken")
    texts_df = docs_df.select(text_bytes())
    num_blocks = count_blocks(texts_df, block_bytes)
    # Training shuffles are half the size of scoring shuffles.
    tables = ModelTables(path, order, num_blocks, (count_passes(num_blocks) + 1) // 2)
    texts_df, num_partitions = configure_partitioning(texts_df, num_blocks)
    spark = texts_df.sparkSession

    codebook = _write_word_counts(
        texts_df, tables, block_bytes, min(short_codes, MAX_SHORT_CODES), num_partitions
    )
    counts = tables.frequent_counts(spark)
    hot_limit = (
        END
        + 1
        + int(
            np.sum(
                counts.value[END + 1 :]
                > counts.value.sum() * _SKEW_THRESHOLD / num_partitions / tables.shares
            )
        )
    )
    partitioner = _AnchorPartitioner(counts, hot_limit, num_partitions)
    smoothing = _compute_word_stats(tables.ngrams(spark, 1))
    with create_temp_folder(spark, "codes") as temp_dir:
        codes_df = _append_and_reload(
            encode_texts(texts_df, codebook, block_bytes), child(temp_dir, "rows")
        )
        codebook.destroy()
        for ngram_order in range(3 if order > 2 else 2, order + 1):
            smoothing = _write_ngram_order(
                codes_df, tables, partitioner, smoothing, ngram_order
            )
    counts.destroy()
    model = KatzModel(tables, smoothing)
    write_json(spark, child(path, "model.json"), asdict(model))
    return model


def _append_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Append rows to a Parquet table and read the table back."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _append_to_table(df: DataFrame, path: str) -> None:
    df.write.mode("append").options(**_TABLE_OPTIONS).parquet(path)


def _write_word_counts(
    df: DataFrame,
    tables: ModelTables,
    block_bytes: int,
    limit: int,
    num_partitions: int,
) -> Broadcast:
    """Write all word counts and assign short codes to at most ``limit`` top words, never splitting tied counts."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_slices(batches, block_bytes):
            hashes, counts = np.unique(
                split_words(block["text"])[0], return_counts=True
            )
            counts = np.append(counts, [len(block), len(block)])
            word_counts = {
                "word": np.append(hashes.view(np.int64), [START, END]),
                "count": counts,
            }
            yield partition_into_bundles(
                word_counts, hash_columns(word_counts, ["word"]), num_partitions
            )

    def merge(bundles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            sum_by_key(unpack_bundles(bundles, ["word", "count"]), ["word"])
        )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = codebook.value.shorten(batch["word"].to_numpy().view(np.uint64))
            yield pa.record_batch({"w1": codes.view(np.int64), "count": batch["count"]})

    counts_df = map_parts(
        map_batches(df, count_words, bundle_schema(["word", "count"])),
        merge,
        "word long, count long",
    )
    with create_temp_folder(df.sparkSession, "words") as temp_dir:
        counts_df = write_table(counts_df, child(temp_dir, "counts"), overwrite=False)
        words_df = counts_df.filter(~F.col("word").isin(START, END))
        histogram_df = words_df.groupBy("count").agg(F.count("*").alias("words"))
        cumulative_df = histogram_df.withColumn(
            "words", F.sum("words").over(Window.orderBy(desc("count")))
        )
        min_count = (
            cumulative_df.filter(F.col("words") <= limit).agg(F.min("count")).first()[0]
        )
        write_table(
            words_df.filter(F.col("count") >= lit(min_count)),
            child(tables.path, "words"),
            overwrite=False,
        )
        codebook = tables.codebook(df.sparkSession)
        _append_to_table(
            map_short_tasks(counts_df, encode, ngram_schema(1, "count long")),
            tables.folder("ngrams", 1),
        )
    return codebook


@dataclass(frozen=True)
class _AnchorPartitioner:
    """Partitions n-grams by a subset of their words, the anchor, so that its count can be summed locally.

    The counts of ``frequent`` words are already known. Hot keys, the words with codes below ``crowded``, can therefore
    be salted with one more word to avoid partition skew.
    """

    frequent: Broadcast
    crowded: int
    parts: int

    def is_crowded(self, word_codes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hot keys: words with too many n-grams for one partition."""
        return word_codes.view(np.uint64) < self.crowded

    def deal(
        self, grams: Columns, anchor_cols: list[str], salt_col: str
    ) -> pa.RecordBatch:
        """Partition n-grams into bundles by anchor, adding ``salt_col`` if the anchor is one hot word or empty."""
        keys = {name: grams[name] for name in anchor_cols}
        if len(anchor_cols) == 1:
            keys[salt_col] = grams[salt_col] * self.is_crowded(grams[anchor_cols[0]])
        keys = keys or {salt_col: grams[salt_col]}
        return partition_into_bundles(grams, hash_columns(keys, list(keys)), self.parts)

    def counts(
        self, grams: Columns, anchor_cols: list[str], ngram_counts: np.ndarray
    ) -> np.ndarray:
        """Return the anchor count for each n-gram in a partition, given the n-gram counts."""
        if len(anchor_cols) > 1:
            return totals(hash_columns(grams, anchor_cols), ngram_counts)
        word_codes = grams[anchor_cols[0]]
        anchor_counts = self.frequent.value.take(word_codes, mode="clip")
        rare_indices = np.flatnonzero(word_codes < 0)
        anchor_counts[rare_indices] = totals(
            word_codes[rare_indices], ngram_counts[rare_indices]
        )
        return anchor_counts


def _write_ngram_order(
    codes_df: DataFrame,
    tables: ModelTables,
    partitioner: _AnchorPartitioner,
    lower_stats: SmoothingStats,
    order: int,
) -> SmoothingStats:
    """Write an order's n-grams and context weights, and return ``lower_stats`` extended with its frequency spectrum.

    Order 3 also writes the bigrams.
    """
    with create_temp_folder(codes_df.sparkSession, "counts") as temp_dir:
        runs_by_subdir = {}
        for share in Share.split(tables.shares if order > 2 else 1):
            subdir = f"/share={share.start}" if order > 2 else ""
            runs_df = _count_ngrams(
                codes_df,
                partitioner,
                order,
                partial(_is_in_share, share, f"w{order - 1}"),
            )
            runs_by_subdir[subdir] = _append_and_reload(
                runs_df, child(temp_dir, "runs") + subdir
            )
        if order == 3:
            inner_df = reduce(DataFrame.union, runs_by_subdir.values()).select(
                "pairs.*"
            )
            outer_df = _append_and_reload(
                _count_ngrams(codes_df, partitioner, 2, _is_boundary_or_rare),
                child(temp_dir, "pairs"),
            )
            lower_stats = _write_ngram_counts(
                {"/outer=0": inner_df, "/outer=1": outer_df}, tables, lower_stats, 2
            )
            _append_to_table(
                _BackoffWeightEstimator(partitioner, lower_stats, 2).scattered(
                    inner_df, outer_df
                ),
                tables.folder("weights", 1),
            )
        smoothing = _write_ngram_counts(runs_by_subdir, tables, lower_stats, order)
        for runs_df in runs_by_subdir.values():
            _append_to_table(
                _BackoffWeightEstimator(partitioner, smoothing, order).apply(runs_df),
                tables.folder("weights", order - 1),
            )
    return smoothing


def _is_in_share(share: Share, word: str, grams: Columns) -> np.ndarray:
    return share.holds(grams[word])


def _is_boundary_or_rare(pairs: Columns) -> np.ndarray:
    """Flag bigrams that start or end a text, or end in a word with no short code, whose count only they provide."""
    return (pairs["w1"] == START) | (pairs["w2"] <= END)


def _write_ngram_counts(
    runs_by_subdir: dict[str, DataFrame],
    tables: ModelTables,
    stats: SmoothingStats,
    order: int,
) -> SmoothingStats:
    """Write n-gram runs as rows to the order's subdirectories, and return ``stats`` extended with their spectrum."""
    column_names = [*word_columns(order), "count"]

    def explode_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(unpack_bundles([batch], column_names)) for batch in batches
        )

    runs_by_subdir = {
        subdir: runs_df.select(column_names)
        for subdir, runs_df in runs_by_subdir.items()
    }
    for subdir, runs_df in runs_by_subdir.items():
        ngrams_df = map_short_tasks(
            runs_df, explode_runs, ngram_schema(order, "count long not null")
        )
        _append_to_table(ngrams_df, tables.folder("ngrams", order) + subdir)
    return replace(
        stats,
        spectra=[
            *stats.spectra,
            _compute_frequency_spectrum(
                reduce(DataFrame.union, runs_by_subdir.values())
            ),
        ],
    )


def _count_ngrams(
    codes_df: DataFrame,
    partitioner: _AnchorPartitioner,
    order: int,
    predicate: Callable[[Columns], np.ndarray],
) -> DataFrame:
    """Return an order's distinct n-grams that match ``predicate``, with their counts and suffix counts.

    The anchor is the middle words, or the last word of a bigram. Each row holds a packed run of n-grams and a ``whole``
    flag (see ``_split_runs``). Trigram rows also hold a run of the non-outer bigrams in ``pairs``.
    """
    word_cols = word_columns(order)
    anchor_cols = word_cols[1:-1] or word_cols[1:]
    suffix_cols = word_cols[1:]

    def count_per_block(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            grams = extract_ngrams(block, order, predicate)
            grams["count"] = np.ones(len(grams["w1"]), np.int64)
            # Pre-aggregate only n-grams made entirely of hot words. Few of the others occur twice in a block.
            is_hot = np.logical_and.reduce(
                [partitioner.is_crowded(grams[name]) for name in word_cols]
            )
            hot_grams, is_cold = (
                sum_by_key(take_entries(grams, np.flatnonzero(is_hot)), word_cols),
                ~is_hot,
            )
            grams = {
                name: np.concatenate([hot_grams[name], values[is_cold]])
                for name, values in grams.items()
            }
            yield partitioner.deal(
                grams, anchor_cols, word_cols[-1] if order > 2 else "w1"
            )

    def merge(bundles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = _sort_by_short_codes(
            sum_by_key(unpack_bundles(bundles, [*word_cols, "count"]), word_cols),
            [*suffix_cols, "w1"],
        )
        if order == 2:
            grams["suffix_count"] = partitioner.counts(
                grams, suffix_cols, grams["count"]
            )
        else:
            shifted = {new: grams[old] for new, old in zip(word_cols, suffix_cols)}
            suffixes, group_ids = sum_by_key_with_inverse(
                shifted | {"count": grams["count"]}, word_cols[:-1]
            )
            grams["suffix_count"] = suffixes["count"].take(group_ids)
        offsets, is_whole = _split_runs(grams["w2"] & MAX_SHORT_CODES - 1, partitioner)
        runs = {name: pack(values, offsets) for name, values in grams.items()} | {
            "whole": is_whole
        }
        if order == 3:
            bigrams = take_entries(
                suffixes, np.flatnonzero(~_is_boundary_or_rare(suffixes))
            )
            bounds = offsets * len(bigrams["count"]) // offsets[-1]
            runs["pairs"] = pa.StructArray.from_arrays(
                [pack(col, bounds) for col in bigrams.values()], list(bigrams)
            )
        yield pa.record_batch(runs)

    fields = [
        *(f"{name} {PACKED_DDL}" for name in (*word_cols, "count", "suffix_count")),
        "whole boolean",
    ]
    if order == 3:
        fields.append(
            f"pairs struct<w1: {PACKED_DDL}, w2: {PACKED_DDL}, count: {PACKED_DDL}>"
        )
    return map_parts(
        map_short_tasks(
            codes_df, count_per_block, bundle_schema([*word_cols, "count"])
        ),
        merge,
        ", ".join(fields),
    )


def _split_runs(
    codes: np.ndarray, partitioner: _AnchorPartitioner
) -> tuple[np.ndarray, np.ndarray]:
    """Return a partition's run offsets and ``whole`` flags, given the sorted short codes of its anchors' first words.

    A whole run contains every n-gram of its anchors. Only hot or oversized anchors are split, into dedicated runs.
    """
    bounds = np.flatnonzero(np.diff(codes, prepend=-1, append=-1))
    starts, stops = bounds[:-1], bounds[1:]
    is_split = partitioner.is_crowded(codes[starts]) | (stops - starts > _WHOLE_ENTRIES)
    split_points = np.arange(0, len(codes), _RUN_ENTRIES)
    group_ids = np.searchsorted(stops, split_points, side="right")
    split_points = np.where(is_split[group_ids], split_points, starts[group_ids])
    offsets = np.unique(
        np.concatenate([split_points, starts[is_split], stops[is_split], stops[-1:]])
    )
    return offsets, ~is_split[np.searchsorted(stops, offsets[:-1], side="right")]


def _sort_by_short_codes(grams: Columns, sort_cols: list[str]) -> Columns:
    """Sort n-grams by the short codes of up to three words, which makes their files compress much better."""
    sort_keys = 0
    for name in sort_cols[:3]:
        sort_keys = sort_keys * MAX_SHORT_CODES + (grams[name] & MAX_SHORT_CODES - 1)
    return take_entries(grams, np.argsort(sort_keys))


def _compute_word_stats(counts_df: DataFrame) -> SmoothingStats:
    """Compute the token count, vocabulary size and unigram frequency spectrum."""
    spectrum = array(
        *(
            count_if(F.col("count") == count)
            for count in range(1, MAX_DISCOUNTED_COUNT + 2)
        )
    )
    # START is counted as a context, but it is not a token.
    tokens_df = counts_df.filter(F.col("w1") != START)
    return SmoothingStats(
        *tokens_df.agg(
            zeroifnull(F.sum("count")), F.count("*"), array(spectrum)
        ).first()
    )


def _compute_frequency_spectrum(runs_df: DataFrame) -> list[int]:
    """Count how many n-grams in the runs occur once, twice and so on."""
    counts = range(1, MAX_DISCOUNTED_COUNT + 2)

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ngram_counts, _ = unpack(batch["count"])
            yield pa.record_batch(
                {f"n{k}": [np.count_nonzero(ngram_counts == k)] for k in counts}
            )

    partials_df = map_short_tasks(
        runs_df.select("count"),
        count_per_batch,
        ", ".join(f"n{k} long" for k in counts),
    )
    return list(
        partials_df.agg(
            *(zeroifnull(F.sum(name)) for name in partials_df.columns)
        ).first()
    )


@dataclass(frozen=True)
class _BackoffWeightEstimator:
    """Computes the total count and backoff weight of each context from an order's packed n-gram runs."""

    anchors: _AnchorPartitioner
    smoothing: SmoothingStats
    order: int

    @property
    def context(self) -> list[str]:
        return word_columns(self.order - 1)

    @property
    def names(self) -> list[str]:
        return [
            *self.context,
            "total",
            "freed",
            "freed_fine",
            "suffix_count",
            "suffix_freed",
            "suffix_freed_fine",
        ]

    @property
    def schema(self) -> str:
        return ngram_schema(
            self.order - 1, "total long not null, weight double not null"
        )

    def apply(self, runs_df: DataFrame) -> DataFrame:
        """Return one row per context. Above bigrams, a context ends in the anchor, so whole runs need no shuffle."""
        runs_df = runs_df.select(*self.context, "count", "suffix_count", "whole")
        if self.order == 2:
            return self.scattered(runs_df)

        def compute_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (self._weights(self._sums(batch)) for batch in batches)

        local_weights_df = map_short_tasks(
            runs_df.filter("whole").drop("whole"), compute_weights, self.schema
        )
        return local_weights_df.union(self.scattered(runs_df.filter("NOT whole")))

    def scattered(self, *dfs: DataFrame) -> DataFrame:
        """Shuffle and aggregate the inputs into one row per context. Pre-aggregating each batch avoids hot keys."""

        def preaggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                self.anchors.deal(self._sums(batch), self.context[1:], "w1")
                for batch in batches
            )

        def compute_weights(
            bundles: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield self._weights(
                sum_by_key(unpack_bundles(bundles, self.names), self.context)
            )

        partial_dfs = (
            map_short_tasks(df.drop("whole"), preaggregate, bundle_schema(self.names))
            for df in dfs
        )
        return map_parts(
            reduce(DataFrame.union, partial_dfs), compute_weights, self.schema
        )

    def _sums(self, runs: pa.RecordBatch) -> Columns:
        grams = unpack_bundles([runs], runs.column_names)
        if "suffix_count" not in grams:
            grams["suffix_count"] = self.anchors.frequent.value.take(grams["w2"])
        values = [grams[name] for name in self.context]
        for order, counts in (
            (self.order, grams["count"]),
            (self.order - 1, grams["suffix_count"]),
        ):
            values += [
                counts,
                *to_fixed_point(counts - self.smoothing.discounted(order, counts)),
            ]
        return sum_by_key(dict(zip(self.names, values, strict=True)), self.context)

    def _weights(self, sums: Columns) -> pa.RecordBatch:
        discount, suffix_discount = (
            from_fixed_point(sums.pop(name), sums.pop(f"{name}_fine"))
            for name in ("freed", "suffix_freed")
        )
        backoff_total = (
            self.anchors.counts(sums, self.context[1:], sums["total"])
            if self.order > 2
            else self.smoothing.tokens
        )
        unseen_mass = (
            backoff_total - sums.pop("suffix_count") + suffix_discount
        ) / backoff_total
        sums["weight"] = np.log10(discount / sums["total"] / unseen_mass)
        return pa.record_batch(_sort_by_short_codes(sums, self.context[::-1]))
