"""Queries that run the corpus operators on the full tables in a data directory.

The directory contains ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``conversations``, each stored as
``<name>.parquet``. Where an operator's output is large, the query returns checksums instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    crc32,
    isnotnull,
    lit,
    lower,
    lpad,
    octet_length,
    sort_array,
    struct,
)

from cabmeter.llm.decontamination.leaks import find_leaks
from cabmeter.llm.embeddings.duplicates import group_similar_embeddings
from cabmeter.llm.katz.model import fit_katz
from cabmeter.llm.katz.scoring import score_documents
from cabmeter.llm.language import identify_languages, learn_languages
from cabmeter.llm.packing.sequences import chunk_documents, pack_chunks
from cabmeter.llm.quality.classifier import fit_classifier
from cabmeter.llm.quality.sites import score_quality, extract_host_and_path
from cabmeter.llm.sharding import assign_shards
from cabmeter.llm.simhash import group_near_duplicates
from cabmeter.llm.support.selection import with_row_key
from cabmeter.llm.support.tokens import Vocabulary
from cabmeter.llm.token_files.dataset import read_token_files, write_token_files
from cabmeter.sources.files import child
from cabmeter.sources.scratch import create_scratch_folder

NUM_SHARDS = 16
EOS_TOKEN_ID = 2
PACKING_TOKENIZER = "byte_bpe_50k.json"
FILE_TOKENIZER = "word_bpe_49k.json"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory using its stored schema."""
    return spark.read.parquet(child(str(data_dir), f"{name}.parquet"))


def _is_held_out(num_folds: int, holdout_fold: int) -> Column:
    """Return whether a document is in the fold excluded from training. Documents with a null id never are."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(holdout_fold)
        .alias("held_out")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being good from its text and site, and flag whether it is ``kept``."""
    docs = load_table(spark, data_dir, "documents")
    classifier = fit_classifier(docs, load_table(spark, data_dir, "labels"))
    return score_quality(
        docs, classifier, *extract_host_and_path(col("source"), col("lang"))
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint as 16 hex digits and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(load_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 1,024-token sequences and a checksum of its token ids."""
    chunks = chunk_documents(
        load_table(spark, data_dir, "documents"),
        Vocabulary.named(PACKING_TOKENIZER, EOS_TOKEN_ID),
    )
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum and position in 16 shards of equal row count, stratified by source.

    The shards are balanced by ``rows``, so adding one requires a full reshard and ``grown_shard`` is always null.
    """
    text = coalesce("text", lit(""))
    size = (octet_length(text).cast("long") + 1).alias("size")
    checksum = crc32(text).alias("text_crc32")
    sharded = assign_shards(
        load_table(spark, data_dir, "documents").select(
            "doc_id", size, checksum, "source"
        ),
        NUM_SHARDS,
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.95, its group, and whether it is the one kept."""
    return group_similar_embeddings(load_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` from training for evaluation."""
    docs = load_table(spark, data_dir, "documents")
    held_out = _is_held_out(3, 1)
    predictions = identify_languages(docs, learn_languages(docs.filter(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document is ``contaminated`` and list its ``leaks``: span, benchmark item and edit distance."""
    docs = with_row_key(load_table(spark, data_dir, "documents"))
    matches = find_leaks(docs, load_table(spark, data_dir, "benchmark"))
    leaks = matches.groupBy("doc_id").agg(
        collect_set(struct("start", "end", "item_id", "edits")).alias("leaks")
    )
    return (
        docs.select("doc_id")
        .join(leaks, "doc_id", "left")
        .select(
            col("doc_id.id").alias("doc_id"),
            isnotnull("leaks").alias("contaminated"),
            sort_array(coalesce("leaks", array())).alias("leaks"),
        )
    )


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, length and checksum."""
    path = create_scratch_folder(spark, "tokens")
    write_token_files(
        load_table(spark, data_dir, "documents"),
        path,
        Vocabulary.named(FILE_TOKENIZER, EOS_TOKEN_ID),
    )
    return (
        read_token_files(spark, path).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz trigram model. A seventh are ``held_out`` from training."""
    docs = load_table(spark, data_dir, "documents")
    held_out = _is_held_out(7, 2)
    model = fit_katz(
        docs.filter(~held_out), child(create_scratch_folder(spark, "katz"), "model")
    )
    train_tokens = lit(model.smoothing.tokens).cast("long").alias("train_tokens")
    scores = score_documents(docs, model)
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )
