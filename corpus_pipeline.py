"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory, which contains ``labels``
and ``benchmark``. Every stage but the last returns the filtered documents with their columns unchanged.

The first stage drops texts that are null or have no words. Null or duplicate IDs don't conflate different texts,
duplicate rows are deduplicated, extra columns are passed through, and empty input produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from cabmeter.llm.decontamination.leaks import drop_contaminated
from cabmeter.llm.language import keep_known_languages, learn_languages
from cabmeter.llm.packing.sequences import chunk_documents, pack_chunks
from cabmeter.llm.quality.classifier import fit_classifier
from cabmeter.llm.quality.sites import keep_good_documents, extract_host_and_path
from cabmeter.llm.queries import EOS_TOKEN_ID, PACKING_TOKENIZER, load_table
from cabmeter.llm.simhash import drop_near_duplicates
from cabmeter.llm.support.sessions import with_small_batches
from cabmeter.llm.support.tokens import Vocabulary
from cabmeter.sources.files import child
from cabmeter.sources.scratch import create_temp_folder
from cabmeter.sources.tables import write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely low quality than not, based on their text and source site."""
    docs = with_small_batches(docs)
    classifier = fit_classifier(docs, load_table(spark, sf_dir, "labels"))
    return keep_good_documents(
        docs, classifier, *extract_host_and_path(col("source"), col("lang"))
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that don't match any of the corpus's labelled languages."""
    docs = with_small_batches(docs)
    return keep_known_languages(docs, learn_languages(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash similarity, keeping the one with the smallest ID in each cluster."""
    return drop_near_duplicates(with_small_batches(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark passage."""
    return drop_contaminated(
        with_small_batches(docs), load_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids``, their checksum and its position in a packed sequence."""
    chunks = chunk_documents(
        with_small_batches(docs), Vocabulary.named(PACKING_TOKENIZER, EOS_TOKEN_ID)
    )
    return pack_chunks(chunks).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet for the next stage.

    Each intermediate output is deleted as soon as the next is written, so copies of the corpus don't accumulate.
    """
    docs = load_table(spark, sf_dir, "documents")
    temp_dir = create_temp_folder(spark, "stages")
    previous_stage = None
    temp_dir.remove_at_exit()
    for name, stage in STAGES:
        docs = write_table(
            stage(spark, docs, sf_dir), child(temp_dir.path, name), overwrite=False
        )
        if previous_stage:
            temp_dir.remove(previous_stage)
        previous_stage = name
    return docs
