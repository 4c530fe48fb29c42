"""Tests that shards are evenly sized and preserve the corpus's source distribution."""

import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, when, xxhash64

from cabmeter.llm.queries import document_shards, load_table
from cabmeter.llm.sharding import assign_shards, write_shards
from cabmeter.llm.support.ranks import shuffled_ranks, pack_row_struct
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_clean_documents,
    to_sorted_tuples,
)
from tests.settings import session_settings


def assert_balanced(rows: list, num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert {
        len(slots_by_shard[shard]) - len(rows) // num_shards
        for shard in range(num_shards)
    } <= {0, 1}
    source_shard_counts = Counter((row.source, row.shard) for row in rows)
    for source, size in Counter(row.source for row in rows).items():
        assert all(
            abs(source_shard_counts[source, shard] - size / num_shards) <= 3
            for shard in range(num_shards)
        )


def test_query_shards_every_document_without_python_udfs(spark, data_dir, capsys):
    sharded_df = document_shards(spark, data_dir)
    assert_balanced(sharded_df.collect(), 16)
    texts = to_sorted_tuples(load_table(spark, data_dir, "documents"), "doc_id", "text")
    expected = to_sorted_tuples(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in texts
    )
    assert (
        to_sorted_tuples(
            sharded_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
        )
        == expected
    )
    sharded_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition|Cartesian|NestedLoop",
        capsys.readouterr().out,
    )


def test_order_depends_on_seed_but_not_partitioning(spark):
    docs_df = documents(spark, make_clean_documents(300, words=2))
    baseline, repartitioned, reseeded = (
        to_sorted_tuples(assign_shards(df, 7, seed), "doc_id", "shard", "slot")
        for df, seed in ((docs_df, 1), (docs_df.repartition(5), 1), (docs_df, 2))
    )
    assert baseline == repartitioned
    assert len(set(baseline) & set(reseeded)) < 10


def test_large_source_stays_balanced_among_many_small_sources(spark):
    docs_df = spark.range(3000).select(
        col("id").alias("doc_id"), greatest("id", lit(999)).alias("source")
    )
    large_source_counts = (
        assign_shards(docs_df, 5)
        .where("source = 999")
        .groupBy("shard")
        .count()
        .collect()
    )
    assert [size for _, size in large_source_counts] == pytest.approx(
        [200] * 5, rel=0.1
    )


def test_hot_key_and_duplicate_rows_do_not_skew_partitions(spark):
    doc_id_col = when(col("id") >= 6000, col("id")).alias("doc_id")
    docs_df = spark.range(9000).select(
        doc_id_col,
        lit("one").alias("source"),
        greatest("id", lit(3000)).alias("odd.name"),
    )
    sharded_df = assign_shards(docs_df, 4)
    assert_balanced(sharded_df.collect(), 4)
    assert to_sorted_tuples(sharded_df.drop("shard", "slot")) == to_sorted_tuples(
        docs_df
    )
    assert to_sorted_tuples(sharded_df) == to_sorted_tuples(
        assign_shards(docs_df.repartition(7), 4)
    )

    hashed_df = docs_df.select(
        pack_row_struct(docs_df),
        col("source").alias("group"),
        xxhash64("doc_id").alias("draw"),
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        partition_sizes = Counter(
            shuffled_ranks(hashed_df, 9000)
            .select("rank", spark_partition_id())
            .toArrow()[1]
            .to_pylist()
        )
    assert max(partition_sizes.values()) < 2500


@pytest.mark.parametrize(
    "rows",
    [[*EDGE_CASE_ROWS, *make_clean_documents(50, words=2)], EDGE_CASE_ROWS[:3], []],
)
def test_preserves_columns_of_edge_case_rows(spark, rows):
    docs_df = documents(spark, rows)
    sharded_df = assign_shards(docs_df.withColumn("Shard", lit("old")), 4)
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
    assert to_sorted_tuples(sharded_df.drop("shard", "slot")) == to_sorted_tuples(
        docs_df
    )
    assert_balanced(sharded_df.collect(), 4)


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, make_clean_documents(90, words=2)), 3),
        str(tmp_path),
    )
    for shard in range(3):
        files = sorted(Path(tmp_path, f"shard={shard}").glob("part-*"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(30))
