"""Test that ranks are exact and that skewed groups are spread across partitions."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    count,
    desc_nulls_first,
    row_number,
    spark_partition_id,
)

from cabmeter.operators.encoding import index_categories
from cabmeter.operators.ranks import with_group_rank
from tests.settings import session_settings

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def max_partition_size(rows: list) -> int:
    return max(Counter(row.task for row in rows).values())


def collect_with_partition_id(df: DataFrame) -> list:
    return df.withColumn("task", spark_partition_id()).collect()


@pytest.mark.parametrize("crowd", [100, 10_000])
def test_skewed_bucket_is_split_across_partitions_even_with_ties(spark, crowd):
    value_expr = "CASE WHEN id < 2000 THEN 2500 WHEN id % 7 > 0 THEN id END AS value"
    df = spark.range(3000).selectExpr(
        "int(id % 50 = 0) AS group", "least(id % 31, 2) AS bucket", value_expr
    )
    order = [desc_nulls_first("value")]
    window = Window.partitionBy("group")
    expected = df.select(
        "*",
        row_number().over(window.orderBy("bucket", *order)) - 1,
        count("*").over(window),
    )
    with session_settings(spark, MANY_PARTITIONS_CONF):
        actual = collect_with_partition_id(with_group_rank(df, order, crowd))
    assert Counter(row[:-1] for row in actual) == Counter(
        map(tuple, expected.collect())
    )
    assert max_partition_size(actual) < 7 * crowd


def test_equal_frequency_labels_are_indexed_across_partitions(spark):
    location_ids = [*range(3000), 7, 7, 1234]
    with session_settings(spark, MANY_PARTITIONS_CONF):
        actual = collect_with_partition_id(
            index_categories(
                spark.createDataFrame(zip(location_ids), "place long"), ["place"]
            )
        )
    counts = Counter(map(str, location_ids))
    sorted_labels = sorted(counts, key=lambda label: (-counts[label], label))
    assert sorted((row.label_index, row.label, row.unseen_index) for row in actual) == [
        (index, label, 3000) for index, label in enumerate(sorted_labels)
    ]
    assert max_partition_size(actual) < 500
