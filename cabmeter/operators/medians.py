"""Exact medians and quantiles of groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    shiftright,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from cabmeter.operators.joins import broadcast_if_small
from cabmeter.sources.scratch import materialize


def describe_groups(
    df: DataFrame, key: str, column: str, bucket_width: float = 0.01
) -> DataFrame:
    """Compute the ``count``, ``mean``, sample ``stdev`` and exact ``median`` of a column per key.

    Spark's built-in median collects a group's values in one task. This builds a distributed histogram instead,
    to locate the buckets containing the two middle ranks. At the default ``bucket_width``, amounts rounded to cents
    have one distinct value per bucket, so one scan is enough. Otherwise a second scan ranks the values in just
    those buckets.
    """
    values = df.filter(col(column).isNotNull()).select(
        struct(key).alias("group"),
        floor(col(column) / bucket_width + 0.5).alias("bucket"),
        col(column).alias("value"),
    )
    median_buckets = materialize(_find_median_buckets(values), "medians")
    has_single_value = col("low") == col("high")
    resolved = median_buckets.filter(has_single_value).withColumn("value", col("low"))
    unresolved = median_buckets.filter(~has_single_value)
    if not unresolved.isEmpty():
        resolved = resolved.unionByName(_select_values_at_rank(values, unresolved))
    medians = resolved.groupBy("group", "count", "mean", "stdev").agg(
        avg("value").alias("median")
    )
    return medians.select("group.*", "count", "mean", "stdev", "median")


def _contains_rank(rank: Column) -> Column:
    return (col("before") <= rank) & (rank < col("before") + col("size"))


def _find_median_buckets(values: DataFrame) -> DataFrame:
    """Return two rows per group, one per middle rank, with its bucket, rank in that bucket and group statistics."""
    window = Window.partitionBy("group")
    size, count = col("size"), col("count")
    squared_deviations = size * (
        col("bucket_variance") + (col("bucket_mean") - col("mean")) ** 2
    )
    return (
        values.groupBy("group", "bucket")
        .agg(
            F.count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            avg("value").alias("bucket_mean"),
            var_pop("value").alias("bucket_variance"),
        )
        .withColumns(
            {
                "count": F.sum(size).over(window),
                "mean": F.sum(size * col("bucket_mean")).over(window)
                / F.sum(size).over(window),
                "before": F.sum(size).over(window.orderBy("bucket")) - size,
            }
        )
        .withColumn(
            "stdev", sqrt(try_divide(F.sum(squared_deviations).over(window), count - 1))
        )
        .withColumn(
            "rank", explode(array(shiftright(count - 1, 1), shiftright(count, 1)))
        )
        .filter(_contains_rank(col("rank")))
        .withColumn("rank", col("rank") - col("before"))
        .select("group", "bucket", "rank", "low", "high", "count", "mean", "stdev")
    )


def _select_values_at_rank(values: DataFrame, median_buckets: DataFrame) -> DataFrame:
    """Add the ``value`` at the target rank of each median bucket."""
    join_keys = ["group", "bucket"]
    target_buckets = broadcast_if_small(median_buckets)
    window = Window.partitionBy(*join_keys).orderBy("value")
    return (
        values.join(target_buckets, join_keys, "left_semi")
        .groupBy(*join_keys, "value")
        .agg(F.count("*").alias("size"))
        .withColumn("before", F.sum("size").over(window) - col("size"))
        .join(target_buckets, join_keys)
        .filter(_contains_rank(col("rank")))
        .select(*median_buckets.columns, "value")
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute a column's ``count`` and exact nearest-rank percentiles per key.

    ``quantiles`` maps output column names to fractions. Equal values are counted in a hash aggregate. A per-group
    histogram with unit-width buckets then locates each target rank, and only the values in that bucket are ranked,
    so no task receives all the values of a large group.
    """
    # A non-nullable join key stops Spark from adding a null filter to one side, so both sides share one scan.
    bucket = coalesce(floor("value"), lit(0))
    counts = (
        df.filter(isnotnull(column))
        .groupBy(*keys, col(column).alias("value"))
        .agg(F.count("*").alias("size"))
        .select(struct(*keys).alias("group"), bucket.alias("bucket"), "value", "size")
    )
    window = Window.partitionBy("group")
    size = col("size")
    targets = (
        counts.groupBy("group", "bucket")
        .agg(F.sum(size).alias("size"))
        .withColumns(
            {
                "count": F.sum(size).over(window),
                "before": F.sum(size).over(window.orderBy("bucket")) - size,
            }
        )
        .withColumn("share", explode(lit(list(quantiles.values()))))
        .withColumn("rank", greatest(ceil(col("share") * col("count")) - 1, lit(0)))
        .filter(_contains_rank(col("rank")))
        .select(
            "group",
            "bucket",
            "count",
            "share",
            (col("rank") - col("before")).alias("rank"),
        )
    )
    bucket_window = Window.partitionBy("group", "bucket", "share").orderBy("value")
    ranked = counts.join(targets, ["group", "bucket"]).withColumn(
        "before", F.sum(size).over(bucket_window) - size
    )
    agg_exprs = (
        F.max(when(col("share") == q, col("value"))).alias(name)
        for name, q in quantiles.items()
    )
    percentiles = (
        ranked.filter(_contains_rank(col("rank")))
        .groupBy("group", "count")
        .agg(*agg_exprs)
    )
    return percentiles.select("group.*", "count", *quantiles)
