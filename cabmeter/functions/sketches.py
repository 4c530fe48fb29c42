"""Approximate aggregates using sketches, which are compact and can be merged in any order.

Quantiles use KLL sketches (Karnin, Lang and Liberty, 2016). A sketch of size k is exact for up to k values.
Beyond that, it returns an input value with a normalized rank error below 3/k, with 99% confidence.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    hll_sketch_estimate,
    hll_union,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    when,
)


def quantile_sketch(column: str, size: int) -> Column:
    """Aggregate: build a KLL sketch of the column's non-null values."""
    return kll_sketch_agg_double(col(column).cast("double"), size)


def merge_sketches(column: str, size: int) -> Column:
    """Aggregate: merge a column of KLL sketches into one."""
    return kll_merge_agg_double(column, size)


def value_count(sketch: Column) -> Column:
    """Return the exact number of values added to a sketch."""
    return kll_sketch_get_n_double(sketch)


def quantiles(sketch: Column, *probabilities: float) -> Column:
    """Return an array with one quantile per probability, or null if the sketch is empty."""
    return when(
        value_count(sketch) > 0,
        kll_sketch_get_quantile_double(sketch, lit(list(probabilities))),
    )


def distinct_count(hll_sketch: Column) -> Column:
    """Estimate the distinct count from a HyperLogLog sketch, independent of insertion order."""
    # A sketch keeps a running estimate that depends on insertion order. The self-union discards it.
    return hll_sketch_estimate(hll_union(hll_sketch, hll_sketch))
