"""Column statistics in long format. All columns are aggregated together so they share a single scan."""

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    dense_rank,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    spark_partition_id,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from cabmeter.functions.numbers import has_multiple_values
from cabmeter.functions.sketches import (
    merge_sketches,
    quantile_sketch,
    quantiles,
    value_count,
)
from cabmeter.operators.cleaning import PROFILES, CleaningProfile
from cabmeter.operators.joins import broadcast_if_small
from cabmeter.operators.zones import (
    ANALYSIS_NUMERIC_COLUMNS,
    BOTH_ZONES,
    select_analysis_columns,
    join_zone_attribute,
)

SUMMARIZED_COLUMNS = (*ANALYSIS_NUMERIC_COLUMNS, *BOTH_ZONES.values())

# Outlier-prone columns that the cleaning profiles apply bounds to.
BOUNDED_COLUMNS = ("total_amount", "trip_distance", "passenger_count")
TAIL_PROBABILITIES = (0.001, 0.01, 0.25, 0.5, 0.75, 0.99, 0.999)

# Per-task sketches are first merged into this many groups, so no single task has to fetch them all.
_SKETCH_GROUPS = 256

_NUMERIC_STATISTICS = {
    "mean_value": avg,
    "stdev_value": stddev_samp,
    "min_value": F.min,
    "max_value": F.max,
}


def aggregate_to_rows(
    df: DataFrame, row_exprs: Iterable[Sequence[Column]]
) -> DataFrame:
    """Evaluate all expressions in a single aggregation and return one row per item in ``row_exprs``."""
    struct_array = array(*(struct(*exprs) for exprs in row_exprs))
    return df.agg(struct_array.alias("entries")).select(inline("entries"))


def _numeric_statistics(value: Column) -> list[Column]:
    return [
        agg_func(value.cast("double")).alias(name)
        for name, agg_func in _NUMERIC_STATISTICS.items()
    ]


def _name_and_count(column: str) -> list[Column]:
    return [lit(column).alias("column_name"), count(column).alias("value_count")]


def numeric_summaries(columns: Sequence[str]) -> Column:
    """Return an aggregate expression with one struct per column: count, mean, sample stddev, min and max."""
    structs = (
        struct(*_name_and_count(name), *_numeric_statistics(col(name)))
        for name in columns
    )
    return array(*structs).alias("numbers")


def summarize_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``numeric_summaries`` and return one row per column."""
    return df.agg(numeric_summaries(columns)).select(inline("numbers"))


def _rank_zone_names(zones: DataFrame) -> DataFrame:
    named_zones = zones.filter(isnotnull("zone")).coalesce(1)
    return named_zones.withColumn(
        "name_rank", dense_rank().over(Window.orderBy("zone"))
    )


def with_zone_ranks(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add both zone names encoded as ranks in code point order. Unlike strings, ranks aggregate without a sort."""
    return join_zone_attribute(trips, _rank_zone_names(zones), "name_rank", BOTH_ZONES)


def with_zone_names(summary: DataFrame, zones: DataFrame) -> DataFrame:
    """Replace the statistics of the zone rank columns in a numeric summary with the min and max zone names."""
    rank_lookup = broadcast_if_small(
        _rank_zone_names(zones).select("name_rank", "zone").distinct()
    )
    is_zone_column = col("column_name").isin(*BOTH_ZONES.values())
    columns = summary.columns
    for bound in ("min", "max"):
        rank = when(is_zone_column, col(f"{bound}_value")).cast("int")
        zone_names = rank_lookup.toDF("name_rank", f"{bound}_text")
        summary = summary.withColumn("name_rank", rank).join(
            zone_names, "name_rank", "left"
        )
    masked_df = summary.withColumns(
        {name: when(~is_zone_column, col(name)) for name in _NUMERIC_STATISTICS}
    )
    return masked_df.select(*columns, "min_text", "max_text")


def summarize_analysis_table(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Summarize every numeric and string column of the analysis table. Unlike ``describe``, returns typed values."""
    analysis_df = select_analysis_columns(
        with_zone_ranks(trips, zones), *BOTH_ZONES.values()
    )
    return with_zone_names(
        summarize_numeric_columns(analysis_df, SUMMARIZED_COLUMNS), zones
    )


def summarize_profiles(
    trips: DataFrame,
    columns: Sequence[str],
    profiles: Sequence[CleaningProfile] = PROFILES,
) -> DataFrame:
    """Compute statistics for ``columns`` over the trips that pass each cleaning profile."""
    conditions = {profile.name: profile.condition() for profile in profiles}
    row_exprs = (
        [
            lit(profile_name).alias("profile"),
            lit(name).alias("column_name"),
            count_if(is_valid).alias("trips"),
            *_numeric_statistics(when(is_valid, col(name))),
        ]
        for profile_name, is_valid in conditions.items()
        for name in columns
    )
    return aggregate_to_rows(trips, row_exprs)


def estimate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float] = TAIL_PROBABILITIES,
    sketch_size: int = 32_768,
) -> DataFrame:
    """Compute approximate quantiles for each column. At the default sketch size, the rank error is below 0.01%."""
    partial_sketches = df.groupBy(spark_partition_id() % _SKETCH_GROUPS).agg(
        *(quantile_sketch(name, sketch_size).alias(name) for name in columns)
    )
    row_exprs = (
        [
            lit(name).alias("column_name"),
            merge_sketches(name, sketch_size).alias("sketch"),
        ]
        for name in columns
    )
    sketch = col("sketch")
    return (
        aggregate_to_rows(partial_sketches, row_exprs)
        .withColumns(
            {
                "value_count": value_count(sketch),
                "estimates": quantiles(sketch, *probabilities),
            }
        )
        .select("*", posexplode(lit(list(probabilities))).alias("place", "probability"))
        .select(
            "column_name",
            "probability",
            "value_count",
            get("estimates", "place").alias("estimate"),
        )
    )


def _safe_correlation(col_a: str, col_b: str) -> Column:
    """Compute the correlation without ``corr``, which fails on a constant column in ANSI mode even when guarded."""
    coefficient = try_divide(
        covar_pop(col_a, col_b), stddev_pop(col_a) * stddev_pop(col_b)
    )
    return when(has_multiple_values(col_a) & has_multiple_values(col_b), coefficient)


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the Pearson correlation for each pair of columns, or null if either column is constant."""
    row_exprs = (
        [
            lit(col_a).alias("column_a"),
            lit(col_b).alias("column_b"),
            _safe_correlation(col_a, col_b).alias("correlation"),
            count("*").alias("trips"),
        ]
        for col_a, col_b in combinations(columns, 2)
    )
    return aggregate_to_rows(df, row_exprs)
