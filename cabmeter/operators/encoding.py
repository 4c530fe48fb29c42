"""Category indexing, one-hot encoding, scaling and sparse feature vectors.

The vectors match those of Spark ML's StringIndexer, OneHotEncoder, StandardScaler and VectorAssembler.
They are built from joins and column expressions, which support code generation and keep the labels in a
table regardless of cardinality.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    left,
    lit,
    row_number,
    stddev_samp,
    struct,
    when,
)

from cabmeter.functions.numbers import has_multiple_values
from cabmeter.operators.joins import broadcast_if_small
from cabmeter.sources.scratch import materialize

_PREFIX_LENGTH = 3


def index_categories(df: DataFrame, categorical_cols: Sequence[str]) -> DataFrame:
    """Index each column's non-null labels from 0 by descending frequency, breaking ties by the label string.

    ``unseen_index`` is the next unused index. All columns are counted in one scan. Labels are ranked within buckets
    of equal frequency and prefix, so only a column's bucket counts go to a single task, not all of its labels.
    """
    counts = df.groupingSets(
        [[name] for name in categorical_cols], *categorical_cols
    ).agg(count("*").alias("trips"))
    labels = counts.select(
        coalesce(*(when(isnotnull(name), name) for name in categorical_cols)).alias(
            "feature"
        ),
        coalesce(*(col(name).cast("string") for name in categorical_cols)).alias(
            "label"
        ),
        "trips",
    )
    prefix = left("label", lit(_PREFIX_LENGTH)).alias("opening")
    bucket = struct("feature", (-col("trips")).alias("rarity"), prefix)
    bucketed = labels.filter(isnotnull("label")).withColumn("run", bucket)
    window = Window.partitionBy("run.feature")
    offsets = (
        bucketed.groupBy("run")
        .count()
        .select(
            "run",
            (F.sum("count").over(window.orderBy("run")) - col("count")).alias("start"),
            F.sum("count").over(window).cast("int").alias("unseen_index"),
        )
    )
    index = (
        col("start") + row_number().over(Window.partitionBy("run").orderBy("label")) - 1
    )
    return bucketed.join(offsets, "run").select(
        *labels.columns, index.cast("int").alias("label_index"), "unseen_index"
    )


def join_by_label(
    df: DataFrame, categorical_col: str, lookup: DataFrame, num_labels: int
) -> DataFrame:
    """Left-join a lookup of ``num_labels`` rows on its unique string ``label``, adding its other columns."""
    join_key = col("label").try_cast(df.schema[categorical_col].dataType)
    typed_lookup = lookup.withColumn(categorical_col, join_key).drop("label")
    joined = df.join(
        broadcast_if_small(typed_lookup, known_rows=num_labels), categorical_col, "left"
    )
    return joined.select(*df.columns, *typed_lookup.drop(categorical_col).columns)


@dataclass(frozen=True)
class CategoryEncoder:
    """Fitted one-hot encoder holding the label index and the vector size of each categorical column."""

    index: DataFrame
    sizes: Mapping[str, int]

    @classmethod
    def fit(cls, df: DataFrame, categorical_cols: Sequence[str]) -> Self:
        index = materialize(index_categories(df, categorical_cols), "category-index")
        sizes = dict(
            index.filter(col("label_index") == 0)
            .select("feature", "unseen_index")
            .collect()
        )
        return cls(index, {name: sizes.get(name, 0) for name in categorical_cols})

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the one-hot index as ``<column>_position``, which is null for null or unseen values."""
        for name, size in self.sizes.items():
            positions = self.index.filter(col("feature") == name).select(
                "label", col("label_index").alias(f"{name}_position")
            )
            df = join_by_label(df, name, positions, size)
        return df


@dataclass(frozen=True)
class Scaler:
    """Fitted scaler holding each column's sample standard deviation, or None for a constant column."""

    deviations: Mapping[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, numeric_cols: Sequence[str]) -> Self:
        stddevs = (
            when(has_multiple_values(name), stddev_samp(name)).alias(name)
            for name in numeric_cols
        )
        return cls(df.agg(*stddevs).first().asDict())

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_scaled``. Values are not mean-centered, so zero stays zero and vectors stay sparse."""
        return df.withColumns(
            {
                f"{name}_scaled": col(name) / stddev if stddev else lit(0.0)
                for name, stddev in self.deviations.items()
            }
        )


@dataclass(frozen=True)
class VectorEncoder:
    """Assembles feature vectors: one one-hot block per categorical column, then the scaled numeric columns."""

    categories: CategoryEncoder
    scaler: Scaler

    @classmethod
    def fit(
        cls, df: DataFrame, categorical_cols: Sequence[str], numeric_cols: Sequence[str]
    ) -> Self:
        return cls(
            CategoryEncoder.fit(df, categorical_cols), Scaler.fit(df, numeric_cols)
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add each row's vector in sparse form: ``vector_size``, ``vector_indices`` and ``vector_values``."""
        entries, size = [], 0
        for name, block_size in self.categories.sizes.items():
            position = col(f"{name}_position")
            entries.append((position.isNotNull(), position + size, lit(1.0)))
            size += block_size
        for name in self.scaler.deviations:
            scaled = col(f"{name}_scaled")
            entries.append((scaled != 0, lit(size), scaled))
            size += 1
        return self.scaler.transform(self.categories.transform(df)).select(
            *df.columns,
            lit(size).alias("vector_size"),
            concat(
                *(_singleton_array_if(is_set, index) for is_set, index, _ in entries)
            ).alias("vector_indices"),
            concat(
                *(_singleton_array_if(is_set, value) for is_set, _, value in entries)
            ).alias("vector_values"),
        )


def _singleton_array_if(condition: Column, value: Column) -> Column:
    return when(condition, array(value)).otherwise(array())
