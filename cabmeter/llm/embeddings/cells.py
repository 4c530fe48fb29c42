"""The upper levels of the cover tree, stored as DataFrames because they are too large for one task.

A cell is a node with a centre and a measured covering radius. Oversized cells are split level by level around centres
sampled from their members, until every cell fits in a task. Undecided cell pairs are refined at each level: a pair is
expanded into its child pairs, and those resolved by the distance bounds are removed from the undecided set.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_repeat,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    hypot,
    least,
    lit,
    min_by,
    pmod,
    regexp_replace,
    sequence,
    size,
    struct,
    xxhash64,
    zip_with,
)

from cabmeter.llm.embeddings.cover_tree import TOLERANCE, distance, l2_normalize
from cabmeter.llm.support.workers import extend_schema, ship_library
from cabmeter.operators.joins import broadcast_if_small
from cabmeter.sources.scratch import materialize

_MAX_CHILDREN = 64


@dataclass(frozen=True)
class CellTraversal:
    """The result of traversing the tree down to cells that fit in a task.

    ``members`` holds each vector with its ``cell`` path, such as ``64/3/0``. ``undecided`` holds the cell pairs ``a``,
    ``b`` still to be compared within a task. ``linked`` holds pairs, from any level, whose vectors are all linked.
    """

    members: DataFrame
    undecided: DataFrame
    linked: DataFrame


def to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length vectors to a matrix."""
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def traverse_cells(
    vectors: DataFrame, threshold: float, cell_values: int
) -> CellTraversal:
    """Partition (``node``, ``copies``, ``vector``) rows into cells of at most ``cell_values`` components each."""
    # Each dimensionality gets its own root, which is only paired with itself.
    members = vectors.withColumns(
        {"cell": size("vector").cast("string"), "from_centre": lit(2.0)}
    )
    cells = materialize(
        _compute_cell_stats(members).withColumn(
            "centre", lit(None).cast("array<double>")
        ),
        "cells",
    )
    undecided = cells.select(_node_struct().alias("a"), _node_struct().alias("b"))
    linked = undecided.limit(0)
    leaf_members = members.limit(0)
    capacity = greatest(floor(cell_values / col("dimensions")), lit(1))

    while not (oversized := cells.filter(col("size") > capacity)).isEmpty():
        batch_counts = broadcast_if_small(
            oversized.select("cell", ceil(col("size") / capacity).alias("loads"))
        )
        leaf_members = leaf_members.union(
            members.join(batch_counts, "cell", "left_anti").select(members.columns)
        )
        members, cells = _split_cells(
            members.join(batch_counts, "cell"), members.columns
        )
        pairs = materialize(
            _refine_cell_pairs(undecided, cells, float(distance(threshold))),
            "cell-pairs",
        )
        undecided = pairs.filter("NOT linked").drop("linked")
        linked = linked.union(pairs.filter("linked").drop("linked"))
    return CellTraversal(leaf_members.union(members), undecided, linked)


def _node_struct() -> Column:
    return struct("cell", "centre", "radius", "copies", "anchor")


def _compute_cell_stats(members: DataFrame) -> DataFrame:
    return members.groupBy("cell").agg(
        count("*").alias("size"),
        F.max(size("vector")).alias("dimensions"),
        F.max("from_centre").alias("radius"),
        F.sum("copies").alias("copies"),
        F.min("node").alias("anchor"),
    )


def _split_cells(members: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Assign members to their cell's nearest sampled centre in task-sized batches. Return members and child cells."""
    sample_hash = xxhash64("cell", "node")
    child = concat_ws(
        "/", "cell", pmod(sample_hash, least(2 * col("loads"), lit(_MAX_CHILDREN)))
    )
    sample = members.groupBy("cell", "loads", child.alias("child")).agg(
        min_by("vector", sample_hash).alias("centre")
    )
    centres = materialize(sample, "centres")

    batches = members.withColumn("load", pmod(xxhash64("node"), "loads")).groupBy(
        "cell", "load"
    )
    replicated = centres.withColumn(
        "load", explode(sequence(lit(0), col("loads") - 1))
    ).groupBy("cell", "load")
    schema = extend_schema(
        members.select("node", "copies", "vector"), "cell string, from_centre double"
    )
    ship_library(members.sparkSession)
    assigned = materialize(
        batches.cogroup(replicated)
        .applyInArrow(_assign_to_nearest_centre, schema)
        .select(columns),
        "members",
    )
    unit_centres = centres.select(
        col("child").alias("cell"), _l2_normalize(col("centre")).alias("centre")
    )
    return assigned, materialize(
        _compute_cell_stats(assigned).join(unit_centres, "cell"), "cells"
    )


def _assign_to_nearest_centre(members: pa.Table, centres: pa.Table) -> pa.Table:
    cells = pa.array([], pa.string())
    distances = np.zeros(0)
    if members.num_rows:
        members = members.sort_by("node")
        centres = centres.sort_by("child")
        cosines = (
            l2_normalize(to_matrix(members["vector"]))
            @ l2_normalize(to_matrix(centres["centre"])).T
        )
        # Vectors that differ only in magnitude are equidistant from all centres. Add jitter to spread them out.
        nearest = (
            cosines + 1e-13 * np.random.default_rng(0).random(cosines.shape)
        ).argmax(axis=1)
        cells = centres["child"].take(nearest)
        distances = distance(cosines[np.arange(len(nearest)), nearest])
    projected = members.select(["node", "copies", "vector"])
    return projected.append_column("cell", cells).append_column(
        "from_centre", pa.array(distances)
    )


def _refine_cell_pairs(
    pairs: DataFrame, cells: DataFrame, max_distance: float
) -> DataFrame:
    """Replace split cells with their children, prune pairs beyond ``max_distance`` and flag fully ``linked`` pairs."""
    pairs = pairs.withColumn("mirrored", col("a.cell") == col("b.cell"))
    children = cells.select(
        regexp_replace("cell", r"/\d+$", "").alias("parent"),
        _node_struct().alias("child"),
    )
    for side in "ab":
        pairs = pairs.withColumn("parent", col(f"{side}.cell")).join(
            children, "parent", "left"
        )
        pairs = pairs.withColumn(side, coalesce("child", side)).drop("parent", "child")
    centre_distance = coalesce(
        _length(zip_with("a.centre", "b.centre", lambda a, b: a - b)), lit(0.0)
    )
    radius_sum = col("a.radius") + col("b.radius") + TOLERANCE
    candidates = pairs.filter("NOT mirrored OR a.cell <= b.cell").filter(
        centre_distance - radius_sum <= max_distance
    )
    return candidates.select(
        "a", "b", (centre_distance + radius_sum <= max_distance).alias("linked")
    )


def _length(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: hypot(acc, x))


def _l2_normalize(vector: Column) -> Column:
    def divide_by_scalar(values: Column, divisor: Column) -> Column:
        return zip_with(
            values,
            array_repeat(divisor.cast("double"), size(values)),
            lambda a, b: a / b,
        )

    scaled = divide_by_scalar(vector, greatest(array_max(vector), -array_min(vector)))
    return divide_by_scalar(scaled, _length(scaled))
