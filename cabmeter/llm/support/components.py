"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from cabmeter.sources.files import child
from cabmeter.sources.scratch import materialize, create_temp_folder
from cabmeter.sources.tables import write_table


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges between nodes ``a`` and ``b``, map each ``node`` to its ``root``, the smallest node in its component.

    Roots themselves are omitted. Neighbours are only aggregated or joined, never collected into a list, so nodes may
    have any degree. Every iteration is checkpointed to shared storage so that it survives executor loss.
    """
    edges = input_edges.filter("a != b").select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    with create_temp_folder(input_edges.sparkSession, "stars") as checkpoint_dir:
        for iteration in count():
            edges = write_table(
                edges.distinct(), child(checkpoint_dir, str(iteration)), overwrite=False
            )
            if _is_star_forest(edges):
                return materialize(edges, "components")
            edges = _small_star(_large_star(edges))


def with_roots(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the component ``root`` of each node in ``node_col``. An isolated node is its own root."""
    roots = connected_components(edges).withColumnRenamed("node", node_col)
    return nodes.join(roots, node_col, "left").withColumn(
        "root", coalesce("root", node_col)
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined = edges.join(
        _min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return edges.join(_min_neighbours(edges), "node").select(
        source_node.alias("node"), col("least").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has no other neighbour."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    return (
        endpoints.groupBy("node")
        .agg((F.max("is_leaf") & (F.count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )
