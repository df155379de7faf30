"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). No step increases the
edge count, and the number of steps grows only logarithmically with component size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from primerlake.llm.skew import with_group_min
from primerlake.session import materialize


def find_connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Return the `component_id` of each non-root `node`, given (`node`, `other`) edges.

    A component's ID is its smallest node (the root). Edge direction, duplicate edges and
    self-loops are ignored.
    """
    oriented_df = input_edges_df.filter(F.col("node") != F.col("other")).select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    edges_df = materialize(oriented_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)).distinct())
    return edges_df.withColumnRenamed("other", "component_id")


def _edge(src_col: str, dst_col: str) -> Column:
    return F.struct(F.col(src_col).alias("node"), F.col(dst_col).alias("other"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    symmetric_df = edges_df.select(
        F.inline(F.array(_edge("node", "other"), _edge("other", "node")))
    )
    neighbors_df = with_group_min(symmetric_df, ["node"], F.col("other"), "least")
    return neighbors_df.filter(F.col("other") > F.col("node")).select(
        F.col("other").alias("node"), F.least("node", "least").alias("other")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    neighbors_df = with_group_min(edges_df, ["node"], F.col("other"), "least")
    src_node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return neighbors_df.select(src_node.alias("node"), F.col("least").alias("other"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has degree one."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("node", "other")).alias("end", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.min("end").alias("end"), F.count("*").alias("edges")
    )
    return degrees_df.filter((F.col("end") == 0) & (F.col("edges") > 1)).isEmpty()
