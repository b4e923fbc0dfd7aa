"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railclock.llm.groups import join_groups, materialize_compacted


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edge_list`` has two columns of node ids, in either order. Self-loops, duplicate edges and edges
    with a null endpoint are ignored. A path of n nodes converges in about log n iterations. Each
    step is an aggregation and a join, so adjacency lists are never collected, and each step is
    materialized to the shared directory.
    """
    endpoints = edge_list.toDF("a", "b").filter("a != b")
    edges = endpoints.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    while True:
        edges = materialize_compacted(edges.distinct(), "edges")
        nodes = _aggregate_neighbours(
            edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")
        )
        if nodes.filter("least < node AND n_rows > 1").isEmpty():
            return edges.toDF("node", "root")
        edges = _small_star(materialize_compacted(_large_star(edges, nodes), "edges"))


def _aggregate_neighbours(directed_edges: DataFrame) -> DataFrame:
    """Compute each node's degree and the minimum id (``least``) among it and its neighbours."""
    nodes = directed_edges.groupBy("node").agg(
        F.least("node", F.min("other")).alias("least"), F.count("*").alias("n_rows")
    )
    return materialize_compacted(nodes, "nodes")


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_groups(edges, nodes.withColumnRenamed("node", "low"), "low", "high")
    return joined.select("high", F.col("least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    nodes = _aggregate_neighbours(edges.toDF("node", "other"))
    joined = join_groups(edges, nodes.withColumnRenamed("node", "high"), "high", "low")
    return joined.selectExpr("if(low = least, high, low) AS high", "least AS low")
