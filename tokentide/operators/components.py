"""Scalable connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each step links nodes to the minimum node in a neighbourhood. The edge count never grows, and even a
chain converges in a logarithmic number of steps. No step collects a node's neighbours: minima are
partially aggregated before the shuffle, and joins on high-degree nodes are salted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from tokentide.operators.skew import lookup_join, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked `node` with its `component`, identified by the component's smallest node.

    `links` must have two columns of the same type. Edges are undirected; duplicates, self-loops and
    edges with a null endpoint are ignored.
    """
    src_col, dst_col = links.columns
    edges = _materialize_edges(
        links.select(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        )
    )
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    roots = edges.select("low").distinct().select("low", "low")
    return edges.union(roots).toDF("node", "component")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter("high > low").distinct(), "edges")


def _find_min_neighbours(edges: DataFrame, node: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(edges, _find_min_neighbours(edges, "low"), ["low"], "left")
    return _materialize_edges(joined.selectExpr("high", "coalesce(lowest, low) AS low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(edges, _find_min_neighbours(edges, "high"), ["high"])
    return _materialize_edges(
        joined.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a leaf (a single edge, outgoing) or a root (only incoming edges)."""
    endpoints = edges.selectExpr(
        "stack(2, high, 1, 0, low, 0, 1) AS (node, points, is_target)"
    )
    role_counts = endpoints.groupBy("node").agg(
        (F.sum("points") + F.max("is_target")).alias("roles")
    )
    return role_counts.filter("roles > 1").isEmpty()
