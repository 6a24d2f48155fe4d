"""Connected components of a graph too large for one machine.

Edges are rewired in turns: first every larger neighbour of a node is tied to the node's
smallest neighbour, then every smaller one. The graph keeps its components and shrinks to
stars around their smallest nodes in a number of turns that grows with the logarithm of
the component size. Each turn is stored in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.session import reliable_checkpoint


def _tie(pairs: DataFrame) -> DataFrame:
    """Every ``other`` of a node with the smallest of the node and its others."""
    least = pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
    return pairs.join(least, "node")


def _turn(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    larger = _tie(both).where("other > node").select(F.col("other").alias("node"), F.col("root").alias("other"))
    tied = _tie(larger.distinct())
    smaller = tied.select(F.col("other").alias("node"), F.col("root").alias("other")).union(tied.select("node", "root"))
    return smaller.where("node <> other").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``edges`` (node, other), two long columns.

    The component is its smallest node. Nodes without an edge to another node, and edges
    with a null end, give no row; repeated and reversed edges are allowed.
    """
    digest = (F.count("*"), F.bit_xor(F.xxhash64("node", "other")))
    edges = edges.where("node <> other").select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    edges = reliable_checkpoint(edges.distinct())
    before, after = None, edges.agg(*digest).first()
    while after != before and after[0]:
        edges = reliable_checkpoint(_turn(edges))
        before, after = after, edges.agg(*digest).first()
    return edges.select("node", F.col("other").alias("component"))
