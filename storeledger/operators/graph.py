"""Connected components of graphs whose edges are rows.

Each round rewrites the edges so that the nodes of a component hang ever closer to
its smallest node: first every larger neighbour of a node is linked to the node's
smallest neighbour, then every node's smaller neighbours are. A chain of n links
thereby folds up in a number of rounds near log(n), and the edges never outnumber the
first ones. Each round is a few map-side combined aggregations and joins, which
adaptive execution splits when a node is very common, and a checkpoint in the shared
folder, which keeps the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def _beside(edges: DataFrame, least: DataFrame, node: str) -> DataFrame:
    """Join each node's smallest neighbour to its edges.

    The second key moves both sides anew, although ``least`` is already dealt by node; only so can
    adaptive execution split the edges of a very common node.
    """
    return (edges.withColumn("mark", F.xxhash64(node)).join(least.withColumn("mark", F.xxhash64(node)), [node, "mark"])
            .drop("mark"))


def _linked_to_smallest(edges: DataFrame) -> DataFrame:
    """One round over edges ``(hi, lo)`` with ``hi > lo``."""
    both = edges.union(edges.select(F.col("lo"), F.col("hi"))).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.min("other").alias("least"))
    smallest = smallest.select("node", F.least("node", "least").alias("least"))
    larger = (_beside(both.filter(F.col("other") > F.col("node")), smallest, "node")
              .select(F.col("other").alias("hi"), F.col("least").alias("lo")).distinct())
    smallest = larger.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = (_beside(larger, smallest, "hi").filter(F.col("lo") > F.col("least"))
             .select(F.col("lo").alias("hi"), F.col("least").alias("lo")))
    return moved.union(smallest).distinct()


def smallest_in_component(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node that an edge joins to another.

    ``component`` is the smallest node of the connected component. NULLs and edges from
    a node to itself are left out.
    """
    checkpoint_root(edges.sparkSession)
    edges = (edges.filter(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct().checkpoint())
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if tuple(now) == state:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                edges.select("lo", "lo").distinct())
        state = tuple(now)
        if not state[0]:
            return edges.toDF("node", "component")
        edges = _linked_to_smallest(edges).checkpoint()


def connected_components(nodes: DataFrame, links: DataFrame, node: str, link: str) -> DataFrame:
    """``(node, component)`` for every node; nodes that share a ``link`` value belong together.

    ``component`` is the smallest node id of the group. A link value ties each of its nodes
    to the smallest of them, so a value shared by very many nodes adds one edge per node.
    """
    checkpoint_root(nodes.sparkSession)
    links = links.select(node, link).filter(F.col(link).isNotNull() & F.col(node).isNotNull()).distinct()
    least = links.groupBy(link).agg(F.min(node).alias("_least"))
    grouped = smallest_in_component(links.join(least, link), node, "_least")
    return (nodes.select(node).distinct().join(grouped.withColumnRenamed("node", node), node, "left")
            .select(node, F.coalesce("component", node).alias("component")))
