"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _least(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of each node, next to each of its edges."""
    least = edges.groupBy("node").agg(F.min("to").alias("least"))
    return edges.join(least, "node")


def _larger_to_least(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
    return _least(both).where("to > node").selectExpr("to as node", "least(node, least) as to")


def _smaller_to_least(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    near = _least(edges)
    return near.selectExpr("to as node", "least as to").unionByName(
        near.selectExpr("node", "least as to")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Nodes of the linked pairs (a, b) with the smallest node they reach.

    Alternates two star operations (Kiveris et al., 2014) until every node is
    linked to its component's smallest node alone; that takes a number of
    rounds that grows with the logarithm of the input.  Returns node and
    component; the smallest nodes themselves, and unlinked ones, are left out.
    """
    edges = links.selectExpr("greatest(a, b) as node", "least(a, b) as to")
    edges = edges.where("node != to").distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(
            F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))
        ).first()
        if state == before or not state[0]:
            return edges.withColumnRenamed("to", "component")
        before = state
        edges = _smaller_to_least(_larger_to_least(edges)).where("node != to").distinct().checkpoint()
