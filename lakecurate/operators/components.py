"""Connected components of a graph given as an edge table.

Each round rewires the edges twice. First every node hands its larger neighbours to its smallest
neighbour, then every node hands its smaller neighbours to the smallest of them. Chains shorten
by a constant factor each round, so even very long ones settle in few rounds, and the edges end
as stars around the smallest node of each component. Nothing is collected: a step is a
pre-aggregated minimum and a join, and its rows are written to the shared checkpoint folder, so a
lost executor repeats one step at most. Writing the minima first also leaves the join with two
plain inputs, which adaptive execution can split when one node has very many neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecurate.session import materialize


def _edge(node: str, other: str) -> list:
    return [F.col(node).alias("node"), F.col(other).alias("other")]


def _link_larger_neighbours(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node of its neighbourhood."""
    both = links.unionByName(links.select(*_edge("other", "node")))
    lowest = materialize(both.groupBy("node").agg(F.min("other").alias("low")), "component-low")
    joined = both.where("other > node").join(lowest, "node")
    return joined.select(F.col("other").alias("node"),
                         F.least("node", "low").alias("other")).distinct()


def _link_smaller_neighbours(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = materialize(links.groupBy("node").agg(F.min("other").alias("low")), "component-low")
    joined = links.join(lowest, "node").where("other > low")
    return joined.select(*_edge("other", "low")).unionByName(
        lowest.select(*_edge("node", "low"))).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node that reaches a smaller one; ``component`` is the smallest.

    The smallest node of a component and nodes without links are not returned, so a left join
    that falls back to the node itself labels all nodes. Rows with a NULL end and self-loops link
    nothing and are ignored.
    """
    links = materialize(edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(),
        "component-links")
    digest = [F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))]
    before, after = None, links.agg(*digest).first()
    while after != before:
        larger = materialize(_link_larger_neighbours(links), "component-links")
        links = materialize(_link_smaller_neighbours(larger), "component-links")
        before, after = after, links.agg(*digest).first()
    return links.select("node", F.col("other").alias("component"))
