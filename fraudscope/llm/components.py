"""Connected components of a graph that is a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for the nodes of ``links`` (a, b: long).

    A link leads from the larger node to the smaller. In each round a node's links move to its
    smallest neighbour, its parent, and from there to the parent's parent, until every node is
    linked to its component's smallest node alone. Long chains halve in each round. Links are
    stored in each round, so that a lost executor doesn't bring all rounds back. Links of a node
    to itself or to null are ignored, so nodes without others are not in the result.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    edges = stored(edges, "links")
    while True:
        # Stored first, so that Spark can split the rows of a popular node in the joins.
        parents = stored(edges.groupBy("a").agg(F.min("b").alias("parent"), F.count("*").alias("links")), "links")
        above = parents.select(F.col("a").alias("b"), F.col("parent").alias("next"))
        chained = edges.join(above, "b", "left_semi")
        if parents.filter("links > 1").isEmpty() and chained.isEmpty():
            break
        moved = edges.join(parents, "a")
        moved = moved.select("a", F.col("parent").alias("b")).unionByName(moved.filter("b > parent").select(F.col("b").alias("a"), F.col("parent").alias("b")))
        moved = moved.join(above, "b", "left").select("a", F.coalesce("next", "b").alias("b"))
        edges = stored(moved.filter("a > b").distinct(), "links")
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
