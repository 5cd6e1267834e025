"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.documents import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``(node, label)``, the label being the component's smallest node.

    ``links`` has two integer columns ``(a, b)``.  Each turn points the
    neighbours of a node at its smallest neighbour, first the larger ones,
    then the smaller ones.  Components become stars around their smallest node
    in a logarithmic number of turns.  Counts of neighbours combine before the
    shuffle, so a node with very many links is no hot spot.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = _digest(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        # The smallest node of a component has no smaller neighbour and stays the centre of its star.
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(smaller.unionByName(lowest.withColumnRenamed("low", "b")).distinct(), "links")
        now = _digest(edges)
        if now == before:
            break
        before = now
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(centres)


def _digest(edges: DataFrame) -> tuple:
    """Number of edges and the sum of their hashes: equal for equal tables."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
