"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolspeed.llm.shared import stored


def _stars(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Tie the neighbours of every node ``u`` to the smallest node among them and ``u``."""
    if both_ways:
        edges = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    tied = edges.join(least, "u")
    if both_ways:
        tied = tied.filter("v > u").select("v", "m")
    else:
        tied = tied.select("v", "m").unionByName(least.select(F.col("u").alias("v"), "m"))
    return tied.filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def connected(links: DataFrame) -> DataFrame:
    """node, root: each node of ``links`` (u, v) with the smallest node it reaches.

    Links are rewired towards smaller nodes, in turn to all and to smaller
    neighbours, until every component is a star; that takes a number of
    rounds that grows with the logarithm of the number of nodes.  Roots
    themselves are not listed.
    """
    edges = stored(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                   .filter("u > v").distinct(), "links")
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now
        edges = stored(_stars(_stars(edges, True), False), "links")
