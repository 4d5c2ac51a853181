"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netmeter.llm.common import kept


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two BIGINT columns ``a`` and ``b``; their order, repeats and
    self-links do not matter.  Returns ``node`` and ``component``, one row for
    each node that is linked to another one and is not itself the smallest.

    Each round hangs the larger neighbours of every node on its smallest one
    (large star), then does the same downwards (small star), until every
    component is a star.  The number of rounds grows with the logarithm of the
    longest path.  Hubs are summed before the shuffle and joined back, so no
    task has to hold all neighbours of a node.
    """
    edges = _normal(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")))
    edges, before = _signed(edges)
    while True:
        both = edges.select(F.col("u").alias("x"), F.col("v").alias("y")).unionAll(edges.select("v", "u"))
        low = both.groupBy("x").agg(F.least("x", F.min("y")).alias("low"))
        large = _normal(both.join(low, "x").where("y > x").select(F.col("y").alias("u"), F.col("low").alias("v")))
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
        edges, after = _signed(_normal(small))
        if after == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = after


def _normal(edges: DataFrame) -> DataFrame:
    return edges.where("u != v").distinct()


def _signed(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The written edges and a signature that changes when any edge does."""
    edges = kept(edges)
    return edges, tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
