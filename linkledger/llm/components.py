"""Connected components of a large, sparse graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns ``a``, ``b``); root is the smallest node reachable.

    Each pass ties the larger neighbours of every node to its smallest neighbour, then the smaller ones.
    The graph turns into stars around the roots in about as many passes as the logarithm of the longest
    path.  Minima are combined before the shuffle, so a node with very many links is no hot spot.
    An empty graph gives an empty table.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while (mark := _mark(links)) != seen:
        seen = mark
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        links = stored(small.select("e.a", "e.b").where("a <> b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())


def _mark(links: DataFrame) -> tuple:
    """Two figures that differ when the links do."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
