"""Connected components of a graph that is stored as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint_dir


def connected_components(edges: DataFrame, max_rounds: int = 50) -> DataFrame:
    """Label every node of an edge table with the smallest node it reaches.

    ``edges`` has two columns ``a`` and ``b`` of one type; the result has ``node``
    and ``root``.  Each round points the larger neighbours of every node, then
    the node itself and its smaller neighbours, at the smallest neighbour; the
    number of edges never grows, and after a few rounds every component is a
    star round its smallest node.  Only one count and one checksum per round
    reach the driver.  An empty edge table gives an empty result; NULL nodes
    and loops are ignored.
    """
    checkpoint_dir(edges.sparkSession)
    edges = _downwards(edges.select("a", "b")).checkpoint()
    before = _checksum(edges)
    for _ in range(max_rounds):
        if before[0] == 0:
            break
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = _downwards(smaller.union(lowest)).checkpoint()
        after = _checksum(edges)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _downwards(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller node."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
