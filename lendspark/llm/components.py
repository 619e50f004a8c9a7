"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component's id is its least node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours its least neighbour, then every node links its smaller
    neighbours to the least of them.  The number of rows never grows beyond
    that of the links, and long chains halve at each turn.  A node with very
    many links is only ever reduced to its minimum and joined back, so its
    links need not meet in one task.
    """
    edges = stored(_ordered(links.select("a", "b")), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges_up = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges_up = _ordered(edges_up)
        down = _to_least(edges_up)
        linked = down.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            down.select("a", F.col("least").alias("b")))
        after = stored(_ordered(linked), "links")
        if _fingerprint(after) == _fingerprint(edges):
            break
        edges = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with the larger node first; links of a node to itself go."""
    return links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _to_least(links: DataFrame) -> DataFrame:
    """Each link with the least of its first node and all that node's neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("low")).select(
        "a", F.least("a", "low").alias("least"))
    return links.join(least, "a")


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())
