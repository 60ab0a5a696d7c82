"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.staging import staged


PARTS_OF_A_NODE = 64


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours are linked to
    the node's smallest neighbour, then its smaller neighbours are. Both keep components whole
    and end in stars around their smallest nodes after a few passes. A node's smallest
    neighbour is found and handed out in parts, so a hub of many links is never gathered in one task.
    """
    edges = staged(links.where("a <> b")
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = _digest(edges)
    while before[0]:
        edges = staged(_link_smaller(_link_larger(edges)), "links")
        after = _digest(edges)
        if after == before:
            break
        before = after
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select("b", "b").distinct())


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def _with_least(edges: DataFrame) -> DataFrame:
    """``edges(a, b)`` with ``m``, the smallest ``b`` of each ``a``.

    A node's links are dealt over keys of its own and their smallest ends are compared first, so
    those of a hub are never joined in one task.
    """
    dealt = edges.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(PARTS_OF_A_NODE)))
    parts = dealt.groupBy("a", "part").agg(F.min("b").alias("m"))
    least = parts.groupBy("a").agg(F.min("m").alias("m"))
    return dealt.join(parts.select("a", "part").join(least, "a"), ["a", "part"]).select("a", "b", "m")


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").union(edges.select("b", "a"))
    return _with_least(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))


def _link_smaller(edges: DataFrame) -> DataFrame:
    known = _with_least(edges)
    return known.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(known.select("a", "m")).distinct()
