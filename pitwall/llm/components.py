"""Connected components of a distributed edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.settle import settle


def _mark(edges: DataFrame) -> tuple:
    """Edge count and an order-free checksum, which tell whether a round changed anything."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(edges: DataFrame) -> DataFrame:
    """The smallest node (``b``) that each node (``a``) of the edges can reach, for all but those smallest.

    ``edges`` has long columns ``a`` and ``b``; order, repeats and loops don't matter.  Each round
    first links a node's larger neighbours to its smallest one, then its smaller neighbours, which
    halves the depth of every component.  Only minima are gathered by node, never neighbour lists,
    and each round is written, so a lost executor costs no more than that round.
    """
    edges = settle(edges.where("a != b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct(), "edges")
    mark = _mark(edges)
    while mark[0]:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(
            F.col("a").alias("node"), F.least("a", "low").alias("low")
        )
        large = both.where("b > a").join(lowest, F.col("a") == F.col("node")).select(
            F.col("b").alias("a"), F.col("low").alias("b")
        ).distinct()
        large = settle(large, "edges")
        lowest = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        small = large.join(lowest, F.col("a") == F.col("node"))
        edges = settle(
            small.where("b != low").selectExpr("b a", "low b").union(lowest.selectExpr("node a", "low b")).distinct(),
            "edges",
        )
        before, mark = mark, _mark(edges)
        if mark == before:
            break
    return edges
