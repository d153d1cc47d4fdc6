"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vantage.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (columns a, b); root: the smallest node reachable.

    Alternates two steps until nothing changes: every node's larger neighbours are linked
    to its smallest neighbour, then its smaller ones are.  Rows never exceed the edges,
    and the smallest neighbour of a node is a partial aggregate, whatever its degree.
    """
    links = staged(_ordered(edges), "links")
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _ordered(_to_smallest(both, F.col("b") > F.col("a"), False))
        links = staged(_ordered(_to_smallest(links.select(F.col("b").alias("a"), F.col("a").alias("b")), F.lit(True), True)), "links")
        now = tuple(links.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            break
        state = now
    roots = links.select("a").distinct()
    return links.select(F.col("b").alias("node"), F.col("a").alias("root")).union(roots.select("a", "a"))


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges with the smaller node in ``a``."""
    return edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _to_smallest(edges: DataFrame, which: Column, itself: bool) -> DataFrame:
    """Link the chosen neighbours b of each a, and perhaps a itself, to the smallest of a and its neighbours."""
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), "a").alias("m"))
    moved = edges.where(which).join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest.select("a", F.col("m").alias("b"))) if itself else moved
