"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import durable


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _star(edges: DataFrame, near: DataFrame) -> DataFrame:
    """Link what each node in ``edges`` points to, to the node's smallest neighbour in ``near``.

    The smallest neighbour is a plain aggregate with a map-side step, so a hub with
    millions of links costs each task one partial row.
    """
    least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    linked = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return linked


def connected_components(edges: DataFrame, max_rounds: int = 50) -> DataFrame:
    """``(node, component)`` for every node of the undirected edges ``(a, b)``; the component is its smallest node.

    Each round first hangs a node's larger neighbours below its smallest one, then does the
    same for its smaller neighbours. The number of rounds grows with the logarithm of the
    longest path. Each round's edges are written to the checkpoint folder. Edges with a null
    end, loops and repeated edges change nothing; no edges give no rows.
    """
    current = durable(edges.where("a IS NOT NULL AND b IS NOT NULL AND a <> b").select("a", "b").distinct())
    before = None
    for _ in range(max_rounds):
        both = _both_ways(current)
        large = _star(both.where("b > a"), both).where("a <> b").distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        small = _star(down, down).union(down.groupBy("a").agg(F.min("b").alias("b")))
        current = durable(small.where("a <> b").distinct())
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = current.select(F.col("b").alias("node")).distinct()
    members = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(roots.select("node", F.col("node").alias("component")))
