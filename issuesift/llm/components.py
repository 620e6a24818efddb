"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuesift.llm.expressions import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """`id` and `component`, the smallest id reachable from it, for every id of links (`a`, `b`).

    Each round hangs all neighbours of a node on the smallest of them, first the larger
    neighbours, then the smaller ones, until every node hangs on its component's
    smallest id.  The number of rounds grows with the logarithm of the longest path.
    """
    edges = stored(_downward(links))
    before = None
    while (now := _state(edges)) != before:
        before = now
        edges = stored(_small_star(_large_star(edges)))
    roots = edges.select(F.col("low").alias("id"), F.col("low").alias("component"))
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).union(roots).distinct()


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger end to its smaller one."""
    return links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).filter("high > low").distinct()


def _state(edges: DataFrame) -> tuple:
    """Number and checksum of the edges: equal when a round changed nothing."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    return tuple(row)


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang the larger neighbours of every node on its smallest neighbour or itself."""
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(edges.select("low", "high"))
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    larger = both.filter("other > node").join(least, "node")
    return _downward(larger.select(F.col("other").alias("a"), F.col("least").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang every node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    lower = edges.join(least, "high").select(F.col("low").alias("a"), F.col("least").alias("b"))
    return _downward(lower.union(least.select("high", "least")))
