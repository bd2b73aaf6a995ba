"""Groups of linked records: union-find as DataFrame steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventasol.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the smallest node that it is connected with.

    Each round hooks every node to its smallest neighbour, passes its other links on to that neighbour, and lets
    nodes point past their parent to its parent (path halving). Rounds grow with the logarithm of the longest chain.
    Links stay in the cluster; a node with very many links is reduced by partial minima before any shuffle.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    while True:
        edges = stored(edges.distinct(), "links")
        parent = edges.groupBy("a").agg(F.min("b").alias("p"), F.count("*").alias("n"))
        above = parent.select(F.col("a").alias("b"), F.col("p").alias("up"))
        if parent.where("n > 1").isEmpty() and edges.join(above, "b", "left_semi").isEmpty():
            return edges.toDF("node", "root").union(edges.select("b", "b").distinct())
        passed = edges.join(parent, "a").where("b != p").select(F.greatest("b", "p").alias("a"), F.least("b", "p").alias("b"))
        hooked = parent.select("a", F.col("p").alias("b"))
        edges = hooked.union(passed).join(above, "b", "left").select("a", F.coalesce("up", "b").alias("b"))
        # A root that has found a parent keeps its own link to it.
        edges = edges.union(hooked)
