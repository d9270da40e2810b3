"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def all_stars(edges: DataFrame) -> bool:
    """Whether every node has at most one smaller neighbour, and that one none itself."""
    ends = edges.selectExpr("inline(array(struct(a AS node, 1 AS down, 0 AS up), struct(b AS node, 0 AS down, 1 AS up)))")
    return ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up")).where("down > 1 OR down = 1 AND up = 1").isEmpty()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (a, b) that reaches a smaller one: (node, component), the smallest.

    Alternates two steps until only stars are left: every node links its larger neighbours to its
    smallest one, then its smaller neighbours. The number of rounds grows with the logarithm of
    the number of nodes, and a result given back together with new links takes few. A node with
    very many neighbours costs one row per neighbour: minimums are taken per task before the
    shuffle, and adaptive execution splits its join.
    """
    edges = links.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct().checkpoint()
    while not all_stars(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a AS n", "least(a, m) AS m")
        far = both.join(least, both.a == least.n).where("b > a").selectExpr("b AS a", "m AS b").checkpoint()
        least = far.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "n")
        near = far.join(least, far.a == least.n).selectExpr("b AS a", "m AS b").where("a <> b")
        edges = near.union(least.select("n", "m")).distinct().checkpoint()
    return edges.selectExpr("a AS node", "b AS component")
