"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.session import materialize


def _contract(links: DataFrame) -> DataFrame:
    """One round over ``links(a, b)``, a > b: first larger neighbours, then smaller ones, hang on the least."""
    every = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = every.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    larger = every.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = larger.groupBy("a").agg(F.min("b").alias("m"))
    smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return smaller.union(least.select("a", F.col("m").alias("b"))).where("a != b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; the root is the least node it can reach.

    The number of rounds grows with the logarithm of the longest chain. A node's links meet in joins
    and partial minima only, so no task holds all links of a node.
    """
    links = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        links = materialize(_contract(links))
        parents = links.groupBy("a").agg(F.count("*").alias("n"))
        inner = links.select(F.col("b").alias("a")).distinct().join(parents, "a", "left_semi").select("a")
        if parents.where("n > 1").select("a").union(inner).isEmpty():  # every tree is a star
            break
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
