"""Following links to their end in graphs whose nodes have at most one way out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.session import materialize


def _jump(paths: DataFrame) -> DataFrame:
    """Every open path goes on by the path that starts where it ends, which doubles its length."""
    on = paths.select(F.col("node").alias("end"), F.col("end").alias("far"), F.col("steps").alias("more"), F.col("open").alias("goes_on"))
    longer = paths.where("open").join(on, "end").select("node", F.col("far").alias("end"), (F.col("steps") + F.col("more")).alias("steps"), F.col("goes_on").alias("open"))
    return materialize(paths.where("not open").union(longer))


def _follow(links: DataFrame) -> DataFrame:
    """``(node, end, steps, open)`` once only paths into circles are open.

    While a path that ends is open, so is one that ends within the next jump. An unchanged number of
    open paths therefore means that the others run into circles.
    """
    starts = links.select(F.col("node").alias("next"), F.lit(True).alias("open"))
    paths = links.join(starts, "next", "left").select("node", F.col("next").alias("end"), F.lit(1).cast("long").alias("steps"), F.coalesce("open", F.lit(False)).alias("open"))
    paths, before = materialize(paths), -1
    while (left := paths.where("open").count()) not in (0, before):
        paths, before = _jump(paths), left
    return paths


def _circles(links: DataFrame, paths: DataFrame) -> DataFrame:
    """The least node of every circle, from open paths."""
    before = -1
    while (ends := paths.select("end").distinct().count()) != before:  # paths end on circles only once these are all ends
        paths, before = _jump(paths), ends
    ring = links.join(paths.select(F.col("end").alias("node")).distinct(), "node", "left_semi")
    ring = materialize(ring.select("node", F.col("next").alias("end"), F.least("node", "next").alias("least")))
    while True:
        on = ring.select(F.col("node").alias("end"), F.col("end").alias("far"), F.col("least").alias("other"))
        both = materialize(ring.join(on, "end").select("node", F.col("far").alias("end"), F.least("least", "other").alias("least"), (F.col("other") < F.col("least")).alias("new")))
        ring = both.drop("new")
        if both.where("new").isEmpty():
            return ring.select(F.col("least").alias("node")).distinct()


def chain_ends(links: DataFrame) -> DataFrame:
    """``(node, end, steps)``: where each node of ``links(node, next)`` leads, and how many links away that is.

    A node has one row at most. Paths that run into a circle end at the circle's least node, which
    itself takes 0 steps. The number of rounds grows with the logarithm of the longest path.
    """
    links = materialize(links.select("node", "next"))
    paths = _follow(links)
    ended, round_trips = paths.where("not open").drop("open"), materialize(paths.where("open"))
    if round_trips.isEmpty():
        return ended
    least = materialize(_circles(links, round_trips))
    inside = links.join(round_trips.select("node"), "node", "left_semi").join(least, "node", "left_anti")
    turned = _follow(inside).drop("open")
    return ended.union(turned).union(least.select("node", F.col("node").alias("end"), F.lit(0).cast("long").alias("steps")))
