"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborpulse.llm.tables import Scratch


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them.

    The large star moves the neighbours above a node, the small star those
    below it and the node itself.  Taken in turns they end in one star for
    each component.  Minima are aggregated before the join, so a node with
    very many links is no group of its own.
    """
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    sides = down.union(down.select("b", "a")) if large else down
    lowest = sides.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = sides.join(lowest, "a")
    if large:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", "low"))
    return moved.where("a <> b").distinct()


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for each node of ``links`` (a, b); a component is named by its smallest node.

    Links of a node to itself and repeated links change nothing.  Nodes
    without links don't appear.
    """
    links = scratch.written(links.where("a <> b").distinct(), "links")
    while True:
        moved = scratch.written(_stars(_stars(links, True), False), "links")
        # One star for each component is left as it is by both steps.
        changed = moved.join(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")),
                             ["a", "b"], "left_anti")
        done = moved.count() == links.count() and changed.isEmpty()
        links = moved
        if done:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
