"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.shared import write_once


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: node, component (its smallest node).

    `links` has long columns a and b. Each round hangs the larger neighbours of every node, then its
    smaller ones, on the smallest of them, which keeps components whole and ends in stars after a number
    of rounds that grows with the logarithm of the nodes. Links to a node itself or to null don't count.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        links = _hang(both, F.col("b") > F.col("a"))
        links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        links = write_once(_hang(links, F.col("b") != F.col("least")).union(_to_least(links)).distinct(), "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _to_least(links: DataFrame) -> DataFrame:
    """Each node with the smallest of its neighbours and itself."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("b")).where("a != b")


def _hang(links: DataFrame, which) -> DataFrame:
    """Link the chosen neighbours of each node to the smallest of the node and its neighbours."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return links.join(least, "a").where(which).select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
