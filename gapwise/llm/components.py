"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, from rows (a, b) of integer nodes.

    Returns one row (node, root) per node that isn't its own root. Each pass points the larger neighbours of a node, and
    then the node with its smaller ones, at the smallest of them. The number of passes grows with the logarithm of the
    longest chain. Minima are combined before they are shuffled, so a node with very many links is no large group.
    Every pass is written to the checkpoint folder, which also cuts the plan. Links with a null end are ignored.
    """
    edges = _pointing_down(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a is not null and b is not null"))
    edges, state = _written(edges)
    while True:
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = _pointing_down(both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        before = state
        edges, state = _written(_pointing_down(small.union(lowest)))
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _pointing_down(edges: DataFrame) -> DataFrame:
    return edges.where("a > b").distinct()


def _written(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The links, checkpointed, and their count and checksum."""
    edges = edges.checkpoint()
    checksum = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return edges, tuple(edges.agg(F.count("*"), checksum).first())
