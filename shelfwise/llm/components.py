"""Connected components of a graph of links, as Spark joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.config import checkpointed


def _fingerprint(edges: DataFrame) -> tuple:
    mixed = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(mixed % 1_000_003), F.bit_xor(mixed)).first())


def _star(neighbours: DataFrame, larger: bool) -> DataFrame:
    """Links (a, b) of every node a replaced by links to the least node of its
    neighbourhood: for larger neighbours only, or for smaller ones and itself."""
    least = neighbours.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    if larger:
        linked = neighbours.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        linked = (neighbours.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                  .unionByName(least.select("a", F.col("least").alias("b"))))
    return linked.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), root being the least
    node that can be reached.

    Alternates two steps: each node hands its larger neighbours to the least
    node it knows, then its smaller ones.  The number of steps grows with the
    logarithm of the longest chain, and no component is gathered in one task.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges = checkpointed(edges)
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = checkpointed(_star(_star(both, larger=True), larger=False))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
