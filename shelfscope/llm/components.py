"""Connected components of a link table that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.session import cut_lineage


def nearest_smaller(edges: DataFrame, upward: bool) -> DataFrame:
    """One star step: hang the larger (``upward``) or the smaller neighbours of each node on their minimum."""
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both if upward else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    hung = around.where("b > a") if upward else around
    moved = hung.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not upward:
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links ``a``, ``b``.

    Alternates large and small stars until the links no longer change, which takes a number of rounds
    near the logarithm of the longest path. Each round is written to shared storage. Self-links and
    repeated links are harmless; nodes in no link to another are left out.
    """
    edges = cut_lineage(links.where("a != b").select("a", "b").distinct())
    mark = None
    while True:
        edges = cut_lineage(nearest_smaller(nearest_smaller(edges, upward=True), upward=False))
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == mark:
            break
        mark = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
