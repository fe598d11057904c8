"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hang(pairs: DataFrame) -> DataFrame:
    """Each pair (u, v) with the smallest partner of u, or u itself if that is smaller."""
    least = pairs.groupBy("u").agg(F.min("v").alias("least"))
    return pairs.join(least, "u").select("u", "v", F.least("u", "least").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _hang(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    hung = _hang(edges)
    moved = hung.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(hung.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges``, whose first two columns are longs.

    ``root`` is the smallest node of the component. Alternating large-star and small-star steps turn
    every component into a star around its root, in a number of rounds that grows with the logarithm
    of the longest chain. A hub's edges are reduced map-side to their minimum, and the join that
    follows is one that adaptive execution can split. Each round is checkpointed in
    ``spark.checkpoint.dir``. Loops and repeated edges are harmless; no edges give no rows.
    """
    a, b = edges.columns[:2]
    edges = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    edges, before = edges.checkpoint(), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = _small_star(_large_star(edges)).checkpoint()
    roots = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
