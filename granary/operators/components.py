"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.sources.sinks import write_snapshot as saved


def _smallest(edges: DataFrame) -> DataFrame:
    """``edges`` (u, v) with the smallest v of each u as ``least``."""
    return edges.join(edges.groupBy("u").agg(F.min("v").alias("least")), "u")


def connected(links: DataFrame, folder: str) -> DataFrame:
    """The smallest node that each linked node reaches, as rows of ``node`` and ``component``.

    ``links`` has columns ``a`` and ``b``. Alternating star steps hang every node
    under a smaller neighbour until only stars are left; their number grows with the
    logarithm of the longest path. A node with many links is never gathered in one task.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
                  f"{folder}/0")
    before, step = None, 0
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before, step = now, step + 1
        around = _smallest(edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))))
        large = around.where("v > u").select(F.col("v").alias("u"), F.least("least", "u").alias("v")).distinct()
        below = _smallest(saved(large, f"{folder}/{step}-large"))
        small = below.where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v")) \
            .unionByName(below.select("u", F.col("least").alias("v"))).distinct()
        edges = saved(small, f"{folder}/{step}")
