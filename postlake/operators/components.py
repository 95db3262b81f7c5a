"""Connected components of a graph of links, such as accounts tied to others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node (``root``) that each node of a link can reach.

    ``links`` has the columns ``a`` and ``b``; nulls and links of a node to
    itself count for nothing. Every round hangs each node's neighbours on the
    smallest of them, first the larger ones, then the smaller ones, until all
    nodes hang on their root: a few rounds, also for long chains. A node with
    very many links is reduced to its smallest neighbour before any join. Each
    round is checkpointed, so a lost executor costs one round at most."""
    pair = F.array_sort(F.array("a", "b"))
    edges = links.where("a != b").select(F.get(pair, 1).alias("node"), F.get(pair, 0).alias("up")).distinct().checkpoint(eager=True)
    before = None
    while True:
        both = edges.union(edges.select("up", "node"))
        least = both.groupBy("node").agg(F.min("up").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = both.where("up > node").join(least, "node").select(F.col("up").alias("node"), F.col("least").alias("up")).distinct()
        least = larger.groupBy("node").agg(F.min("up").alias("least"))
        smaller = larger.join(least, "node").where("up != least").select(F.col("up").alias("node"), F.col("least").alias("up"))
        edges = smaller.union(least).distinct().checkpoint(eager=True)
        now = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "up"))).first())
        if now == before:
            break
        before = now
    return edges.select("node", F.col("up").alias("root")).union(edges.select("up", "up").distinct())
