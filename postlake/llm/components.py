"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def saved(df: DataFrame, path: str) -> DataFrame:
    """Write a table and read it back: its lineage ends there, and it outlives
    lost executors."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """The smallest node that each node (``node``) can reach (``root``).

    ``links`` has pairs ``a`` and ``b``. In each step, all neighbours of a node
    are linked to the smallest of them, which halves the paths between them,
    until every node has one link, to its root. Tables of the steps go below
    ``folder``.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct()
    edges, step = saved(both.toDF("node", "next"), f"{folder}/0"), 0
    while True:
        smallest = edges.groupBy("node").agg(F.min("next").alias("least"))
        smallest = smallest.select("node", F.least("node", "least").alias("least"))
        linked = edges.join(smallest, "node").select(F.col("next").alias("a"), F.col("least").alias("b"))
        linked = linked.union(smallest.select("node", "least")).where("a != b").distinct()
        step += 1
        linked = saved(linked, f"{folder}/{step}")
        # Done once every link leads from a node with no other link to its root.
        left = linked.groupBy("a").agg(F.count("*").alias("n"), F.min("b").alias("root"))
        open_nodes = left.where("n > 1 OR root > a").select("a").union(
            linked.join(linked.select(F.col("a").alias("b")).distinct(), "b", "left_semi").select("a")
        )
        if open_nodes.isEmpty():
            return linked.select(F.col("a").alias("node"), F.col("b").alias("root"))
        edges = linked.union(linked.select("b", "a")).distinct().toDF("node", "next")
