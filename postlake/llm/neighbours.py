"""Approximate nearest neighbours by largest inner product.

Vectors are dealt into shards by a hash of their key. In each shard, NN-descent
builds a graph of neighbours: every node starts with random ones. In each step it
meets neighbours of its neighbours, as these are often near, and keeps the nearest.
Queries walk the graph of every shard greedily: each expands the nearest nodes that
it has found, until it has expanded all that it keeps. The nearest of all shards are
its result.

A shard fits in the memory of a task, so that steps take no exchange between tasks.
Vectors move once to their shard, and queries once to each shard. Up to ``SHARDS``
times ``LARGEST_SHARD`` vectors, the number of shards is fixed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.llm.batches import bounded_batches
from postlake.llm.components import saved

#: Shards of a table that has enough vectors for them, and the sizes of a shard.
SHARDS = 24
SMALLEST_SHARD = 4_000
LARGEST_SHARD = 100_000
#: Queries that one task takes through a shard.
QUERIES_PER_TASK = 200_000
NEIGHBOURS = 32
#: Of the nodes that have a node as their neighbour, so many are linked back.
LINKED_BACK = 16
#: Links by which a node meets others in one step.
INTRODUCED_BY = 10
#: The descent ends when fewer of all neighbours than this share are new.
SETTLED = 0.05
#: Nodes that a query keeps on its way, for each doubling of a shard, and how
#: many of them it expands at once.
BEAM_PER_DOUBLING = 8
EXPANDED = 8
#: Random nodes among which a query begins.
ENTRIES = 1024
#: Nodes or queries that are compared at once.
BLOCK = 100


def keep_nearest(vectors: np.ndarray, asking: np.ndarray, met: np.ndarray, size: int, own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Of the nodes that each row has ``met``, the ``size`` nearest to its vector in
    ``asking``, nearest first, and their scores. Repeated ones and the row's ``own``
    node score minus infinity."""
    met = np.sort(met, axis=1)
    scores = np.matmul(vectors[met], asking[:, :, None])[:, :, 0]
    scores[:, 1:][met[:, 1:] == met[:, :-1]] = -np.inf
    if own is not None:
        scores[met == own[:, None]] = -np.inf
    if size < met.shape[1]:
        best = np.argpartition(-scores, size - 1, axis=1)[:, :size]
        met, scores = np.take_along_axis(met, best, 1), np.take_along_axis(scores, best, 1)
    order = np.argsort(-scores, axis=1)
    return np.take_along_axis(met, order, 1), np.take_along_axis(scores, order, 1)


def both_ways(near: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Each node's neighbours, and some of the nodes that it is a neighbour of."""
    back = near[:, :LINKED_BACK].copy()
    back[near.ravel(), random.integers(0, LINKED_BACK, near.size)] = np.repeat(np.arange(len(near)), near.shape[1])
    return np.concatenate([near, back], axis=1)


def descend(vectors: np.ndarray) -> np.ndarray:
    """The nearest other nodes that NN-descent finds for each vector."""
    random, count = np.random.default_rng(0), len(vectors)
    near = random.integers(0, count, (count, NEIGHBOURS), np.int32)
    while True:
        links, new = both_ways(near, random), np.empty_like(near)
        for start in range(0, count, BLOCK):
            own = np.arange(start, min(count, start + BLOCK))
            hosts = links[own][:, random.permutation(links.shape[1])[:INTRODUCED_BY]]
            met = np.concatenate([links[own], links[hosts].reshape(len(own), -1)], axis=1)
            new[own] = keep_nearest(vectors, vectors[own], met, NEIGHBOURS, own)[0]
        known, found = (np.arange(count)[:, None] * count + ids for ids in (near, new))
        near = new
        if 1 - np.isin(found, known).mean() < SETTLED:
            return near


def walk(vectors: np.ndarray, links: np.ndarray, asking: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest nodes that each vector of ``asking`` finds along the links, and
    their scores."""
    entries = np.random.default_rng(1).permutation(len(vectors))[:ENTRIES]
    ids, scores = keep_nearest(vectors, asking, np.tile(entries, (len(asking), 1)), beam)
    expanded = np.zeros((len(asking), len(vectors)), bool)
    while True:
        known = np.take_along_axis(expanded, ids, 1)
        if known.all():
            return ids, scores
        next_ones = np.take_along_axis(ids, np.argsort(known, axis=1, kind="stable")[:, :EXPANDED], 1)
        np.put_along_axis(expanded, next_ones, True, 1)
        met = np.concatenate([ids, links[next_ones].reshape(len(asking), -1)], axis=1)
        ids, scores = keep_nearest(vectors, asking, met, beam)


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def build_graph(nodes: DataFrame, shards: int) -> DataFrame:
    """Nodes (``shard``, ``node``, ``vec``) with the nearest others found in their
    shard (``near``)."""

    def build(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        near = shard.column("node").to_numpy()[descend(matrix(shard.column("vec")))]
        ends = np.arange(0, near.size + 1, NEIGHBOURS, np.int32)
        return shard.append_column("near", pa.ListArray.from_arrays(ends, near.ravel()))

    # Small shards take much time too, so a fixed number of partitions keeps them apart.
    return nodes.repartition(4 * shards, "shard").groupBy("shard").applyInArrow(build, "shard int, node long, vec array<float>, near array<long>")


def search(queries: DataFrame, graph: DataFrame, shards: int, size: int) -> DataFrame:
    """The ``size`` nearest nodes (``near``) that each query (``node``, ``vec``)
    finds in all shards."""
    parts = max(1, math.ceil(queries.count() / QUERIES_PER_TASK))
    asking = queries.select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.pmod(F.xxhash64("node"), F.lit(parts)).cast("int").alias("part"), "node", "vec"
    )
    placed = graph.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def find(shard: pa.Table, asking: pa.Table) -> pa.Table:
        found, sizes = [(np.empty(0, np.float32), np.empty(0, np.int64))], [0]
        if len(shard) and len(asking):
            shard = shard.sort_by("node")
            nodes, vectors = shard.column("node").to_numpy(), matrix(shard.column("vec"))
            near = np.searchsorted(nodes, matrix(shard.column("near"))).astype(np.int32)
            links, wanted = both_ways(near, np.random.default_rng(0)), matrix(asking.column("vec"))
            for start in range(0, len(wanted), BLOCK):
                ids, scores = walk(vectors, links, wanted[start : start + BLOCK], max(size, BEAM_PER_DOUBLING * len(nodes).bit_length()))
                ids, scores = ids[:, :size], scores[:, :size]
                real = scores > -np.inf
                found.append((scores[real], nodes[ids[real]]))
                sizes += real.sum(axis=1).tolist()
        else:
            asking = asking.slice(0, 0)
        items = pa.StructArray.from_arrays([pa.array(np.concatenate(column)) for column in zip(*found)], names=["score", "id"])
        return pa.table({"node": asking.column("node"), "near": pa.ListArray.from_arrays(np.cumsum(sizes).astype(np.int32), items)})

    grouped = [side.repartition(4 * shards * parts, "shard", "part").groupBy("shard", "part") for side in (placed, asking)]
    by_shard = grouped[0].cogroup(grouped[1]).applyInArrow(
        find, "node long, near array<struct<score: float, id: long>>"
    )
    best = F.slice(F.sort_array(F.flatten(F.collect_list("near")), asc=False), 1, size)
    return by_shard.groupBy("node").agg(best.alias("near"))


def nearest(
    vectors: DataFrame, queries: Column, folder: str, count: int = 20, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``count`` nearest rows of each row for which ``queries`` holds,
    its own left out.

    Returns ``query_id``, ``rank`` (from 1), ``key`` and ``score``, the inner
    product in double precision; ties go to the smaller key. Rows without a
    key, and vectors that are null, zero or hold null or non-finite components,
    take no part. A repeated key counts once, with the largest vector. All
    vectors have the same length. Intermediate tables go below ``folder``,
    which must be new and shared by all executors.
    """
    bounded_batches(vectors.sparkSession)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(key).isNotNull() & (F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0))
    rows = usable.groupBy(F.col(key).cast("long").alias("id")).agg(F.max(F.col(vector).cast("array<double>")).alias("vector"))
    # Of equal vectors, no more than the first ones can be among the nearest.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    classes = saved(
        rows.withColumn("place", place).where(F.col("place") <= count + 1)
        .groupBy("vector").agg(F.min("id").alias("node"), F.sort_array(F.collect_list("id")).alias("members")),
        f"{folder}/classes",
    )
    size = classes.count()
    shards = max(1, min(SHARDS, size // SMALLEST_SHARD), math.ceil(size / LARGEST_SHARD))
    nodes = classes.select(
        F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int").alias("shard"), "node", F.col("vector").cast("array<float>").alias("vec")
    )
    graph = saved(build_graph(nodes, shards), f"{folder}/graph")
    asking = (
        usable.where(queries).select(F.col(key).cast("long").alias("id")).distinct().join(rows, "id")
        .join(classes.select("vector", "node"), "vector").select(F.col("id").alias("query_id"), "node", F.col("vector").alias("query"))
    )
    asking = saved(asking, f"{folder}/queries")
    wanted = asking.dropDuplicates(["node"]).select("node", F.col("query").cast("array<float>").alias("vec"))
    # Of the others more than needed, for exact scores.
    found = saved(search(wanted, graph, shards, 2 * count), f"{folder}/found")
    # The query's own class may have further members.
    reached = found.select(F.col("node").alias("from"), F.explode(F.array_union(F.array("node"), F.col("near.id"))).alias("node"))
    product = F.aggregate(F.zip_with("query", "vector", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    scored = (
        asking.withColumnRenamed("node", "from").join(reached, "from").join(classes, "node")
        .select("query_id", product.alias("score"), F.explode("members").alias("id")).where("id != query_id")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", F.col("id").alias(key), "score")
