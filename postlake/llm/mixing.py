"""Mixing of sources to target weights, in words.

Every source gets a target from its weight. The targets become whole blocks of
equal size by the method of Sainte-Laguë: a part of a source with ``v`` words of
target has the quotients v, v/3, v/5 and so on, and the highest quotients of all
parts get a block each. Large sources are cut into shards first, and quotas are
given per shard, so no task holds a source.

A shard's documents lie in a random order that depends on a seed only, and its
blocks are taken from the first one on, round and round. So all documents of a
shard are taken equally often, but for one more time up to some place, and only
the document at that place is cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.llm.components import saved
from postlake.operators.ranking import group_rank

#: Runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 16
DOCUMENTS_PER_SHARD = 1000
#: No document is taken more often than this.
REPEATS = 3


def level_of(sources: DataFrame, repeats: int) -> float:
    """Words of target for each unit of weight, so that all targets together
    have the words of all sources. A source's target stops at ``repeats`` times
    its own words; what is left over goes to the others."""
    total, level, full = sources.agg(F.sum("source_size")).first()[0] or 0, 0.0, -1
    while True:
        stopped = F.col("source_size") * repeats <= F.col("weight") * level
        row = sources.agg(
            F.count_if(stopped).alias("full"),
            F.sum(F.when(stopped, F.col("source_size") * repeats)).alias("given"),
            F.sum(F.when(~stopped, F.col("weight"))).alias("open"),
        ).first()
        if row["full"] == full or not row["open"]:
            return level if row["open"] else float("inf")
        full, level = row["full"], (total - (row["given"] or 0)) / row["open"]


def block_quotas(shards: DataFrame, blocks: int, folder: str) -> DataFrame:
    """Share ``blocks`` among all shards by highest quotients of their ``votes``.

    Adds ``quota``. The lowest quotient that wins lies within narrow bounds, so
    only about two blocks a shard are in doubt and need to be ranked."""
    count, votes = shards.where("votes > 0").agg(F.count("*"), F.sum("votes")).first()
    if not count or not blocks:
        return shards.withColumn("quota", F.lit(0).cast("long"))

    def rounded(seats: float) -> Column:
        return F.floor(F.col("votes") * max(seats, 0.0) / votes + 0.5)

    spare = count / 2 + 1
    sure = saved(shards.select("*", rounded(blocks - spare).alias("sure"), rounded(blocks + spare).alias("most")), f"{folder}/sure")
    left = blocks - sure.agg(F.sum("sure")).first()[0]
    doubtful = sure.where("most > sure").select("source", "shard", "votes", F.explode(F.sequence(F.col("sure") + 1, F.col("most"))).alias("block"))
    quotient = F.col("votes") / (2 * F.col("block") - 1)
    ranked = group_rank(
        doubtful.select("source", "shard", quotient.alias("quotient")), [], [F.desc("quotient"), F.asc("source"), F.asc("shard")]
    )
    won = ranked.where(F.col("rank") <= left).groupBy(F.col("source").alias("_source"), F.col("shard").alias("_shard")).agg(F.count("*").alias("more"))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard"))
    quota = F.col("sure") + F.coalesce("more", F.lit(0))
    return sure.join(won, same, "left").select(*shards.columns, quota.alias("quota"))


def mix_sources(
    docs: DataFrame, weights: DataFrame, folder: str, key: str = "doc_id", text: str = "text", source: str = "source",
    repeats: int = REPEATS, seed: int = 1, block_words: int = BLOCK_WORDS, per_shard: int = DOCUMENTS_PER_SHARD,
) -> DataFrame:
    """How much of every document a mix of all sources takes.

    ``weights`` has one row per source: ``source`` (null for documents without
    one) and ``weight``; a source that it lacks has weight 0. The mix has as many
    words as all documents. Returns ``key``, ``size`` (words; none in a null or
    empty text), ``source_size``, ``target`` (words that the source should give),
    ``copies`` and ``part``: the document is taken whole so many times, and once
    more up to word ``part``. ``taken`` is the sum of both in words. A repeated
    row is a document of its own. Other columns are left out. The same table,
    weights and seed give the same mix. Intermediate tables go below ``folder``,
    which must be new and shared by all executors.
    """
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    sized = saved(docs.select(F.col(key).alias("doc"), F.col(source).alias("source"), size.alias("size")), f"{folder}/sized")
    wanted = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.count("*") / per_shard).alias("shards"))
    sources = saved(
        totals.join(wanted, F.col("source").eqNullSafe(F.col("_source")), "left")
        .select("source", "source_size", "shards", F.coalesce("weight", F.lit(0.0)).alias("weight")),
        f"{folder}/sources",
    )
    most, level = (F.col("source_size") * repeats).cast("double"), level_of(sources, repeats)
    share = F.when(F.col("weight") > 0, F.least(most, F.col("weight") * level)).otherwise(0.0)
    targets = sources.select(F.col("source").alias("_source"), "source_size", "shards", share.alias("target"))

    place = F.pmod(F.xxhash64("doc", F.lit(seed)), "shards")
    placed = sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).withColumn("shard", place).drop("_source", "shards")
    shards = placed.groupBy("source", "shard").agg(
        F.sum("size").alias("shard_size"), F.first("source_size").alias("source_size"), F.first("target").alias("target")
    )
    votes = F.when(F.col("source_size") > 0, F.col("target") * F.col("shard_size") / F.col("source_size")).otherwise(0.0)
    shards = saved(shards.select("source", "shard", "shard_size", votes.alias("votes")), f"{folder}/shards")
    blocks = round((shards.agg(F.sum("votes")).first()[0] or 0) / block_words)
    words = F.least(F.col("quota") * block_words, F.col("shard_size") * repeats)
    quotas = block_quotas(shards, blocks, folder).select(
        F.col("source").alias("_source"), F.col("shard").alias("_shard"), "shard_size", words.alias("words")
    )

    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc", F.lit(seed + 1)), "doc", "size")
    before = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard"))
    copies = F.when(F.col("shard_size") > 0, F.floor(F.col("words") / F.col("shard_size"))).otherwise(0)
    part = F.greatest(F.lit(0), F.least("size", F.col("words") - F.col("copies") * F.col("shard_size") - F.col("before")))
    taken = placed.withColumn("before", before).join(quotas, same).withColumn("copies", copies).withColumn("part", part)
    return taken.select(
        F.col("doc").alias(key), "size", "source_size", "target", (F.col("copies") * F.col("size") + F.col("part")).alias("taken"), "copies", "part"
    )
