"""Distinct authors over several days, from stored summaries of single days.

A day's authors are kept as a HyperLogLog sketch. Sketches of several days, or of
the same day from several batches, are merged without counting anybody twice, so
neither repeated pages nor their order matter, and no post is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.time import post_time

#: 2^14 registers: a standard error of 0.8 %.
PRECISION = 14
SUMMARY = "collection_id string, day date, authors binary"


def daily_authors(posts: DataFrame, page_log: DataFrame) -> DataFrame:
    """One sketch of authors per collection and UTC day of posting."""
    day = F.to_date(post_time("created_at"))
    rows = posts.select("page_id", "author_id", day.alias("day")).where("day IS NOT NULL")
    return rows.join(page_log.select("page_id", "collection_id"), "page_id").groupBy("collection_id", "day").agg(
        F.hll_sketch_agg("author_id", F.lit(PRECISION)).alias("authors"))


def merged_summaries(stored: DataFrame, new: DataFrame) -> DataFrame:
    return stored.unionByName(new).groupBy("collection_id", "day").agg(F.hll_union_agg("authors").alias("authors"))


def rolling_authors(summaries: DataFrame, days: int) -> DataFrame:
    """For each summary, the estimated number of distinct authors of its day and
    the ``days`` - 1 days before."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    spread = summaries.withColumn("ahead", ahead).select("collection_id", F.date_add("day", F.col("ahead")).alias("day"), "authors")
    merged = spread.join(summaries.select("collection_id", "day"), ["collection_id", "day"], "left_semi") \
        .groupBy("collection_id", "day").agg(F.hll_union_agg("authors").alias("authors"))
    return merged.select("collection_id", "day", F.hll_sketch_estimate("authors").cast("double").alias("authors"))
