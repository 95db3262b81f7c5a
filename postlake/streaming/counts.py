"""Stateful streaming counts: running collection progress, live hourly
counts and first-fetched copies of each post.

Per-key state (the earliest time of a post id, its first-fetched copy) is
held in Spark's streaming state store by a keyed aggregation without a
watermark, so no key ever expires and a post that arrives late still
updates its key. The state lives in the query checkpoint and survives a
restart. In update mode each micro-batch emits only keys whose value
changed; those rows are logged per batch (replaced on replay) and the
report reduces the log per key, so it never depends on batch boundaries.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from postlake.functions.time import post_time
from postlake.streaming.ingest import page_stream, run, write_batch


def _log_updates(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)

    return run(stream.writeStream.outputMode("update").foreachBatch(each), checkpoint)


# Hourly counts ----------------------------------------------------------------

def earliest_times(spark: SparkSession, source: str, schema: StructType, sink: str, checkpoint: str,
                   max_files: int | None = 1) -> StreamingQuery:
    """Keep each post id's earliest valid time in state; log changes."""
    stream = page_stream(spark, source, schema, max_files)
    timed = stream.select("id", post_time("created_at").alias("t")).filter(F.col("t").isNotNull())
    return _log_updates(timed.groupBy("id").agg(F.min("t").alias("t")), sink, checkpoint)


def hourly_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Distinct posts per UTC hour of their earliest time, from the log."""
    per_id = spark.read.parquet(sink).groupBy("id").agg(F.min("t").alias("t"))
    return per_id.groupBy(F.date_trunc("hour", "t").alias("hour")).agg(F.count(F.lit(1)).alias("posts"))


# First-fetched copies -----------------------------------------------------------

def first_copies(spark: SparkSession, source: str, schema: StructType, page_log: DataFrame, sink: str,
                 checkpoint: str, max_files: int | None = 1) -> StreamingQuery:
    """Keep, per post id, its copy with the earliest fetch, then smallest
    page_id and pos; seen ids never expire."""
    stream = page_stream(spark, source, schema, max_files).select("id", "page_id", "pos")
    fetched = stream.join(page_log.select("page_id", "fetched_at"), "page_id")
    first = fetched.groupBy("id").agg(F.min(F.struct("fetched_at", "page_id", "pos")).alias("c"))
    return _log_updates(first, sink, checkpoint)


def deduplicated(spark: SparkSession, sink: str) -> DataFrame:
    per_id = spark.read.parquet(sink).groupBy("id").agg(F.min("c").alias("c"))
    return per_id.select("id", F.col("c.page_id").alias("page_id"), F.col("c.pos").alias("pos"),
                         F.col("c.fetched_at").alias("fetched_at"))


# Collection progress ------------------------------------------------------------

def progress_streams(spark: SparkSession, log_source: str, log_schema: StructType, posts_source: str,
                     posts_schema: StructType, sink: str, checkpoint: str,
                     max_files: int | None = 1) -> list[StreamingQuery]:
    """Two queries: fetch attempts logged as (page_id, collection, status)
    and post rows logged as distinct (page_id, pos, id) per batch. Both are
    stateless; replays replace their batch."""
    log = page_stream(spark, log_source, log_schema, max_files).select("page_id", "collection_id", "http_status")
    rows = page_stream(spark, posts_source, posts_schema, max_files).select("page_id", "pos", "id")

    def with_rate(query: str, batch: DataFrame, path: str, batch_id: int, read: DataFrame | None = None) -> None:
        """Write a batch, and how many rows a second that took."""
        began = time.monotonic()
        write_batch(batch, path, batch_id)
        seconds = time.monotonic() - began
        rows = (batch if read is None else read).count()
        rate = batch.sparkSession.createDataFrame([(rows, rows / seconds)], "rows bigint, rows_per_second double")
        write_batch(rate, f"{sink}/rates/query={query}", batch_id)

    def pages(batch: DataFrame, batch_id: int) -> None:
        with_rate("fetch_log", batch, f"{sink}/pages", batch_id)

    def posts(batch: DataFrame, batch_id: int) -> None:
        with_rate("stored_rows", batch.dropDuplicates(["page_id", "pos"]), f"{sink}/posts", batch_id, batch)

    return [run(log.writeStream.queryName("fetch_log").foreachBatch(pages), f"{checkpoint}/pages"),
            run(rows.writeStream.queryName("stored_rows").foreachBatch(posts), f"{checkpoint}/posts")]


def progress_report(spark: SparkSession, sink: str) -> DataFrame:
    """Per collection so far: fetched pages, throttled attempts, distinct
    stored rows and distinct post ids."""
    pages = spark.read.parquet(f"{sink}/pages").dropDuplicates(["page_id"])
    per_coll = pages.groupBy("collection_id").agg(
        F.count(F.when(F.col("http_status") == 200, 1)).alias("pages"),
        F.count(F.when(F.col("http_status") == 429, 1)).alias("throttled"))
    rows = spark.read.parquet(f"{sink}/posts").join(pages.select("page_id", "collection_id"), "page_id")
    stored = rows.groupBy("collection_id").agg(
        F.countDistinct("page_id", "pos").alias("posts"), F.countDistinct("id").alias("distinct_posts"))
    out = per_coll.join(stored, "collection_id", "left")
    return out.select("collection_id", "pages", "throttled", F.coalesce("posts", F.lit(0)).alias("posts"),
                      F.coalesce("distinct_posts", F.lit(0)).alias("distinct_posts"))



# Running totals -------------------------------------------------------------------

def collection_totals(spark: SparkSession, source: str, schema: StructType, page_log: DataFrame, sink: str,
                      checkpoint: str, max_files: int | None = 1) -> StreamingQuery:
    """Keep each collection's distinct stored rows and its largest page id as
    running totals in the state store, and write them, one row per collection,
    with every batch. Copies of a row count once, whenever they arrive."""
    rows = page_stream(spark, source, schema, max_files).select("page_id", "pos").observe("arrived", F.count(F.lit(1)).alias("rows"))
    placed = rows.dropDuplicates(["page_id", "pos"]).join(page_log.select("page_id", "collection_id"), "page_id")
    totals = placed.groupBy("collection_id").agg(F.count(F.lit(1)).alias("posts"), F.max("page_id").alias("last_page"))

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.coalesce(1), sink, batch_id)

    return run(totals.writeStream.outputMode("complete").foreachBatch(each), checkpoint)


def latest_totals(spark: SparkSession, sink: str) -> DataFrame:
    """The totals after the last batch; no stored row is read for them."""
    every = spark.read.parquet(sink)
    return every.join(every.agg(F.max("batch_id").alias("batch_id")), "batch_id").drop("batch_id")


def arrival_rates(query: StreamingQuery) -> list[tuple[int, float]]:
    """Rows that arrived in each batch of a run, copies included, and how many a
    second were processed."""
    return [(p.observedMetrics["arrived"]["rows"], p.processedRowsPerSecond) for p in query.recentProgress if "arrived" in p.observedMetrics]
