"""Collection-level bookkeeping: service counts, audits, page order,
chunks and re-fetch detection.

A collection is one saved search; its pages are the page_log rows that name
it. Page-level tables hold one row per fetch attempt, orders of magnitude
fewer than posts; ranks within a collection still use the skew-safe
``group_rank`` so that one huge collection is ranked by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.time import post_time
from postlake.operators.ranking import group_rank


def bucket_ts(c: str = "bucket_start"):
    return F.col(c).try_cast("timestamp")


def count_matches(collections: DataFrame, count_pages: DataFrame, start: str | None = None,
                  end: str | None = None) -> DataFrame:
    """Per collection: the service's matches summed over its stored day
    buckets starting in [start, end) (default: the collection's own
    period), and the number of buckets."""
    lo = F.lit(start).cast("timestamp") if start else F.col("start_time")
    hi = F.lit(end).cast("timestamp") if end else F.col("end_time")
    c = collections.select("collection_id", lo.alias("_lo"), hi.alias("_hi"))
    b = count_pages.select(F.col("collection_id").alias("_cid"), bucket_ts().alias("_t"), "tweet_count")
    joined = c.join(b, (c["collection_id"] == b["_cid"]) & (b["_t"] >= c["_lo"]) & (b["_t"] < c["_hi"]), "left")
    return joined.groupBy("collection_id").agg(
        F.coalesce(F.sum("tweet_count"), F.lit(0)).cast("bigint").alias("total"),
        F.count("_cid").alias("buckets"),
    )


def posts_by_collection(posts: DataFrame, page_log: DataFrame) -> DataFrame:
    """Post rows with the collection of their page."""
    return posts.join(page_log.select("page_id", "collection_id"), "page_id")


def count_vs_service(count_pages: DataFrame, page_log: DataFrame, posts: DataFrame) -> DataFrame:
    """Per (collection, day) of the service counts: the service total, the
    distinct archived posts of that day and their ratio."""
    service = count_pages.groupBy("collection_id", F.to_date(bucket_ts()).alias("day")).agg(
        F.sum("tweet_count").alias("service"))
    rows = posts_by_collection(posts.select("page_id", "id", "created_at"), page_log)
    archived = rows.select("collection_id", F.to_date(post_time("created_at")).alias("day"), "id") \
        .filter(F.col("day").isNotNull()).distinct() \
        .groupBy("collection_id", "day").agg(F.count(F.lit(1)).alias("archived"))
    out = service.join(archived, ["collection_id", "day"], "left")
    archived_n = F.coalesce("archived", F.lit(0))
    return out.select(
        "collection_id", "day", F.col("service").cast("bigint").alias("service"),
        archived_n.cast("bigint").alias("archived"),
        F.when(F.col("service") != 0, archived_n / F.col("service")).alias("coverage"),
    )


def collection_audit(collections: DataFrame, count_pages: DataFrame, page_log: DataFrame,
                     posts: DataFrame) -> DataFrame:
    """Per collection: expected matches, reported results, stored rows and
    distinct post ids, fetched pages and throttled attempts."""
    expected = count_pages.groupBy("collection_id").agg(F.sum("tweet_count").alias("expected"))
    ok = F.col("http_status") == 200
    pages = page_log.groupBy("collection_id").agg(
        F.sum(F.when(ok, F.coalesce("result_count", F.lit(0))).otherwise(0)).alias("reported"),
        F.count(F.when(ok, 1)).alias("pages"),
        F.count(F.when(F.col("http_status") == 429, 1)).alias("throttled"),
    )
    rows = posts_by_collection(posts.select("page_id", "pos", "id"), page_log)
    stored = rows.groupBy("collection_id").agg(
        F.countDistinct("page_id", "pos").alias("rows"), F.countDistinct("id").alias("distinct_ids"))
    out = collections.select("collection_id").join(expected, "collection_id", "left") \
        .join(pages, "collection_id", "left").join(stored, "collection_id", "left")
    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return out.select("collection_id", z("expected"), z("reported"), z("rows"), z("distinct_ids"),
                      z("pages"), z("throttled"))


def page_stats(posts: DataFrame) -> DataFrame:
    """Per page with stored rows: distinct rows and the newest valid post
    time."""
    rows = posts.select("page_id", "pos", post_time("created_at").alias("t")).dropDuplicates(["page_id", "pos"])
    return rows.groupBy("page_id").agg(F.count(F.lit(1)).alias("rows"), F.max("t").alias("newest"))


def page_order():
    """Newest post time descending (pages without one last), then page_id."""
    return [F.col("newest").desc_nulls_last(), F.col("page_id").asc()]


def running_total(page_log: DataFrame, posts: DataFrame) -> DataFrame:
    """Per collection, pages newest first with their rank and the running
    sum of stored rows."""
    pages = page_log.select("page_id", "collection_id").join(page_stats(posts), "page_id")
    ranked = group_rank(pages, ["collection_id"], page_order(), "page_rank", {"running_rows": "rows"})
    return ranked.select("collection_id", "page_id", F.col("page_rank").cast("int").alias("page_rank"),
                         F.col("rows").cast("bigint").alias("rows"),
                         F.col("running_rows").cast("bigint").alias("running_rows"))


def chunk_assignment(page_log: DataFrame, posts: DataFrame, pages_per_chunk: int) -> DataFrame:
    """(collection_id, page_id, chunk) for fetched pages with stored rows."""
    ok = page_log.filter(F.col("http_status") == 200).select("page_id", "collection_id")
    pages = ok.join(page_stats(posts), "page_id")
    ranked = group_rank(pages, ["collection_id"], page_order(), "_n")
    return ranked.select("collection_id", "page_id",
                         F.floor((F.col("_n") - 1) / pages_per_chunk).cast("int").alias("chunk"))


def chunk_rows(page_log: DataFrame, posts: DataFrame, chunk_size: int = 10000,
               max_results: int = 500) -> DataFrame:
    """Distinct stored rows with a valid time, tagged with their chunk."""
    per_chunk = int(round(chunk_size / max_results))
    chunks = chunk_assignment(page_log, posts, per_chunk)
    rows = posts.dropDuplicates(["page_id", "pos"]).filter(post_time("created_at").isNotNull())
    return rows.join(chunks, "page_id")


def chunk_manifest(rows: DataFrame) -> DataFrame:
    """Per (collection, chunk): pages, rows, oldest and newest time and the
    chunk's file name."""
    m = rows.groupBy("collection_id", "chunk").agg(
        F.countDistinct("page_id").alias("pages"),
        F.count(F.lit(1)).alias("rows"),
        F.min("created_at").alias("oldest"),
        F.max("created_at").alias("newest"),
    )
    name = stem(F.col("oldest"), F.col("newest"), F.col("rows"))
    return m.select("collection_id", "chunk", "pages", "rows", "oldest", "newest", name.alias("name"))


def write_chunks(rows: DataFrame, output: str, max_records: int = 10000) -> DataFrame:
    """One file set per (collection, chunk), rows sorted by post time,
    columns in alphabetical order; files hold at most ``max_records`` rows.
    Returns the written rows, read back with their declared types."""
    cols = sorted(c for c in rows.columns if c not in ("collection_id", "chunk"))
    out = rows.withColumn("_ts", post_time("created_at")) \
        .repartition("collection_id", "chunk") \
        .sortWithinPartitions("collection_id", "chunk", "_ts", "page_id", "pos") \
        .select("collection_id", "chunk", *cols)
    out.write.mode("overwrite").option("maxRecordsPerFile", max_records) \
        .partitionBy("collection_id", "chunk").parquet(output)
    return rows.sparkSession.read.schema(out.schema).parquet(output)


def page_fingerprints(posts: DataFrame) -> DataFrame:
    """(page_id, posts, h1, h2): each page's distinct post ids summarised by
    their count and two independent order-free hash sums. Computed by
    partial aggregation; no id list is gathered."""
    ids = posts.select("page_id", "id").distinct()
    return ids.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("h1"),
        F.sum(F.hash("id").cast("long")).alias("h2"),
    )


def page_refetch_check(page_log: DataFrame, posts: DataFrame) -> DataFrame:
    """Pages whose id set equals that of an earlier fetched page, with the
    first such page, the set size and the delay in hours.

    Pages are grouped by a fingerprint of their id set; each candidate pair
    is then confirmed exactly by checking that every id of the page is on
    the group's first page (equal sizes make that set equality)."""
    prints = page_fingerprints(posts).join(page_log.select("page_id", "fetched_at"), "page_id")
    key = ["posts", "h1", "h2"]
    firsts = prints.groupBy(*key).agg(F.min(F.struct("fetched_at", "page_id")).alias("_first"))
    pairs = prints.join(firsts, key).filter(F.col("page_id") != F.col("_first.page_id")).select(
        "page_id", F.col("_first.page_id").alias("original_id"), "posts", "fetched_at",
        F.col("_first.fetched_at").alias("_first_at"))
    ids = posts.select("page_id", "id").distinct()
    on_page = pairs.select("page_id", "original_id").join(ids, "page_id")
    original_ids = ids.withColumnRenamed("page_id", "original_id")
    confirmed = on_page.join(original_ids, ["original_id", "id"], "left_semi") \
        .groupBy("page_id").agg(F.count(F.lit(1)).alias("_shared"))
    out = pairs.join(confirmed, "page_id").filter(F.col("_shared") == F.col("posts"))
    delay = (F.unix_micros("fetched_at") - F.unix_micros("_first_at")) / 3_600e6
    return out.select("page_id", "original_id", F.col("posts").cast("bigint").alias("posts"),
                      delay.alias("delay_hours"))


def stem(oldest, newest, rows):
    """File stem of a batch: oldest and newest post time and the row count,
    joined by '_', with every ':' turned into '_'."""
    return F.translate(F.concat_ws("_", oldest, newest, rows.cast("string")), ":", "_")


def page_manifest(page_log: DataFrame, posts: DataFrame) -> DataFrame:
    """Per logged page with stored rows: its oldest and newest valid post
    time, distinct and raw row counts, the stem computed from them and the
    stem the fetch log recorded, and whether the two agree."""
    timed = posts.filter(post_time("created_at").isNotNull())
    raw = timed.groupBy("page_id").agg(F.count(F.lit(1)).alias("raw_rows"))
    distinct = timed.dropDuplicates(["page_id", "pos"]).groupBy("page_id").agg(
        F.min("created_at").alias("oldest"), F.max("created_at").alias("newest"),
        F.count(F.lit(1)).alias("rows"))
    m = distinct.join(raw, "page_id").join(page_log.select("page_id", "collection_id", "file_stem"), "page_id")
    computed = stem(F.col("oldest"), F.col("newest"), F.col("rows"))
    return m.select("page_id", "collection_id", "oldest", "newest", "rows", "raw_rows",
                    computed.alias("stem"), F.col("file_stem").alias("logged_stem"),
                    F.coalesce(computed == F.col("file_stem"), F.lit(False)).alias("matches"))
