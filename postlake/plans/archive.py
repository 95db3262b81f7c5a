"""Archive maintenance jobs: the merged post archive, its period-partitioned
copy, the user dimension, and approximate dashboard aggregates.

The merged tables are maintained by upsert: pages arrive in batches and
each batch is merged into a table below the checkpoint root. The table lies in
buckets, and a merge rewrites only those that its batch touches. Every merge
writes files and reads them back, which cuts the plan's lineage, so a lost
executor recomputes one merge at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.time import month_label, post_time
from postlake.operators import audience, changes, dimensions, periods
from postlake.session import job_folder
from postlake.sources.buckets import BUCKET, BucketedTable, id_bucket
from postlake.tables import Archive

ARRIVAL_BATCHES = 3
#: Account ids don't grow with time as post ids do, so profiles are dealt evenly.
PROFILE_BUCKETS = 16


def page_batches(page_log: DataFrame, batches: int = ARRIVAL_BATCHES) -> list[DataFrame]:
    """Split the fetched pages into arrival batches by a hash of page_id."""
    keyed = page_log.withColumn("_batch", F.pmod(F.xxhash64("page_id"), F.lit(batches)))
    return [keyed.filter(F.col("_batch") == b).drop("_batch") for b in range(batches)]


def upsert(spark: SparkSession, name: str, batches: list[DataFrame],
           merge: Callable[[DataFrame | None, DataFrame], DataFrame], bucket: Column | None = None) -> DataFrame:
    """Merge the batches one by one into a table in buckets (by post id unless
    given), and return its rows."""
    table = BucketedTable(spark, job_folder(spark, name), batches[0].schema, id_bucket() if bucket is None else bucket)
    for batch in batches:
        table.merge(batch, merge)
    return table.read()


def merged_archive(spark: SparkSession, folder: str, batches: int = ARRIVAL_BATCHES) -> DataFrame:
    """The latest snapshot of every post id, upserted batch by batch."""
    a = Archive(spark, folder)
    posts, log = a.raw_posts, a.page_log
    parts = [dimensions.post_copies(posts, b) for b in page_batches(log, batches)]
    state = upsert(spark, "post-archive", parts, dimensions.merge_post_copies)
    return dimensions.merged_view(state)


MERGED_ARCHIVE_SQL = """
WITH r AS (
  SELECT p.*, l.fetched_at FROM raw_posts p JOIN page_log l USING (page_id)
), k AS (
  SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST,
    page_id DESC, pos DESC) = 1
), n AS (SELECT id, count(DISTINCT page_id) AS pages FROM r GROUP BY id)
SELECT k.id, k.page_id, k.fetched_at, k.author_id,
  timezone('UTC', try_cast(CASE WHEN length(k.created_at) > 10 THEN k.created_at END AS TIMESTAMPTZ)) AS created_ts,
  k.public_metrics.retweet_count AS retweet_count, k.public_metrics.like_count AS like_count, n.pages
FROM k JOIN n USING (id)
"""


def partitioned_archive(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the merged archive partitioned by posting year and month and
    report the posts written to each partition."""
    a = Archive(spark, folder)
    copies = dimensions.post_copies(a.raw_posts, a.page_log)
    merged = dimensions.merged_view(copies)
    target = output or job_folder(spark, "archive-by-month")
    write_by_month(merged, target)
    stored = read_by_month(spark, target)
    return stored.groupBy("year", "month").agg(F.count(F.lit(1)).alias("posts"))


def write_by_month(merged: DataFrame, path: str) -> None:
    """Partition by UTC year and month of created_ts; posts without a time
    go to the null partition. Rows are clustered by partition first, so
    each task writes few partitions, and a large month is split by its size."""
    out = merged.withColumn("year", F.year("created_ts")).withColumn("month", F.month("created_ts"))
    out.hint("rebalance", F.col("year"), F.col("month")) \
        .write.mode("overwrite").partitionBy("year", "month").parquet(path)


def read_by_month(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("basePath", path).parquet(path) \
        .withColumn("year", F.col("year").cast("int")).withColumn("month", F.col("month").cast("int"))


def read_period(spark: SparkSession, path: str, start: str, end: str) -> DataFrame:
    """Posts whose time lies in [start, end), reading only the partitions
    of the months the period touches."""
    lo = F.lit(start).cast("timestamp")
    hi = F.lit(end).cast("timestamp")
    df = spark.read.parquet(path)
    ym = F.col("year") * 100 + F.col("month")
    bounds = (ym >= F.year(lo) * 100 + F.month(lo)) & (ym <= F.year(hi) * 100 + F.month(hi))
    return df.filter(bounds & (F.col("created_ts") >= lo) & (F.col("created_ts") < hi))


PARTITIONED_ARCHIVE_SQL = f"""
WITH k AS (
  SELECT p.id, p.created_at FROM raw_posts p JOIN page_log l USING (page_id)
  QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY l.fetched_at DESC NULLS LAST, p.page_id DESC, p.pos DESC) = 1
), t AS (SELECT id, timezone('UTC', try_cast(CASE WHEN length(created_at) > 10 THEN created_at END AS TIMESTAMPTZ)) AS ts FROM k)
SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, count(*) AS posts FROM t GROUP BY ALL
"""


def upsert_user_dimension(spark: SparkSession, folder: str, batches: int = ARRIVAL_BATCHES) -> DataFrame:
    """One current profile per author, merged batch by batch from page
    snapshots."""
    a = Archive(spark, folder)
    parts = [dimensions.user_snapshot_rows(a.raw_users, b) for b in page_batches(a.page_log, batches)]
    parts = [p.filter(F.col("fetched_at").isNotNull()) for p in parts]
    bucket = F.pmod(F.xxhash64("id"), F.lit(PROFILE_BUCKETS)).cast("string")
    state = upsert(spark, "user-dimension", parts, dimensions.merge_user_snapshots, bucket)
    return dimensions.user_dimension(state)


UPSERT_USER_DIMENSION_SQL = """
WITH s AS (
  SELECT u.id, u.page_id, u.username, u.name, u.public_metrics.followers_count AS followers_count, u.verified,
    l.fetched_at
  FROM raw_users u JOIN page_log l USING (page_id) WHERE regexp_matches(u.id, '^[0-9]+$')
), c AS (
  SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_id DESC,
    followers_count DESC NULLS LAST, username DESC NULLS LAST, name DESC NULLS LAST, verified DESC NULLS LAST) = 1
), g AS (SELECT id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(DISTINCT page_id) AS snapshots
         FROM s GROUP BY id)
SELECT c.id, c.username, c.name, c.followers_count, c.verified, g.first_seen, g.last_seen, g.snapshots
FROM c JOIN g USING (id)
"""


def archive_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply each day's fetched pages to the stored archive, oldest first, and
    list the posts that they added or altered, so that tables made from the
    archive update only those.

    A day adds its new and altered posts to the buckets of the archive and
    rewrites nothing, so a small day stays cheap however large the archive is."""
    a = Archive(spark, folder)
    root = job_folder(spark, "archive-changes")
    copies = changes.daily_copies(a.raw_posts, a.page_log)
    copies.hint("rebalance", F.col("day")).write.partitionBy("day").parquet(f"{root}/fetched")
    fetched = spark.read.schema(copies.schema).parquet(f"{root}/fetched")
    touched: dict = {}
    for day, bucket in fetched.where("day IS NOT NULL").select("day", id_bucket()).distinct().collect():
        touched.setdefault(day, set()).add(bucket)
    found = changes.changed_posts(copies, copies).schema
    spark.createDataFrame([], found).withColumn(BUCKET, id_bucket()).write.partitionBy(BUCKET).parquet(f"{root}/posts")
    filled: set[str] = set()
    placed = id_bucket()
    for day in sorted(touched):
        today = spark.read.schema(copies.schema).option("basePath", f"{root}/fetched").parquet(f"{root}/fetched/day={day}")
        paths = [f"{root}/posts/{BUCKET}={bucket}" for bucket in sorted(touched[day] & filled)]
        stored = spark.read.schema(found).parquet(*paths) if paths else spark.createDataFrame([], found)
        rows = changes.changed_posts(changes.current_copies(stored, today), today).withColumn(BUCKET, placed)
        rows.hint("rebalance", F.col(BUCKET)).write.mode("append").partitionBy(BUCKET).parquet(f"{root}/posts")
        filled |= touched[day]
    return spark.read.schema(found).parquet(f"{root}/posts").select("day", "id", "change", "fields")


def _changes_sql(columns: str) -> str:
    names = sorted(columns.split())
    packed = ", ".join(f"{c} := {c}" for c in names)
    differing = ", ".join(f"CASE WHEN now.{c} IS DISTINCT FROM before.{c} THEN '{c}' END" for c in names)
    return f"""
WITH r AS (SELECT p.*, l.fetched_at, CAST(l.fetched_at AS DATE) AS day FROM raw_posts p JOIN page_log l USING (page_id)),
k AS (SELECT day, id, struct_pack({packed}) AS now FROM r
      QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1),
b AS (SELECT *, lag(now) OVER (PARTITION BY id ORDER BY day) AS before, row_number() OVER (PARTITION BY id ORDER BY day) AS n FROM k),
c AS (SELECT day, id, CASE WHEN n = 1 THEN 'new' ELSE 'changed' END AS change,
        CASE WHEN n = 1 THEN [] ELSE list_filter([{differing}], lambda x: x IS NOT NULL) END AS fields FROM b)
SELECT * FROM c WHERE change = 'new' OR len(fields) > 0
"""


ARCHIVE_CHANGES_SQL = _changes_sql(
    "id author_id conversation_id created_at text lang source reply_settings possibly_sensitive in_reply_to_user_id geo attachments "
    "entities public_metrics referenced_tweets withheld context_annotations")


def rolling_active_authors(spark: SparkSession, folder: str, days: int = 28, batches: int = ARRIVAL_BATCHES) -> DataFrame:
    """Estimated number of distinct authors active in the last ``days`` days, per
    collection and day. Pages arrive in batches, and each only updates the stored
    summaries of the days that it has posts of."""
    a = Archive(spark, folder)
    parts = [audience.daily_authors(a.raw_posts, b) for b in page_batches(a.page_log, batches)]
    summaries = upsert(spark, "daily-authors", parts, audience.merged_summaries, F.date_format("day", "yyyy-MM"))
    return audience.rolling_authors(summaries, days)


# Approximate aggregates ------------------------------------------------------

def approx_distinct_authors_monthly(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct authors per month of timed rows (HyperLogLog++,
    merged map-side, so no row moves by author)."""
    posts = Archive(spark, folder).raw_posts
    rows = posts.select(post_time("created_at").alias("t"), "author_id").filter(F.col("t").isNotNull())
    return rows.groupBy(month_label("t").alias("month")).agg(
        F.approx_count_distinct("author_id", rsd).cast("double").alias("authors"))


def approx_top_hashtags(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Tags per month whose share of the month's tagged posts is at least
    ``min_share``, with their post counts.

    A post's month depends on all its rows, so posts are first reduced by
    id; counting (month, tag) pairs afterwards is a partial aggregation, and
    its counts are exact, well within any error bound."""
    rows = periods.tagged_months(Archive(spark, folder).raw_posts)
    totals = rows.select("month", "id").distinct().groupBy("month").agg(F.count(F.lit(1)).alias("_all"))
    counts = rows.groupBy("month", "tag").agg(F.count(F.lit(1)).alias("posts"))
    out = counts.join(totals, "month").filter(F.col("posts") >= F.col("_all") * min_share)
    return out.select("month", "tag", F.col("posts").cast("double").alias("posts"))


def approx_engagement_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Per collection: post count and approximate 50th, 90th and 99th
    percentiles of likes per post (Greenwald-Khanna sketches, merged
    map-side)."""
    a = Archive(spark, folder)
    rows = a.raw_posts.select("page_id", "id", F.col("public_metrics.like_count").alias("likes")) \
        .filter(F.col("likes").isNotNull()).join(a.page_log.select("page_id", "collection_id"), "page_id")
    per_post = rows.groupBy("collection_id", "id").agg(F.max("likes").alias("likes"))
    q = F.percentile_approx("likes", [0.5, 0.9, 0.99], accuracy)
    agg = per_post.groupBy("collection_id").agg(F.count(F.lit(1)).alias("posts"), q.alias("_q"))
    return agg.select("collection_id", "posts", *[F.get("_q", i).cast("double").alias(n)
                                                  for i, n in enumerate(("p50", "p90", "p99"))])
