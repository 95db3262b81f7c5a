"""Jobs that follow accounts and posts over time: profile versions, references,
repost cascades, moves between countries, annotated topics, and the gaps of a
collection that need fetching again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.operators import dimensions, references
from postlake.operators.collections import bucket_ts
from postlake.operators.pages import valid_users
from postlake.operators.runs import equal_runs
from postlake.functions.time import post_time
from postlake.plans.archive import ARRIVAL_BATCHES, page_batches, upsert
from postlake.plans.sqlparts import POST_TS, place_id, post_ts
from postlake.tables import Archive

PROFILE = ["username", "name", "location", "verified"]


def merge_snapshots(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge profile snapshots, one per user and page, in any order."""
    rows = batch if state is None else state.unionByName(batch)
    return rows.groupBy("id", "page_id", "fetched_at").agg(F.max("profile").alias("profile"))


def profile_history(spark: SparkSession, folder: str, batches: int = ARRIVAL_BATCHES) -> DataFrame:
    """Every version of each author's profile with the time it was valid,
    from page snapshots merged batch by batch."""
    a = Archive(spark, folder)
    users = valid_users(a.raw_users).select(
        "id", "page_id", F.struct(F.col("public_metrics.followers_count").alias("followers"), *PROFILE).alias("profile"))
    parts = [merge_snapshots(None, users.join(pages.select("page_id", "fetched_at"), "page_id"))
             for pages in page_batches(a.page_log, batches)]
    stored = upsert(spark, "profile-history", parts, merge_snapshots)
    runs = equal_runs(stored.select("id", "fetched_at", "page_id", "profile.*"), "id", ["fetched_at", "page_id"], PROFILE)
    by_time = Window.partitionBy("id").orderBy("first")
    return runs.select(
        "id", F.row_number().over(by_time).alias("version"), "value.*", F.col("first.fetched_at").alias("valid_from"),
        F.lead("first.fetched_at").over(by_time).alias("valid_to"), F.col("rows").alias("snapshots"))


PROFILE_HISTORY_SQL = """
WITH s AS (
  SELECT u.id, u.page_id, u.username, u.name, u.location, u.verified, l.fetched_at
  FROM raw_users u JOIN page_log l USING (page_id) WHERE regexp_matches(u.id, '^[0-9]+$')
  QUALIFY row_number() OVER (PARTITION BY u.id, u.page_id ORDER BY u.public_metrics.followers_count DESC NULLS LAST,
    u.username DESC NULLS LAST, u.name DESC NULLS LAST, u.location DESC NULLS LAST, u.verified DESC NULLS LAST) = 1
), c AS (
  SELECT *, {'u': username, 'n': name, 'l': location, 'v': verified} AS profile FROM s
), d AS (
  SELECT *, CAST(lag(profile) OVER (PARTITION BY id ORDER BY fetched_at, page_id) IS DISTINCT FROM profile AS INTEGER) AS new
  FROM c
), r AS (SELECT *, sum(new) OVER (PARTITION BY id ORDER BY fetched_at, page_id) AS version FROM d)
SELECT id, CAST(version AS INTEGER) AS version, max(username) AS username, max(name) AS name, max(location) AS location,
  bool_or(verified) AS verified, min(fetched_at) AS valid_from,
  lead(min(fetched_at)) OVER (PARTITION BY id ORDER BY version) AS valid_to, count(*) AS snapshots
FROM r GROUP BY id, version
"""


def resolve_references(spark: SparkSession, folder: str) -> DataFrame:
    """Every repost, reply and quote with the post it refers to."""
    a = Archive(spark, folder)
    return references.resolve_references(a.raw_posts, a.raw_included)


RESOLVE_REFERENCES_SQL = """
WITH e AS (SELECT id, unnest(referenced_tweets) AS r FROM raw_posts),
refs AS (SELECT DISTINCT id, r.type AS type, r.id AS ref_id FROM e WHERE r.type IS NOT NULL AND r.id IS NOT NULL),
a AS (SELECT id, author_id, text FROM raw_posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY page_id DESC, pos DESC) = 1),
i AS (SELECT id, author_id, text FROM raw_included
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY page_id DESC, text DESC NULLS LAST, author_id DESC NULLS LAST) = 1)
SELECT refs.id, type, ref_id,
  CASE WHEN a.id IS NOT NULL THEN 'archive' WHEN i.id IS NOT NULL THEN 'included' ELSE 'missing' END AS found,
  CASE WHEN a.id IS NOT NULL THEN a.author_id ELSE i.author_id END AS target_author,
  CASE WHEN a.id IS NOT NULL THEN a.text ELSE i.text END AS target_text
FROM refs LEFT JOIN a ON a.id = ref_id LEFT JOIN i ON i.id = ref_id
"""


def repost_cascades(spark: SparkSession, folder: str) -> DataFrame:
    """How far and how fast each post spread by reposts."""
    a = Archive(spark, folder)
    snapshots = dimensions.user_snapshot_rows(a.raw_users, a.page_log).where("fetched_at IS NOT NULL")
    return references.repost_cascades(a.raw_posts, dimensions.user_dimension(snapshots))


REPOST_CASCADES_SQL = f"""
WITH e AS (SELECT id, unnest(referenced_tweets) AS r FROM raw_posts),
refs AS (SELECT DISTINCT id, r.id AS original_id FROM e WHERE r.type = 'retweeted' AND r.id IS NOT NULL),
p AS (SELECT id, min({POST_TS}) AS ts, max_by(author_id, {{'page': page_id, 'pos': pos}}) AS author_id FROM raw_posts GROUP BY id),
f AS (SELECT u.id, u.public_metrics.followers_count AS n FROM raw_users u JOIN page_log l USING (page_id)
      WHERE regexp_matches(u.id, '^[0-9]+$') QUALIFY row_number() OVER (PARTITION BY u.id ORDER BY l.fetched_at DESC,
        u.page_id DESC, u.public_metrics.followers_count DESC NULLS LAST) = 1),
c AS (SELECT original_id, count(*) AS reposts, count(DISTINCT author_id) AS accounts, min(ts) AS first_repost,
      max(ts) AS last_repost FROM refs JOIN p USING (id) GROUP BY original_id),
reach AS (SELECT original_id, CAST(sum(coalesce(n, 0)) AS BIGINT) AS reach FROM
          (SELECT DISTINCT original_id, author_id FROM refs JOIN p USING (id)) x LEFT JOIN f ON f.id = author_id GROUP BY original_id)
SELECT original_id, reposts, accounts, first_repost, last_repost,
  date_diff('microsecond', p.ts, first_repost) / 1e6 AS delay_seconds, reach
FROM c JOIN reach USING (original_id) LEFT JOIN p ON p.id = original_id
"""


def country_moves(spark: SparkSession, folder: str) -> DataFrame:
    """How often authors' consecutive placed posts lie in different countries."""
    a = Archive(spark, folder)
    return references.country_moves(a.raw_posts, a.raw_places)


COUNTRY_MOVES_SQL = f"""
WITH c AS (SELECT page_id, id, max(country_code) AS country FROM raw_places WHERE country_code IS NOT NULL GROUP BY ALL),
placed AS (
  SELECT p.id, p.author_id, c.country FROM raw_posts p JOIN c ON c.page_id = p.page_id AND c.id = {place_id("p.geo.place_id")}
  QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY p.page_id DESC, p.pos DESC) = 1
), t AS (SELECT id, min({POST_TS}) AS ts FROM raw_posts GROUP BY id),
o AS (SELECT author_id, ts, country, lag(country) OVER (PARTITION BY author_id ORDER BY ts, length(id), id) AS before
      FROM placed JOIN t USING (id) WHERE ts IS NOT NULL)
SELECT strftime(ts, '%Y-%m') AS month, before AS from_country, country AS to_country, count(*) AS moves,
  count(DISTINCT author_id) AS authors
FROM o WHERE before != country GROUP BY ALL
"""


def annotation_topics_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct posts per month and topic of the service's annotations."""
    return references.annotation_topics(Archive(spark, folder).raw_posts)


ANNOTATION_TOPICS_BY_MONTH_SQL = f"""
WITH j AS (SELECT id, try_cast(context_annotations AS JSON) AS j FROM raw_posts),
e AS (SELECT id, unnest(CAST(j AS JSON[])) AS x FROM j WHERE json_type(j) = 'ARRAY'),
n AS (SELECT DISTINCT id, x->'domain'->>'name' AS domain, x->'entity'->>'name' AS entity FROM e),
t AS (SELECT id, min({POST_TS}) AS ts FROM raw_posts GROUP BY id)
SELECT strftime(ts, '%Y-%m') AS month, domain, entity, count(*) AS posts FROM n JOIN t USING (id)
WHERE ts IS NOT NULL AND domain IS NOT NULL AND entity IS NOT NULL GROUP BY ALL
"""


def refetch_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of each saved search in which the service counts matches but the
    archive holds none, to be fetched again. Both are reduced to days first."""
    a = Archive(spark, folder)
    service = a.count_pages.groupBy("collection_id", F.to_date(bucket_ts()).alias("day")).agg(F.sum("tweet_count").alias("n"))
    archived = a.raw_posts.select("page_id", F.to_date(post_time("created_at")).alias("day")).distinct() \
        .join(a.page_log.select("page_id", "collection_id"), "page_id").select("collection_id", "day").distinct()
    missing = service.where("n > 0 AND day IS NOT NULL").join(archived, ["collection_id", "day"], "left_anti")
    place = F.row_number().over(Window.partitionBy("collection_id").orderBy("day"))
    return missing.withColumn("_run", F.date_sub("day", place)).groupBy("collection_id", "_run").agg(
        F.min("day").alias("start_day"), F.date_add(F.max("day"), 1).alias("end_day"),
        F.count("*").cast("int").alias("days"), F.sum("n").alias("expected")).drop("_run")


REFETCH_WINDOWS_SQL = f"""
WITH s AS (SELECT collection_id, CAST({post_ts("bucket_start")} AS DATE) AS day, sum(tweet_count) AS n
           FROM count_pages GROUP BY ALL),
a AS (SELECT DISTINCT collection_id, CAST({POST_TS} AS DATE) AS day FROM raw_posts JOIN page_log USING (page_id)),
m AS (SELECT * FROM s WHERE n > 0 AND day IS NOT NULL
      AND NOT EXISTS (FROM a WHERE a.collection_id = s.collection_id AND a.day = s.day)),
g AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY collection_id ORDER BY day) AS INTEGER) AS run FROM m)
SELECT collection_id, min(day) AS start_day, max(day) + 1 AS end_day, CAST(count(*) AS INTEGER) AS days,
  CAST(sum(n) AS BIGINT) AS expected FROM g GROUP BY collection_id, run
"""
