"""Analytics jobs over the archive: accounts, conversations, graphs, time
series, places, vocabulary and collection bookkeeping.

Each job takes a session and an archive folder and returns a lazy
DataFrame. The ``*_SQL`` constants state the same result in DuckDB SQL over
the archive tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.operators import activity, collections, dimensions, graph, periods, places, terms
from postlake.plans import sqlparts as q
from postlake.sources.csv_io import write_csv
from postlake.session import job_folder
from postlake.tables import Archive

TS = q.POST_TS

# One row per post id: earliest valid time and the newest copy's fields.
_POSTS = f"""
  SELECT a.id, a.t, l.author_id, l.lang, l.text FROM
    (SELECT id, min({TS}) AS t FROM raw_posts GROUP BY id) a
  JOIN (SELECT id, author_id, lang, text FROM raw_posts
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY page_id DESC, pos DESC) = 1) l USING (id)
"""

_REPOST = "coalesce(len(list_filter(referenced_tweets, lambda x: x.type = 'retweeted')) > 0, false)"
_REPLY = "coalesce(len(list_filter(referenced_tweets, lambda x: x.type = 'replied_to')) > 0, false)"
_VALID_USER = "regexp_matches(u.id, '^[0-9]+$')"


def author_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per author: posts, timed posts, first and last post, active days,
    reposts and latest follower count."""
    a = Archive(spark, folder)
    return activity.author_activity(a.raw_posts, a.raw_users, a.page_log)


AUTHOR_ACTIVITY_SQL = f"""
WITH p AS ({_POSTS}),
rp AS (SELECT id, bool_or({_REPOST}) AS rp FROM raw_posts GROUP BY id),
f AS (
  SELECT u.id, u.public_metrics.followers_count AS followers FROM raw_users u LEFT JOIN page_log l USING (page_id)
  WHERE {_VALID_USER}
  QUALIFY row_number() OVER (PARTITION BY u.id ORDER BY l.fetched_at DESC NULLS LAST, u.page_id DESC,
    u.public_metrics.followers_count DESC NULLS LAST) = 1
)
SELECT p.author_id, count(*) AS posts, count(p.t) AS timed_posts, min(p.t) AS first_post, max(p.t) AS last_post,
  count(DISTINCT CAST(p.t AS DATE)) AS active_days, count(*) FILTER (WHERE rp.rp) AS reposts,
  any_value(f.followers) AS followers
FROM p JOIN rp USING (id) LEFT JOIN f ON f.id = p.author_id
GROUP BY p.author_id
"""


def follower_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Follower change between each account's first and last snapshot."""
    a = Archive(spark, folder)
    return activity.follower_growth(a.raw_users, a.page_log)


FOLLOWER_GROWTH_SQL = """
WITH s AS (
  SELECT u.id, u.page_id, l.fetched_at, u.public_metrics.followers_count AS f
  FROM raw_users u LEFT JOIN page_log l USING (page_id) WHERE regexp_matches(u.id, '^[0-9]+$')
), a AS (
  SELECT id, fetched_at AS first_seen, f AS ff FROM s
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at NULLS FIRST, page_id, f NULLS FIRST) = 1
), z AS (
  SELECT id, fetched_at AS last_seen, f AS lf FROM s
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, page_id DESC, f DESC NULLS LAST) = 1
), c AS (SELECT id, count(DISTINCT page_id) AS n FROM s GROUP BY id)
SELECT id, first_seen, last_seen, ff AS first_followers, lf AS last_followers, lf - ff AS change,
  CASE WHEN epoch_us(last_seen) <> epoch_us(first_seen)
       THEN (lf - ff) / ((epoch_us(last_seen) - epoch_us(first_seen)) / 86400e6) END AS per_day
FROM a JOIN z USING (id) JOIN c USING (id) WHERE c.n >= 2
"""


def conversation_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Per conversation: distinct posts, authors and replies, time span."""
    return activity.conversation_sizes(Archive(spark, folder).raw_posts)


CONVERSATION_SIZES_SQL = f"""
SELECT conversation_id, count(DISTINCT id) AS posts, count(DISTINCT author_id) AS authors,
  count(DISTINCT CASE WHEN {_REPLY} THEN id END) AS replies, min({TS}) AS first_post, max({TS}) AS last_post
FROM raw_posts WHERE conversation_id IS NOT NULL GROUP BY conversation_id
"""


def reply_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted reply edges from replying author to replied-to account."""
    return graph.reply_edges(Archive(spark, folder).raw_posts)


REPLY_EDGES_SQL = f"""
SELECT author_id, in_reply_to_user_id, count(DISTINCT id) AS replies, min({TS}) AS first_reply
FROM raw_posts WHERE in_reply_to_user_id IS NOT NULL GROUP BY ALL
"""


def mention_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted mention edges from author to lower-cased handle."""
    return graph.mention_edges(Archive(spark, folder).raw_posts)


MENTION_EDGES_SQL = """
WITH m AS (SELECT author_id, id, lower(unnest(entities.mentions).username) AS handle FROM raw_posts)
SELECT author_id, handle, count(DISTINCT id) AS posts FROM m
WHERE handle IS NOT NULL AND handle <> '' GROUP BY ALL
"""


def duplicate_text_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised texts shared by two or more distinct posts."""
    return activity.duplicate_text_clusters(Archive(spark, folder).raw_posts)


_NORM = q.strip_ws(
    f"regexp_replace(lower(regexp_replace(text, '^RT @[A-Za-z0-9_]+: ', '')), '{q.WHITE_SPACE}+', ' ', 'g')")
DUPLICATE_TEXT_CLUSTERS_SQL = f"""
WITH r AS (SELECT id, author_id, {_NORM} AS norm_text FROM raw_posts)
SELECT norm_text, count(DISTINCT id) AS posts, count(DISTINCT author_id) AS authors,
  arg_min(id, (CASE WHEN regexp_matches(id, '^[0-9]{{1,20}}$') THEN try_cast(id AS DECIMAL(20,0)) END, id)) AS sample_id
FROM r WHERE norm_text IS NOT NULL AND norm_text <> '' GROUP BY norm_text HAVING count(DISTINCT id) >= 2
"""


def author_burst_hours(spark: SparkSession, folder: str, threshold: int = 20) -> DataFrame:
    """Hours in which an account posts at least ``threshold`` times."""
    return activity.author_burst_hours(Archive(spark, folder).raw_posts, threshold)


AUTHOR_BURST_HOURS_SQL = f"""
WITH p AS ({_POSTS}), t AS (SELECT * FROM p WHERE t IS NOT NULL),
tot AS (SELECT author_id, count(*) AS n FROM t GROUP BY author_id),
h AS (SELECT author_id, date_trunc('hour', t) AS hour, count(*) AS posts FROM t GROUP BY ALL)
SELECT h.author_id, h.hour, h.posts, h.posts / tot.n AS share FROM h JOIN tot USING (author_id) WHERE h.posts >= 20
"""


def cohort_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per author list: entries, invalid entries, listed, active ids and
    their posts."""
    a = Archive(spark, folder)
    return activity.cohort_coverage(a.cohort_lists, a.raw_posts)


COHORT_COVERAGE_SQL = f"""
WITH e AS (SELECT list_name, {q.strip_ws('userid')} AS uid FROM cohort_lists),
v AS (SELECT *, coalesce(regexp_matches(uid, '^[0-9]+$'), false) AS ok FROM e),
c AS (SELECT list_name, count(*) AS entries, count(*) FILTER (WHERE NOT ok) AS invalid,
        count(DISTINCT uid) FILTER (WHERE ok) AS listed FROM v GROUP BY list_name),
h AS (SELECT v.list_name, count(DISTINCT v.uid) AS active, count(DISTINCT p.id) AS posts
      FROM (SELECT DISTINCT list_name, uid FROM v WHERE ok) v JOIN raw_posts p ON p.author_id = v.uid GROUP BY ALL)
SELECT c.list_name, entries, invalid, listed, coalesce(active, 0) AS active, coalesce(posts, 0) AS posts
FROM c LEFT JOIN h USING (list_name)
"""


def count_by_bucket(spark: SparkSession, folder: str, unit: str = "day") -> DataFrame:
    """Distinct posts per UTC time bucket of the unit."""
    return periods.count_by_bucket(Archive(spark, folder).raw_posts, unit)


COUNT_BY_BUCKET_SQL = f"""
SELECT date_trunc('day', t) AS bucket_start, count(*) AS posts
FROM (SELECT id, min({TS}) AS t FROM raw_posts GROUP BY id) WHERE t IS NOT NULL GROUP BY ALL
"""

MONTHLY_START = "2019-10-01T00:00:00Z"
MONTHLY_END = "2022-03-01T00:00:00Z"


def monthly_counts(spark: SparkSession, folder: str, start: str = MONTHLY_START, end: str = MONTHLY_END,
                   collection_id: str | None = None, output: str | None = None) -> DataFrame:
    """Distinct posts per calendar month over a period, zero-filled. The
    series is written as one headered CSV file to ``output`` (a fresh folder
    below the checkpoint root by default)."""
    a = Archive(spark, folder)
    posts = a.raw_posts
    if collection_id is not None:
        pages = a.page_log.filter(F.col("collection_id") == collection_id).select("page_id")
        posts = posts.join(pages, "page_id", "left_semi")
    series = periods.monthly_counts(posts, start, end)
    target = output or job_folder(spark, "monthly-counts")
    series.orderBy("month").coalesce(1).write.mode("overwrite").option("header", True).csv(target)
    return spark.read.schema(series.schema).option("header", True).csv(target)


MONTHLY_COUNTS_SQL = f"""
WITH m AS (
  SELECT strftime(d, '%Y-%m') AS month, d AS ms, d + INTERVAL 1 MONTH AS me
  FROM range(TIMESTAMP '2019-10-01', TIMESTAMP '2022-03-01' + INTERVAL 1 DAY, INTERVAL 1 MONTH) r(d)
  WHERE last_day(d) <= DATE '2022-03-01'
), p AS (SELECT id, min({TS}) AS t FROM raw_posts GROUP BY id)
SELECT m.month, count(p.id) AS tweet_count FROM m LEFT JOIN p ON p.t >= m.ms AND p.t < m.me GROUP BY m.month
"""


def hashtag_counts_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct posts per month and lower-cased hashtag."""
    return periods.hashtag_counts_by_month(Archive(spark, folder).raw_posts)


HASHTAG_COUNTS_BY_MONTH_SQL = f"""
WITH p AS (SELECT id, min({TS}) AS t FROM raw_posts GROUP BY id),
g AS (SELECT DISTINCT id, lower(unnest(entities.hashtags).tag) AS tag FROM raw_posts)
SELECT strftime(p.t, '%Y-%m') AS month, g.tag, count(DISTINCT g.id) AS posts
FROM g JOIN p USING (id) WHERE p.t IS NOT NULL AND g.tag IS NOT NULL AND g.tag <> '' GROUP BY ALL
"""


def language_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct posts per month and language tag, with the month share."""
    return periods.language_mix_by_month(Archive(spark, folder).raw_posts)


LANGUAGE_MIX_BY_MONTH_SQL = f"""
WITH p AS ({_POSTS}), c AS (
  SELECT strftime(t, '%Y-%m') AS month, lang, count(*) AS posts FROM p WHERE t IS NOT NULL GROUP BY ALL)
SELECT month, lang, posts, posts / sum(posts) OVER (PARTITION BY month) AS share FROM c
"""


def media_type_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and media type: posts with matched media, items matched."""
    a = Archive(spark, folder)
    return periods.media_type_by_month(a.raw_posts, a.raw_media)


MEDIA_TYPE_BY_MONTH_SQL = f"""
WITH p AS (SELECT id, min({TS}) AS t FROM raw_posts GROUP BY id),
k AS (SELECT DISTINCT page_id, id, unnest(attachments.media_keys) AS media_key FROM raw_posts),
h AS (SELECT DISTINCT k.page_id, k.id, k.media_key, m.type FROM k JOIN raw_media m USING (page_id, media_key))
SELECT strftime(p.t, '%Y-%m') AS month, h.type, count(DISTINCT h.id) AS posts,
  count(DISTINCT h.page_id::VARCHAR || '|' || h.media_key) AS items
FROM h JOIN p USING (id) WHERE p.t IS NOT NULL GROUP BY ALL
"""


def top_retweeted_per_month(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most reposted posts of each month."""
    return periods.top_retweeted_per_month(Archive(spark, folder).raw_posts, k)


TOP_RETWEETED_PER_MONTH_SQL = f"""
WITH p AS (SELECT id, min({TS}) AS t, max(public_metrics.retweet_count) AS retweets FROM raw_posts GROUP BY id)
SELECT strftime(t, '%Y-%m') AS month,
  CAST(row_number() OVER (PARTITION BY strftime(t, '%Y-%m') ORDER BY retweets DESC,
    CASE WHEN regexp_matches(id, '^[0-9]{{1,20}}$') THEN try_cast(id AS DECIMAL(20,0)) END, id) AS INTEGER) AS rank,
  id, retweets
FROM p WHERE t IS NOT NULL AND retweets IS NOT NULL QUALIFY rank <= 10
"""


def distinct_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct repaired years and months of the flat exports and the
    kept row count."""
    return periods.distinct_periods(Archive(spark, folder).flat_exports)


_YEAR = "coalesce(try_cast(year AS DOUBLE), 0)"
_MONTH = "coalesce(try_cast(month AS DOUBLE), 0)"
_KEPT = f"""(SELECT *, CAST({_YEAR} AS INTEGER) AS y, CAST({_MONTH} AS INTEGER) AS mo FROM flat_exports
  WHERE {_YEAR} BETWEEN 2019 AND 2021 AND {_MONTH} BETWEEN 1 AND 12)"""
DISTINCT_PERIODS_SQL = f"""
SELECT list_sort(list_distinct(list(y))) AS years, list_sort(list_distinct(list(mo))) AS months, count(*) AS rows
FROM {_KEPT}
"""


def export_cleanup_profile(spark: SparkSession, folder: str, first_year: int = 2019, last_year: int = 2021,
                           output: str | None = None) -> DataFrame:
    """Repair the period columns of the flat exports, union the export
    files and profile non-blank values per year and month. The repaired
    union is written as gzip CSV to ``output`` (a fresh folder below the
    checkpoint root by default)."""
    exports = Archive(spark, folder).flat_exports
    target = output or job_folder(spark, "export-cleanup")
    write_csv(periods.repair_periods(exports, first_year, last_year), target, gzip=True)
    return periods.export_profile(exports, first_year, last_year)


def _nb(c: str) -> str:
    return f"count(*) FILTER (WHERE {c} IS NOT NULL AND CAST({c} AS VARCHAR) <> '')"


EXPORT_CLEANUP_PROFILE_SQL = f"""
SELECT y AS year, mo AS month, count(*) AS rows, {_nb('message')} AS nonblank_message,
  {_nb('geoType')} AS nonblank_geotype, {_nb('place')} AS nonblank_place,
  {_nb('country_code')} AS nonblank_country_code,
  count(*) FILTER (WHERE sentiment IS NOT NULL AND NOT isnan(sentiment)) AS sentiment_valid
FROM {_KEPT} GROUP BY ALL
"""


def place_country_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct placed posts and places per country and place type."""
    a = Archive(spark, folder)
    return places.place_country_rollup(a.raw_posts, a.raw_places)


PLACE_COUNTRY_ROLLUP_SQL = f"""
SELECT pl.country_code, pl.place_type, count(DISTINCT p.id) AS posts, count(DISTINCT pl.id) AS places
FROM raw_posts p JOIN {q.page_places()} pl ON pl.page_id = p.page_id AND pl.id = {q.place_id('p.geo.place_id')}
GROUP BY ALL
"""


def geo_grid_density(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct posts per one-degree cell; exact counts coordinate points."""
    a = Archive(spark, folder)
    return places.geo_grid_density(a.raw_posts, a.raw_places)


GEO_GRID_DENSITY_SQL = f"""
WITH r AS (
  SELECT p.id, p.page_id, p.pos, coalesce(len(p.geo.coordinates.coordinates) = 2, false) AS exact,
    p.geo.coordinates.coordinates AS c, pl.geo.bbox AS b
  FROM raw_posts p LEFT JOIN {q.page_places()} pl ON pl.page_id = p.page_id AND pl.id = {q.place_id('p.geo.place_id')}
), pt AS (
  SELECT id, page_id, pos, exact,
    CASE WHEN exact THEN c[1] ELSE {q.centroid('b', 0, 2)} END AS lon,
    CASE WHEN exact THEN c[2] ELSE {q.centroid('b', 1, 3)} END AS lat
  FROM r
), best AS (
  SELECT * FROM pt WHERE lon IS NOT NULL AND lat IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY page_id DESC, pos DESC) = 1
)
SELECT CAST(floor(lon) AS INTEGER) AS cell_lon, CAST(floor(lat) AS INTEGER) AS cell_lat, count(*) AS posts,
  count(*) FILTER (WHERE exact) AS exact
FROM best GROUP BY ALL
"""


def daily_sentiment_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Mean lexicon sentiment of posts per country and UTC day."""
    a = Archive(spark, folder)
    return places.daily_sentiment_by_country(a.raw_posts, a.raw_places, a.valence_lexicon)


def term_frequency_by_lang(spark: SparkSession, folder: str, min_posts: int = 5) -> DataFrame:
    """Document frequency of terms per language tag."""
    return terms.term_frequency_by_lang(Archive(spark, folder).raw_posts, min_posts)


TERM_FREQUENCY_BY_LANG_SQL = f"""
WITH p AS ({_POSTS}),
s AS (SELECT id, lang, regexp_replace(regexp_replace(text, 'https://tc\\.example/{q.NOT_WHITE_SPACE}*', '', 'g'),
        '@[A-Za-z0-9_]+', '', 'g') AS s FROM p),
t AS (SELECT DISTINCT id, lang, lower(unnest(regexp_extract_all(s, '[\\pL\\pN_]+'))) AS term FROM s)
SELECT lang, term, count(*) AS posts FROM t GROUP BY ALL HAVING count(*) >= 5
"""


def count_matches(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Service match totals per collection over its period."""
    a = Archive(spark, folder)
    return collections.count_matches(a.search_collections, a.count_pages, start, end)


COUNT_MATCHES_SQL = """
SELECT c.collection_id, CAST(coalesce(sum(b.tweet_count), 0) AS BIGINT) AS total, count(b.collection_id) AS buckets
FROM search_collections c LEFT JOIN count_pages b ON b.collection_id = c.collection_id
  AND timezone('UTC', try_cast(b.bucket_start AS TIMESTAMPTZ)) >= timezone('UTC', c.start_time)
  AND timezone('UTC', try_cast(b.bucket_start AS TIMESTAMPTZ)) < timezone('UTC', c.end_time)
GROUP BY c.collection_id
"""


def count_vs_service(spark: SparkSession, folder: str) -> DataFrame:
    """Service day counts beside distinct archived posts of the day."""
    a = Archive(spark, folder)
    return collections.count_vs_service(a.count_pages, a.page_log, a.raw_posts)


COUNT_VS_SERVICE_SQL = f"""
WITH s AS (
  SELECT collection_id, CAST(timezone('UTC', try_cast(bucket_start AS TIMESTAMPTZ)) AS DATE) AS day,
    CAST(sum(tweet_count) AS BIGINT) AS service FROM count_pages GROUP BY ALL
), a AS (
  SELECT l.collection_id, CAST({q.post_ts('p.created_at')} AS DATE) AS day, count(DISTINCT p.id) AS archived
  FROM raw_posts p JOIN page_log l USING (page_id) WHERE {q.post_ts('p.created_at')} IS NOT NULL GROUP BY ALL
)
SELECT s.collection_id, s.day, s.service, coalesce(a.archived, 0) AS archived,
  CASE WHEN s.service <> 0 THEN coalesce(a.archived, 0) / s.service END AS coverage
FROM s LEFT JOIN a USING (collection_id, day)
"""


def collection_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Expected, reported and collected totals per saved search."""
    a = Archive(spark, folder)
    return collections.collection_audit(a.search_collections, a.count_pages, a.page_log, a.raw_posts)


COLLECTION_AUDIT_SQL = """
WITH e AS (SELECT collection_id, sum(tweet_count) AS expected FROM count_pages GROUP BY ALL),
l AS (SELECT collection_id, sum(CASE WHEN http_status = 200 THEN coalesce(result_count, 0) ELSE 0 END) AS reported,
        count(*) FILTER (WHERE http_status = 200) AS pages, count(*) FILTER (WHERE http_status = 429) AS throttled
      FROM page_log GROUP BY ALL),
r AS (SELECT l.collection_id, count(DISTINCT (p.page_id, p.pos)) AS rows, count(DISTINCT p.id) AS distinct_ids
      FROM raw_posts p JOIN page_log l USING (page_id) GROUP BY ALL)
SELECT c.collection_id, CAST(coalesce(expected, 0) AS BIGINT) AS expected,
  CAST(coalesce(reported, 0) AS BIGINT) AS reported, coalesce(rows, 0) AS rows,
  coalesce(distinct_ids, 0) AS distinct_ids, coalesce(pages, 0) AS pages, coalesce(throttled, 0) AS throttled
FROM search_collections c LEFT JOIN e USING (collection_id) LEFT JOIN l USING (collection_id)
  LEFT JOIN r USING (collection_id)
"""


def running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative stored rows page by page within each collection."""
    a = Archive(spark, folder)
    return collections.running_total(a.page_log, a.raw_posts)


_PAGE_STATS = f"""(SELECT page_id, count(*) AS rows, max(t) AS newest FROM
  (SELECT DISTINCT page_id, pos, {TS} AS t FROM raw_posts) GROUP BY page_id)"""
RUNNING_TOTAL_SQL = f"""
WITH p AS (SELECT l.collection_id, s.* FROM page_log l JOIN {_PAGE_STATS} s USING (page_id))
SELECT collection_id, page_id,
  CAST(row_number() OVER w AS INTEGER) AS page_rank, rows, CAST(sum(rows) OVER w AS BIGINT) AS running_rows
FROM p WINDOW w AS (PARTITION BY collection_id ORDER BY newest DESC NULLS LAST, page_id
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def chunk_manifest(spark: SparkSession, folder: str, chunk_size: int = 10000, max_results: int = 500,
                   output: str | None = None) -> DataFrame:
    """Chunks of a fixed number of pages per collection, with a manifest
    naming each chunk. The chunk files are written to ``output`` (a fresh
    folder below the checkpoint root by default), one file set per chunk,
    and the manifest is computed from what was written."""
    a = Archive(spark, folder)
    rows = collections.chunk_rows(a.page_log, a.raw_posts, chunk_size, max_results)
    target = output or job_folder(spark, "chunks")
    written = collections.write_chunks(rows, target, chunk_size)
    return collections.chunk_manifest(written)


CHUNK_MANIFEST_SQL = f"""
WITH pg AS (
  SELECT l.collection_id, s.page_id, CAST(floor((row_number() OVER (PARTITION BY l.collection_id
    ORDER BY s.newest DESC NULLS LAST, s.page_id) - 1) / 20) AS INTEGER) AS chunk
  FROM page_log l JOIN {_PAGE_STATS} s USING (page_id) WHERE l.http_status = 200
), r AS (
  SELECT DISTINCT ON (page_id, pos) page_id, pos, created_at FROM raw_posts WHERE {TS} IS NOT NULL
), c AS (
  SELECT pg.collection_id, pg.chunk, count(DISTINCT r.page_id) AS pages, count(*) AS rows,
    min(r.created_at) AS oldest, max(r.created_at) AS newest
  FROM r JOIN pg USING (page_id) GROUP BY ALL
)
SELECT *, replace(oldest || '_' || newest || '_' || CAST(rows AS VARCHAR), ':', '_') AS name FROM c
"""


def page_refetch_check(spark: SparkSession, folder: str) -> DataFrame:
    """Pages re-fetched after a restart, with the page they repeat."""
    a = Archive(spark, folder)
    return collections.page_refetch_check(a.page_log, a.raw_posts)


PAGE_REFETCH_CHECK_SQL = """
WITH s AS (
  SELECT page_id, list_sort(list_distinct(list(id))) AS ids FROM raw_posts GROUP BY page_id
), f AS (SELECT s.*, l.fetched_at FROM s JOIN page_log l USING (page_id) WHERE len(ids) > 0),
g AS (SELECT ids, arg_min(page_id, (fetched_at, page_id)) AS first_id, min(fetched_at) AS first_at FROM f GROUP BY ids)
SELECT f.page_id, g.first_id AS original_id, CAST(len(f.ids) AS BIGINT) AS posts,
  (epoch_us(f.fetched_at) - epoch_us(g.first_at)) / 3600e6 AS delay_hours
FROM f JOIN g USING (ids) WHERE f.page_id <> g.first_id
"""


def poll_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll: options, total votes, winner and whether it is tied."""
    a = Archive(spark, folder)
    return dimensions.poll_outcomes(a.raw_polls, a.page_log)


POLL_OUTCOMES_SQL = """
WITH s AS (
  SELECT p.id, p.options, p.voting_status FROM raw_polls p LEFT JOIN page_log l USING (page_id)
  QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY l.fetched_at DESC NULLS LAST, p.page_id DESC,
    to_json(p.options) DESC NULLS LAST, p.voting_status DESC NULLS LAST) = 1
), v AS (
  SELECT id, options, voting_status,
    list_transform(options, lambda o: coalesce(o.votes, 0)) AS votes FROM s
)
SELECT id, CAST(len(options) AS INTEGER) AS options, CAST(list_sum(votes) AS BIGINT) AS total_votes,
  (list_sort(list_transform(options, lambda o: {'v': -coalesce(o.votes, 0), 'p': o.position, 'l': o.label})))[1].l AS winner,
  coalesce(len(list_filter(votes, lambda x: x = list_max(votes))) > 1, false) AS tied,
  coalesce(voting_status = 'closed', false) AS closed
FROM v
"""


def reply_thread_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Each archived post's thread root and depth along reply chains."""
    return graph.thread_roots(Archive(spark, folder).raw_posts)


def mention_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts ranked by a damped random-walk score on the mention graph."""
    a = Archive(spark, folder)
    return graph.influence_rank(a.raw_posts, a.raw_users)


def page_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored page, the file stem computed from its posts beside the
    stem the fetch log recorded; a mismatch points at lost or repeated
    rows."""
    a = Archive(spark, folder)
    return collections.page_manifest(a.page_log, a.raw_posts)


PAGE_MANIFEST_SQL = f"""
WITH t AS (SELECT * FROM raw_posts WHERE {TS} IS NOT NULL),
r AS (SELECT page_id, count(*) AS raw_rows FROM t GROUP BY page_id),
d AS (SELECT page_id, min(created_at) AS oldest, max(created_at) AS newest, count(*) AS rows
      FROM (SELECT DISTINCT ON (page_id, pos) * FROM t) GROUP BY page_id),
m AS (SELECT d.*, r.raw_rows, l.collection_id, l.file_stem,
        replace(d.oldest || '_' || d.newest || '_' || CAST(d.rows AS VARCHAR), ':', '_') AS stem
      FROM d JOIN r USING (page_id) JOIN page_log l USING (page_id))
SELECT page_id, collection_id, oldest, newest, rows, raw_rows, stem, file_stem AS logged_stem,
  coalesce(stem = file_stem, false) AS matches FROM m
"""
