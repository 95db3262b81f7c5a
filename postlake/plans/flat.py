"""Wide-table, flat-table and column-extraction jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.entities import hashtags_column, mentions_column
from postlake.functions.text import SHORT_LINK_PREFIX, WHITE_SPACE
from postlake.functions.text import strip_links_mentions as strip_links_mentions_col
from postlake.operators import flatten as fl
from postlake.functions.text import clean_field, strip_ws
from postlake.operators.pages import attachments_json, latest_in_page, nest_side_rows
from postlake.plans import sqlparts as q
from postlake.session import job_folder
from postlake.tables import Archive


def flat_post_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Post and author columns of the flat table."""
    a = Archive(spark, folder)
    return fl.post_fields(a.raw_posts, a.raw_users)


FLAT_POST_FIELDS_SQL = f"""
SELECT p.page_id, p.id AS tweetid, p.author_id AS userid, p.created_at AS postdate,
  substr(p.created_at, 1, 4) AS year, substr(p.created_at, 6, 2) AS month,
  {q.clean_text('p.text')} AS message, {q.strip_ws('u.name')} AS username,
  {q.strip_ws('u.username')} AS username_account, {q.strip_ws('u.location')} AS userlocation,
  {q.strip_ws('u.created_at')} AS joinday, u.verified AS userverified
FROM {q.latest_in_page()} p
LEFT JOIN {q.page_users()} u ON u.page_id = p.page_id AND u.id = p.author_id
WHERE length(p.created_at) > 10
"""


def flat_geo_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Geography columns of the flat table."""
    a = Archive(spark, folder)
    return fl.geo_fields(a.raw_posts, a.raw_places)


FLAT_GEO_FIELDS_SQL = f"""
WITH r AS (
  SELECT p.page_id, p.id, pl.id AS placeid, {q.strip_ws('pl.name')} AS place, pl.place_type AS placetype,
    pl.country, pl.country_code, pl.geo.bbox AS b
  FROM {q.latest_in_page()} p
  LEFT JOIN {q.page_places()} pl ON pl.page_id = p.page_id AND pl.id = {q.place_id('p.geo.place_id')}
)
SELECT page_id, id, placeid, place, placetype, country, country_code,
  CASE WHEN len(b) >= 1 THEN b[1] END AS placeBboxwest,
  CASE WHEN len(b) >= 2 THEN b[2] END AS placeBboxsouth,
  CASE WHEN len(b) >= 3 THEN b[3] END AS placeBboxeast,
  CASE WHEN len(b) >= 4 THEN b[4] END AS placeBboxnorth,
  {q.centroid('b', 0, 2)} AS longitude, {q.centroid('b', 1, 3)} AS latitude,
  CASE WHEN len(b) = 4 THEN (CASE WHEN b[2] = b[4] THEN 'LatLon' ELSE 'Place' END) END AS geoType,
  lower(CASE WHEN len(b) = 4 THEN (CASE WHEN b[2] = b[4] THEN 'LatLon' ELSE 'Place' END) END) AS geo
FROM r
"""


def strip_links_mentions(spark: SparkSession, folder: str, short_prefix: str = SHORT_LINK_PREFIX) -> DataFrame:
    """Post text without short links and @handles, per distinct row."""
    posts = Archive(spark, folder).raw_posts
    rows = posts.select("page_id", "pos", strip_links_mentions_col("text", short_prefix).alias("stripped"))
    return rows.dropDuplicates(["page_id", "pos"])


NOT_WS = WHITE_SPACE.replace("[", "[^", 1)
STRIP_LINKS_MENTIONS_SQL = f"""
SELECT DISTINCT page_id, pos,
  regexp_replace(regexp_replace(text, 'https://tc\\.example/{NOT_WS}*', '', 'g'), '@[A-Za-z0-9_]+', '', 'g') AS stripped
FROM raw_posts
"""


def extract_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """The flat table's mention column per distinct row."""
    posts = Archive(spark, folder).raw_posts
    return posts.select("page_id", "pos", mentions_column("entities").alias("usermentions")) \
        .dropDuplicates(["page_id", "pos"])


EXTRACT_MENTIONS_SQL = f"""
WITH r AS (
  SELECT DISTINCT page_id, pos,
    list_filter(list_transform(entities.mentions,
      lambda m: {q.strip_ws("translate(m.username, chr(9) || chr(13) || chr(10) || ',', ' ;;;')")}),
      lambda x: x IS NOT NULL) AS names
  FROM raw_posts
)
SELECT page_id, pos, CASE WHEN len(names) > 0 THEN array_to_string(names, ';') END AS usermentions FROM r
"""


def extract_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """The flat table's hashtag column per distinct row."""
    posts = Archive(spark, folder).raw_posts
    return posts.select("page_id", "pos", hashtags_column("entities").alias("hashtags")) \
        .dropDuplicates(["page_id", "pos"])


EXTRACT_HASHTAGS_SQL = """
WITH r AS (
  SELECT DISTINCT page_id, pos,
    list_filter(list_transform(entities.hashtags, lambda h: h.tag), lambda x: x IS NOT NULL) AS tags
  FROM raw_posts
)
SELECT page_id, pos, CASE WHEN len(tags) > 0 THEN array_to_string(tags, ';') END AS hashtags FROM r
"""


def extract_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The flat table's link column: entity links, then media links."""
    a = Archive(spark, folder)
    return fl.url_fields(a.raw_posts, a.raw_media)


EXTRACT_URLS_SQL = f"""
WITH p AS (SELECT * FROM {q.latest_in_page()}),
keys AS (
  SELECT page_id, id, k, key FROM (
    SELECT page_id, id, generate_subscripts(attachments.media_keys, 1) AS k,
           unnest(attachments.media_keys) AS key FROM p)
  QUALIFY row_number() OVER (PARTITION BY page_id, id, key ORDER BY k) = 1
),
m AS (SELECT page_id, media_key, max(url) AS url FROM raw_media WHERE url IS NOT NULL GROUP BY ALL),
mu AS (
  SELECT keys.page_id, keys.id, list(m.url ORDER BY keys.k) AS murls
  FROM keys JOIN m ON m.page_id = keys.page_id AND m.media_key = keys.key GROUP BY ALL
),
u AS (
  SELECT p.page_id, p.id,
    list_concat(coalesce(list_filter(list_transform(p.entities.urls, lambda x: x.expanded_url), lambda y: y IS NOT NULL), []),
                coalesce(mu.murls, [])) AS all_urls
  FROM p LEFT JOIN mu ON mu.page_id = p.page_id AND mu.id = p.id
)
SELECT page_id, id, CASE WHEN len(all_urls) > 0 THEN array_to_string(all_urls, ';') END AS urls FROM u
"""


def extract_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Repost count and the same page's author follower and list counts."""
    a = Archive(spark, folder)
    return fl.metric_fields(a.raw_posts, a.raw_users)


EXTRACT_METRICS_SQL = f"""
SELECT p.page_id, p.id, p.public_metrics.retweet_count AS retweetCount,
  u.public_metrics.followers_count AS followerscount, u.public_metrics.listed_count AS listedcount
FROM {q.latest_in_page()} p LEFT JOIN {q.page_users()} u ON u.page_id = p.page_id AND u.id = p.author_id
"""


def post_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """A post's own cleaned source, reply target and language."""
    return fl.post_attributes(Archive(spark, folder).raw_posts)


POST_ATTRIBUTES_SQL = f"""
SELECT DISTINCT page_id, pos, {q.delimiter_safe('source')} AS source,
  in_reply_to_user_id AS replytoUserid, {q.delimiter_safe('lang')} AS tweet_lang
FROM raw_posts
"""


def clean_profile_fields(spark: SparkSession, folder: str, delimiter_safe: bool = False) -> DataFrame:
    """User profile fields cleaned for delimited export."""
    return fl.profile_fields(Archive(spark, folder).raw_users, delimiter_safe)


CLEAN_PROFILE_FIELDS_SQL = f"""
SELECT page_id, id, {q.clean_field('name')} AS name, {q.clean_field('username')} AS username,
  {q.clean_field('location')} AS location, {q.clean_field('description')} AS description,
  {q.clean_field('created_at')} AS created_at
FROM raw_users
"""


def denormalize_pages(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One wide row per post per usable page, joined to that page's side
    rows. The wide table is written as Parquet to ``output`` (a fresh
    folder below the checkpoint root by default) and read back from there;
    the input tables are never modified."""
    a = Archive(spark, folder)
    wide = fl.denormalize(a.raw_posts, a.raw_users, a.raw_places, a.raw_media, a.raw_polls,
                          a.raw_included, a.page_log)
    target = output or job_folder(spark, "wide")
    wide.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def _matched_keys_sql(field: str, side: str, side_key: str) -> str:
    return f"""
  SELECT p.page_id, p.id,
    CASE WHEN len(p.{field}) > 0 THEN coalesce((
      SELECT list_sort(list_distinct(list(k.key))) FROM (SELECT unnest(p.{field}) AS key) k
      WHERE EXISTS (SELECT 1 FROM {side} s WHERE s.page_id = p.page_id AND s.{side_key} = k.key)), [])
    END AS v
  FROM p"""


DENORMALIZE_PAGES_SQL = f"""
WITH bad AS (
  SELECT page_id FROM page_log
  WHERE coalesce(http_status = 429, false) OR coalesce(title = 'Too Many Requests', false) OR body_error IS NOT NULL
),
p AS (SELECT * FROM {q.latest_in_page('(SELECT * FROM raw_posts WHERE page_id NOT IN (SELECT page_id FROM bad))')}),
mk AS ({_matched_keys_sql('attachments.media_keys', 'raw_media', 'media_key')}),
pk AS ({_matched_keys_sql('attachments.poll_ids', 'raw_polls', 'id')}),
inc AS (SELECT DISTINCT page_id, id FROM raw_included)
SELECT p.page_id, p.id, p.author_id, p.created_at, {q.clean_text('p.text')} AS message,
  {q.place_id('p.geo.place_id')} AS place_id, pl.name AS place_name, pl.country_code,
  u.username, u.name AS user_name, u.public_metrics.followers_count AS followers,
  inc.id AS included_id, mk.v AS media_keys, pk.v AS poll_ids,
  {q.centroid('pl.geo.bbox', 0, 2)} AS lon, {q.centroid('pl.geo.bbox', 1, 3)} AS lat
FROM p
LEFT JOIN {q.page_places()} pl ON pl.page_id = p.page_id AND pl.id = {q.place_id('p.geo.place_id')}
LEFT JOIN {q.page_users()} u ON u.page_id = p.page_id AND u.id = p.author_id
LEFT JOIN inc ON inc.page_id = p.page_id AND inc.id = p.id
LEFT JOIN mk ON mk.page_id = p.page_id AND mk.id = p.id
LEFT JOIN pk ON pk.page_id = p.page_id AND pk.id = p.id
"""


def flatten_archive(spark: SparkSession, folder: str, output: str | None = None,
                    with_sentiment: bool = True, write: bool = True) -> DataFrame:
    """The 46-column flat table for downstream clusters (plus page_id).

    It is written as Parquet partitioned by year and month to ``output`` (a
    fresh folder below the checkpoint root by default) and read back with
    the columns in flat-table order."""
    a = Archive(spark, folder)
    flat = fl.flatten(a.raw_posts, a.raw_users, a.raw_places, a.raw_media, a.page_log,
                      a.valence_lexicon, with_sentiment)
    if not write:
        return flat
    target = output or job_folder(spark, "flat")
    flat.write.mode("overwrite").partitionBy("year", "month").parquet(target)
    schema = flat.schema
    return spark.read.schema(schema).parquet(target).select(*flat.columns)


def flatten_no_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """The flat table without the sentiment score (NULL), for timing the
    flattening alone."""
    return flatten_archive(spark, folder, with_sentiment=False, write=False)


def sentiment_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon sentiment per distinct stored row."""
    a = Archive(spark, folder)
    return fl.sentiment_scores(a.raw_posts, a.valence_lexicon)


def embedded_author_fields(posts_with_author: DataFrame) -> DataFrame:
    """Profile fields read from an ``author`` struct embedded in each post
    row, one row per distinct (page_id, pos)."""
    au = F.col("author")
    rows = posts_with_author.select(
        "page_id", "pos",
        clean_field(au.getField("name")).alias("username"),
        clean_field(au.getField("location")).alias("userlocation"),
        clean_field(au.getField("created_at")).alias("joinday"),
        au.getField("verified").alias("userverified"),
        clean_field(au.getField("description")).alias("userdescription"),
        clean_field(au.getField("url")).alias("userurl"),
    )
    return rows.dropDuplicates(["page_id", "pos"])


def embedded_place_fields(posts_with_place: DataFrame) -> DataFrame:
    """Place fields read from an expanded ``geo`` object that carries the
    place's own fields, one row per distinct (page_id, pos). Uses
    full_name, not name."""
    pl = F.col("geo")
    rows = posts_with_place.select(
        "page_id", "pos",
        strip_ws(pl.getField("full_name")).alias("place"),
        pl.getField("place_type").alias("placetype"),
        pl.getField("id").alias("placeid"),
        strip_ws(pl.getField("country_code")).alias("country_code"),
        strip_ws(pl.getField("country")).alias("country"),
    )
    return rows.dropDuplicates(["page_id", "pos"])


def nested_attachments(spark: SparkSession, folder: str) -> DataFrame:
    """Per post and page, the page's media and polls the post lists, nested
    in listing order and rendered as JSON with prefixed keys."""
    a = Archive(spark, folder)
    posts, media, polls = fl.by_page(a.raw_posts, a.raw_media, a.raw_polls)
    m = nest_side_rows(posts, media, "attachments.media_keys", "media_key", "media", "media_table_")
    p = nest_side_rows(posts, polls, "attachments.poll_ids", "id", "polls", "polls_table_")
    ids = latest_in_page(posts.select("page_id", "id", "pos")).select("page_id", "id")
    out = ids.join(m, ["page_id", "id"], "left").join(p, ["page_id", "id"], "left")
    return out.select("page_id", "id", attachments_json("media").alias("media_json"),
                      attachments_json("polls").alias("polls_json"))


def _nested_sql(field: str, side: str, key: str, prefix: str, cols: list[str]) -> str:
    obj = ", ".join(f"'{prefix}{c}': s.{c}" for c in cols)
    return f"""
  SELECT p.page_id, p.id,
    CASE WHEN len(list_distinct(p.{field})) > 0 THEN coalesce((
      SELECT list(j ORDER BY k) FROM (
        SELECT min(u.k) AS k, any_value(x.j) AS j
        FROM (SELECT unnest(p.{field}) AS key, generate_subscripts(p.{field}, 1) AS k) u
        JOIN (SELECT {key} AS key, max(to_json({{{obj}}})) AS j FROM {side} s WHERE s.page_id = p.page_id GROUP BY {key}) x
          ON x.key = u.key
        GROUP BY u.key)), []) END AS v
  FROM lp p"""


NESTED_ATTACHMENTS_SQL = f"""
WITH lp AS ({q.latest_in_page()[1:-1]}),
m AS ({_nested_sql('attachments.media_keys', 'raw_media', 'media_key', 'media_table_',
                   ['media_key', 'type', 'url', 'preview_image_url', 'width', 'height', 'duration_ms',
                    'public_metrics'])}),
pl AS ({_nested_sql('attachments.poll_ids', 'raw_polls', 'id', 'polls_table_',
                    ['id', 'duration_minutes', 'end_datetime', 'voting_status', 'options'])})
SELECT lp.page_id, lp.id,
  CASE WHEN m.v IS NULL THEN NULL ELSE '[' || array_to_string(m.v, ',') || ']' END AS media_json,
  CASE WHEN pl.v IS NULL THEN NULL ELSE '[' || array_to_string(pl.v, ',') || ']' END AS polls_json
FROM lp LEFT JOIN m USING (page_id, id) LEFT JOIN pl USING (page_id, id)
"""
