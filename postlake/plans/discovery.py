"""Jobs that find structure in the archive which no single post shows:
coordinated accounts, places of exact coordinates, topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlake.operators import local_events as events
from postlake.operators import location, profile_places, sharing, topics
from postlake.plans import sqlparts as q
from postlake.tables import Archive

SHARING_HOURS = 24.0


def co_sharing_groups(spark: SparkSession, folder: str, hours: float = SHARING_HOURS) -> DataFrame:
    """Groups of accounts that post the same links within ``hours`` of each
    other, a sign of coordinated campaigns."""
    return sharing.co_sharing_groups(Archive(spark, folder).raw_posts, round(hours * 3_600_000_000))


_NEWEST_AUTHOR = f"""
  SELECT id, arg_max(author_id, (page_id, pos)) AS author_id, min({q.POST_TS}) AS ts FROM raw_posts GROUP BY id"""

CO_SHARING_GROUPS_SQL = f"""
WITH RECURSIVE p AS ({_NEWEST_AUTHOR}),
l AS (SELECT DISTINCT id, u.expanded_url AS link FROM (SELECT id, unnest(entities.urls) AS u FROM raw_posts) WHERE u.expanded_url <> ''),
s AS (SELECT DISTINCT author_id, ts, link FROM l JOIN p USING (id) WHERE ts IS NOT NULL),
t AS (SELECT DISTINCT a.author_id AS a, b.author_id AS b FROM s a JOIN s b ON a.link = b.link AND a.author_id <> b.author_id
      AND b.ts BETWEEN a.ts - INTERVAL {SHARING_HOURS:.0f} HOUR AND a.ts + INTERVAL {SHARING_HOURS:.0f} HOUR),
r AS (SELECT DISTINCT a AS node, a AS reached FROM t UNION SELECT r.node, t.b FROM r JOIN t ON t.a = r.reached)
SELECT node AS author_id, arg_min(reached, (length(reached), reached)) AS group_id, count(*) AS accounts FROM r GROUP BY node
"""


def locate_points(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest known place box around each post's exact coordinates."""
    a = Archive(spark, folder)
    return location.locate_points(a.raw_posts.select("id", "page_id", "pos", "geo"), a.raw_places)


LOCATE_POINTS_SQL = """
WITH c AS (SELECT id, page_id, pos, geo.coordinates.coordinates AS c FROM raw_posts),
p AS (SELECT id, arg_max(c, (page_id, pos)) AS c FROM c WHERE len(c) = 2 AND c[1] IS NOT NULL AND c[2] IS NOT NULL GROUP BY id),
b AS (SELECT id, arg_max(geo.bbox, (page_id, geo.bbox)) AS b FROM raw_places
      WHERE len(geo.bbox) = 4 AND len(list_filter(geo.bbox, lambda x: x IS NULL)) = 0 GROUP BY id)
SELECT p.id, any_value(c[1]) AS longitude, any_value(c[2]) AS latitude, count(b.id) AS places,
  arg_min(b.id, ((b[3] - b[1] + CASE WHEN b[1] > b[3] THEN 360 ELSE 0 END) * (b[4] - b[2]), b.id)) AS place_id
FROM p LEFT JOIN b ON c[2] BETWEEN b[2] AND b[4]
  AND CASE WHEN b[1] > b[3] THEN c[1] >= b[1] OR c[1] <= b[3] ELSE c[1] BETWEEN b[1] AND b[3] END
GROUP BY p.id
"""


def local_events(spark: SparkSession, folder: str, km: float = 50, hours: float = 24, least: int = 3) -> DataFrame:
    """Events such as fires or quakes: many posts close together in place and time."""
    return events.local_events(Archive(spark, folder).raw_posts, km, round(hours * 3_600_000_000), least)


LOCAL_EVENTS_SQL = f"""
WITH RECURSIVE g AS (SELECT id, page_id, pos, author_id, geo.coordinates.coordinates AS c FROM raw_posts),
s AS (SELECT id, arg_max({{'c': c, 'author': author_id}}, (page_id, pos)) AS s FROM g
      WHERE len(c) = 2 AND c[1] IS NOT NULL AND c[2] IS NOT NULL GROUP BY id),
t AS (SELECT id, min({q.POST_TS}) AS ts FROM raw_posts GROUP BY id),
p AS (SELECT id, s.author AS author, radians(s.c[1]) AS x, radians(s.c[2]) AS y, ts FROM s JOIN t USING (id)
      WHERE ts IS NOT NULL AND s.c[1] BETWEEN -180 AND 180 AND s.c[2] BETWEEN -90 AND 90),
n AS (SELECT a.id AS a, b.id AS b FROM p a JOIN p b ON b.ts BETWEEN a.ts - INTERVAL 24 HOUR AND a.ts + INTERVAL 24 HOUR
      AND 2 * 6371 * asin(least(1, sqrt(sin((a.y - b.y) / 2) ** 2 + cos(a.y) * cos(b.y) * sin((a.x - b.x) / 2) ** 2))) <= 50),
c AS (SELECT a AS id FROM n GROUP BY a HAVING count(*) >= 3),
r AS (SELECT id AS node, id AS reached FROM c UNION SELECT r.node, n.b FROM r JOIN n ON n.a = r.reached JOIN c ON c.id = n.b),
e AS (SELECT node, arg_min(reached, (length(reached), reached)) AS event_id FROM r GROUP BY node),
m AS (SELECT DISTINCT event_id, n.b AS id FROM e JOIN n ON n.a = e.node)
SELECT event_id, count(*) AS posts, count(DISTINCT author) AS authors, min(ts) AS first_post, max(ts) AS last_post
FROM m JOIN p USING (id) GROUP BY event_id
"""


def geocode_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Authors located by the free text of their profile."""
    a = Archive(spark, folder)
    return profile_places.geocode_profiles(a.raw_users, a.raw_places, a.page_log)


GEOCODE_PROFILES_SQL = r"""
WITH u AS (
  SELECT id, location FROM raw_users LEFT JOIN page_log USING (page_id) WHERE regexp_full_match(id, '[0-9]+')
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, page_id DESC,
    public_metrics.followers_count DESC NULLS LAST, username DESC NULLS LAST, location DESC NULLS LAST) = 1
), n AS (
  SELECT DISTINCT id, regexp_extract_all(lower(name), '[\pL\pN_]+') AS w
  FROM (SELECT id, name FROM raw_places UNION SELECT id, full_name FROM raw_places)
), l AS (SELECT DISTINCT location, ' ' || array_to_string(regexp_extract_all(lower(location), '[\pL\pN_]+'), ' ') || ' ' AS w FROM u),
m AS (
  SELECT location, id AS place FROM l JOIN n ON len(n.w) > 0 AND contains(l.w, ' ' || array_to_string(n.w, ' ') || ' ')
  QUALIFY rank() OVER (PARTITION BY location ORDER BY len(n.w) DESC) = 1
), g AS (
  SELECT location, count(DISTINCT place) AS places, min(place) AS place, min(country_code) AS code, count(DISTINCT country_code) AS codes
  FROM m JOIN raw_places p ON p.id = place GROUP BY location
)
SELECT id, location, places, CASE WHEN places = 1 THEN place END AS place_id, CASE WHEN codes = 1 THEN code END AS country_code
FROM u JOIN g USING (location)
"""


def topic_labels(spark: SparkSession, folder: str, settings: topics.Settings = topics.Settings()) -> DataFrame:
    """Learn topics from the texts of all posts, and label each post with its
    likeliest one, as the flat table's topic column wants it."""
    words = topics.post_words(Archive(spark, folder).raw_posts).checkpoint(eager=True)
    return topics.label_posts(words, topics.learn_topics(words, settings))
