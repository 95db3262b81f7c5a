"""Search jobs over the stored archive.

Each job takes a session and an archive folder and returns a lazy
DataFrame. Parameters have defaults so that each job also runs as a
standing report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.entities import is_repost
from postlake.functions.search import (
    Expr,
    Lang,
    Phrase,
    Word,
    has_geo,
    id_between,
    lang_is,
    matches_phrase,
    matches_term,
    quote_literal,
    term_list,
)
from postlake.functions.time import post_time
from postlake.operators import saved_searches, selection
from postlake.operators.text_index import TextIndex
from postlake.plans import sqlparts as q
from postlake.session import job_folder
from postlake.tables import Archive

FLAGSHIP_START = "2021-06-01T00:00:00Z"
FLAGSHIP_END = "2021-10-01T00:00:00Z"


def flagship_search(spark: SparkSession, folder: str, start: str = FLAGSHIP_START,
                    end: str = FLAGSHIP_END) -> DataFrame:
    """Posts about wildfire, smoke and air in Canada in a period, with the
    author's handle, cleaned message, country and box centroid."""
    a = Archive(spark, folder)
    return selection.geo_search(a.raw_posts, a.raw_users, a.raw_places,
                                selection.flagship_expression(), start, end)


def _w(term: str, col: str = "text") -> str:
    return q.word_match(quote_literal(term), col)


FLAGSHIP_SEARCH_SQL = f"""
WITH hits AS (
  SELECT * FROM {q.latest_in_page()}
  WHERE {q.POST_TS} >= TIMESTAMP '2021-06-01 00:00:00' AND {q.POST_TS} < TIMESTAMP '2021-10-01 00:00:00'
    AND (({_w('canada')} AND {_w('wildfire')}) OR ({_w('wildfire')} AND {_w('smoke')})
      OR ({_w('canada')} AND {_w('smoke')}) OR ({_w('canada')} AND {_w('air')}))
)
SELECT h.page_id, h.id, {q.post_ts('h.created_at')} AS created_ts, u.username AS handle,
       {q.clean_text('h.text')} AS message, p.country,
       {q.centroid('p.geo.bbox', 0, 2)} AS lon, {q.centroid('p.geo.bbox', 1, 3)} AS lat
FROM hits h
LEFT JOIN {q.page_users()} u ON u.page_id = h.page_id AND u.id = h.author_id
LEFT JOIN {q.page_places()} p ON p.page_id = h.page_id AND p.id = {q.place_id('h.geo.place_id')}
"""


def search_keyword(spark: SparkSession, folder: str, term: str = "air") -> DataFrame:
    """Distinct post ids whose text holds the term as a whole word
    (ignoring case), or as a substring for Japanese and Chinese terms."""
    return selection.select_ids(Archive(spark, folder).raw_posts, matches_term(term))


SEARCH_KEYWORD_SQL = f"SELECT DISTINCT id FROM raw_posts WHERE {_w('air')}"


def search_phrase(spark: SparkSession, folder: str, phrase: str = "air quality") -> DataFrame:
    """Distinct post ids whose text holds the phrase's words adjacent and
    in order."""
    return selection.select_ids(Archive(spark, folder).raw_posts, matches_phrase(phrase))


SEARCH_PHRASE_SQL = (
    "SELECT DISTINCT id FROM raw_posts WHERE coalesce(regexp_matches(text, "
    "'(?i)(^|[^\\pL\\pN_])air[^\\pL\\pN_]+quality([^\\pL\\pN_]|$)'), false)"
)


def default_boolean_expression():
    """(wildfire or "air quality") and not lang:ja, or the Japanese term
    マスク: a word, a phrase, a language leaf, negation and grouping."""
    return ((Word("wildfire") | Phrase("air quality")) & ~Lang("ja")) | Word("マスク")


def search_boolean(spark: SparkSession, folder: str, expression=None) -> DataFrame:
    """Distinct post ids matching a boolean tree of word, phrase and
    language leaves."""
    expression = expression or default_boolean_expression()
    return selection.select_ids(Archive(spark, folder).raw_posts, expression.to_column())


SEARCH_BOOLEAN_SQL = (
    f"SELECT DISTINCT id FROM raw_posts WHERE (({_w('wildfire')} OR coalesce(regexp_matches(text, "
    "'(?i)(^|[^\\pL\\pN_])air[^\\pL\\pN_]+quality([^\\pL\\pN_]|$)'), false)) "
    "AND NOT coalesce(lang = 'ja', false)) OR coalesce(contains(text, 'マスク'), false)"
)


def indexed_search(spark: SparkSession, folder: str, expression: Expr | None = None, store: str | None = None) -> DataFrame:
    """Distinct ids of posts that match a standing search, the archive's example
    search by default, read only from files whose words allow a match.

    Post texts are stored by month below ``store``, with their index; what lies
    there from an earlier run is used again.
    """
    expression = expression or selection.flagship_expression()
    store = store or job_folder(spark, "indexed-posts")
    posts = Archive(spark, folder).raw_posts.select("id", "lang", "text", F.date_format(post_time(), "yyyy-MM").alias("month"))
    posts.hint("rebalance", F.col("month")).write.mode("ignore").partitionBy("month").parquet(f"{store}/posts")
    stored, index = spark.read.parquet(f"{store}/posts"), TextIndex(spark, f"{store}/index")
    index.update(stored)
    return selection.select_ids(index.narrow(stored, expression), expression.to_column())


INDEXED_SEARCH_SQL = f"""
SELECT DISTINCT id FROM raw_posts
WHERE ({_w('canada')} AND ({_w('wildfire')} OR {_w('smoke')} OR {_w('air')})) OR ({_w('wildfire')} AND {_w('smoke')})
"""


def saved_search_matches(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Posts that match a saved search or were collected for it, to find
    collected posts that don't match and matching posts that it lacks.

    Posts are stored by month below ``store``, with an index of their words that
    later searches use again."""
    a = Archive(spark, folder)
    store = store or job_folder(spark, "searched-posts")
    posts = a.raw_posts.select("page_id", "id", "author_id", "created_at", "lang", "text", "geo", "referenced_tweets",
                               F.date_format(post_time(), "yyyy-MM").alias("month"))
    posts.hint("rebalance", F.col("month")).write.mode("ignore").partitionBy("month").parquet(f"{store}/posts")
    stored, index = spark.read.parquet(f"{store}/posts"), TextIndex(spark, f"{store}/index")
    index.update(stored)
    return saved_searches.saved_search_matches(a.search_collections, stored, a.raw_users, a.raw_places, a.page_log, index)


def _phrase(*words: str) -> str:
    return q.word_match("[^\\pL\\pN_]+".join(words))


# The archive's saved searches, each with its condition.
_SAVED_SEARCHES = {
    "(canada wildfire) OR (wildfire smoke) OR (canada smoke) OR (canada air)":
        f"({_w('canada')} AND ({_w('wildfire')} OR {_w('smoke')} OR {_w('air')})) OR ({_w('wildfire')} AND {_w('smoke')})",
    '(マスク OR 在宅 OR テレワーク OR 自粛 OR "air quality") lang:ja -is:retweet':
        f"(regexp_matches(text, 'マスク|在宅|テレワーク|自粛') OR {_phrase('air', 'quality')}) AND lang = 'ja' AND NOT repost",
    "vaccine OR vaccination OR vaccinate place_country:AU":
        f"{_w('vaccine')} OR {_w('vaccination')} OR ({_w('vaccinate')} AND country = 'AU')",
    "has:geo place_country:US (covid OR lockdown OR telehealth)":
        f"located AND country = 'US' AND ({_w('covid')} OR {_w('lockdown')} OR {_w('telehealth')})",
    "lang:ja の": "lang = 'ja' AND contains(text, 'の')",
    '(telehealth OR "remote care") -is:retweet': f"({_w('telehealth')} OR {_phrase('remote', 'care')}) AND NOT repost",
}

SAVED_SEARCH_MATCHES_SQL = f"""
WITH r AS (
  SELECT p.page_id, p.id, text, lang, {q.POST_TS.replace('created_at', 'p.created_at')} AS ts, l.country_code AS country,
    geo.place_id IS NOT NULL OR geo.coordinates.coordinates IS NOT NULL AS located,
    coalesce(len(list_filter(referenced_tweets, lambda x: x.type = 'retweeted')) > 0, false) AS repost
  FROM raw_posts p LEFT JOIN (SELECT page_id, id, country_code FROM {q.page_places()}) l ON l.page_id = p.page_id AND l.id = p.geo.place_id
), s AS (SELECT *, {q.utc('start_time')} AS since, {q.utc('end_time')} AS until FROM search_collections WHERE query NOT LIKE '%from:<%'),
m AS (
  SELECT collection_id, r.id, true AS m, false AS c FROM s JOIN r ON ts >= since AND ts < until AND CASE query
    {' '.join(f"WHEN '{text}' THEN {condition}" for text, condition in _SAVED_SEARCHES.items())} END
  UNION ALL SELECT collection_id, r.id, false, true FROM s JOIN page_log USING (collection_id) JOIN r USING (page_id)
)
SELECT collection_id, id, bool_or(m) AS matches, bool_or(c) AS collected FROM m GROUP BY ALL
"""


def unreadable_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Saved searches that can't be run over the archive, and why."""
    _, unreadable = saved_searches.read_searches(Archive(spark, folder).search_collections)
    return spark.createDataFrame(unreadable, "collection_id string, query string, reason string")


# About 45 search terms of the archive's collections: health, weather,
# disaster and daily-life words, Japanese terms and two phrases.
DEFAULT_INCLUDE = (
    "vaccine", "vaccination", "vaccinate", "covid", "lockdown", "telehealth", "clinic", "doctor",
    "hospital", "mask", "virus", "health", "shot", "wildfire", "fire", "smoke", "air", "storm",
    "quake", "heat", "flood", "rain", "weather", "alert", "news", "update", "city", "road",
    "school", "work", "home", "coffee", "morning", "night", "today", "people",
    "マスク", "在宅", "テレワーク", "自粛", "ワクチン", "地震", "東京",
    "air quality", "remote care",
)
DEFAULT_EXCLUDE = ("lol", "spam")


def search_term_list(spark: SparkSession, folder: str, include=DEFAULT_INCLUDE,
                     exclude=DEFAULT_EXCLUDE) -> DataFrame:
    """Distinct post ids matching any include entry and no exclude entry;
    all plain words run as one alternation pattern."""
    return selection.select_ids(Archive(spark, folder).raw_posts, term_list(include, exclude))


def _term_list_sql(include, exclude) -> str:
    def entry(e: str) -> str:
        from postlake.functions.search import is_cjk

        if is_cjk(e):
            return f"coalesce(contains(text, '{e}'), false)"
        words = e.split()
        body = "[^\\pL\\pN_]+".join(quote_literal(w) for w in words)
        return q.word_match(body)

    inc = " OR ".join(entry(e) for e in include) or "false"
    exc = " OR ".join(entry(e) for e in exclude) or "false"
    return f"SELECT DISTINCT id FROM raw_posts WHERE ({inc}) AND NOT ({exc})"


SEARCH_TERM_LIST_SQL = _term_list_sql(DEFAULT_INCLUDE, DEFAULT_EXCLUDE)


def search_lang(spark: SparkSession, folder: str, code: str = "ja", negate: bool = False) -> DataFrame:
    """Distinct post ids whose language tag equals the code (or, negated,
    does not: other codes and missing tags)."""
    pred = lang_is(code)
    return selection.select_ids(Archive(spark, folder).raw_posts, ~pred if negate else pred)


SEARCH_LANG_SQL = "SELECT DISTINCT id FROM raw_posts WHERE lang = 'ja'"


def search_retweet(spark: SparkSession, folder: str, keep: bool = False) -> DataFrame:
    """Distinct post ids of reposts (keep=True) or of all other rows."""
    pred = is_repost()
    return selection.select_ids(Archive(spark, folder).raw_posts, pred if keep else ~pred)


SEARCH_RETWEET_SQL = (
    "SELECT DISTINCT id FROM raw_posts WHERE NOT coalesce("
    "len(list_filter(referenced_tweets, lambda r: r.type = 'retweeted')) > 0, false)"
)

DEFAULT_AUTHOR_IDS = ("1100000000000000000", "400000609")
DEFAULT_HANDLES = ("newsrelaybot", "QUAKEWATCH_JP")


def search_author(spark: SparkSession, folder: str, ids=DEFAULT_AUTHOR_IDS,
                  handles=DEFAULT_HANDLES) -> DataFrame:
    """Distinct post ids by listed author ids or page-author handles."""
    a = Archive(spark, folder)
    return selection.author_matches(a.raw_posts, a.raw_users, ids, handles)


SEARCH_AUTHOR_SQL = """
SELECT p.id, any_value(p.author_id) AS author_id
FROM raw_posts p
WHERE p.author_id IN ('1100000000000000000', '400000609') OR (p.page_id, p.author_id) IN (
  SELECT (page_id, id) FROM raw_users WHERE lower(username) IN ('newsrelaybot', 'quakewatch_jp'))
GROUP BY p.id
"""

DEFAULT_SINCE_ID = "1400000000000000000"
DEFAULT_UNTIL_ID = "1500000000000000000"


def search_id_range(spark: SparkSession, folder: str, since_id: str | None = DEFAULT_SINCE_ID,
                    until_id: str | None = DEFAULT_UNTIL_ID) -> DataFrame:
    """Distinct post ids strictly between the bounds, compared as numbers."""
    return selection.select_ids(Archive(spark, folder).raw_posts, id_between(since_id, until_id))


SEARCH_ID_RANGE_SQL = (
    "SELECT DISTINCT id FROM raw_posts WHERE regexp_matches(id, '^[0-9]{1,20}$') "
    "AND try_cast(id AS DECIMAL(20,0)) > 1400000000000000000 "
    "AND try_cast(id AS DECIMAL(20,0)) < 1500000000000000000"
)


def newest_posts(spark: SparkSession, folder: str, n: int = 500) -> DataFrame:
    """The newest n posts, as the first result page of a search."""
    return selection.newest(Archive(spark, folder).raw_posts, n)


NEWEST_POSTS_SQL = f"""
WITH t AS (SELECT id, max({q.POST_TS}) AS created_ts FROM raw_posts WHERE {q.POST_TS} IS NOT NULL GROUP BY id)
SELECT id, created_ts, CAST(row_number() OVER (ORDER BY created_ts DESC,
  try_cast(id AS DECIMAL(20,0)) DESC NULLS LAST, id DESC) AS INTEGER) AS rank
FROM t QUALIFY rank <= 500
"""


def country_posts(spark: SparkSession, folder: str, code: str = "NA",
                  start: str = "2019-10-01T00:00:00Z", end: str = "2022-03-01T00:00:00Z") -> DataFrame:
    """Posts tagged with a place in one country during a period."""
    a = Archive(spark, folder)
    return selection.country_posts(a.raw_posts, a.raw_places, code, start, end)


COUNTRY_POSTS_SQL = f"""
WITH rows AS (
  SELECT p.id, p.author_id, p.page_id, p.pos, {q.post_ts('p.created_at')} AS created_ts,
         pl.id AS place_id, {q.strip_ws('pl.name')} AS place_name, pl.country_code
  FROM raw_posts p JOIN {q.page_places()} pl ON pl.page_id = p.page_id AND pl.id = {q.place_id('p.geo.place_id')}
  WHERE pl.country_code = 'NA'
    AND {q.post_ts('p.created_at')} >= TIMESTAMP '2019-10-01' AND {q.post_ts('p.created_at')} < TIMESTAMP '2022-03-01'
)
SELECT id, author_id, created_ts, place_id, place_name, country_code FROM rows
QUALIFY row_number() OVER (PARTITION BY id ORDER BY page_id DESC, pos DESC) = 1
"""


def cohort_posts(spark: SparkSession, folder: str, list_name: str = "geo_panel_a",
                 start: str = "2019-10-01T00:00:00Z", end: str = "2022-01-01T00:00:00Z") -> DataFrame:
    """Geotagged posts by a listed cohort of authors within a period."""
    a = Archive(spark, folder)
    cohort = selection.cohort_ids(a.cohort_lists, list_name)
    return selection.cohort_posts(a.raw_posts, cohort, start, end)


COHORT_POSTS_SQL = f"""
WITH cohort AS (
  SELECT DISTINCT {q.strip_ws('userid')} AS userid FROM cohort_lists WHERE list_name = 'geo_panel_a'
), rows AS (
  SELECT * FROM raw_posts
  WHERE author_id IN (SELECT userid FROM cohort WHERE userid IS NOT NULL AND userid <> '')
    AND (geo.place_id IS NOT NULL OR geo.coordinates IS NOT NULL)
    AND {q.POST_TS} >= TIMESTAMP '2019-10-01' AND {q.POST_TS} < TIMESTAMP '2022-01-01'
)
SELECT id, author_id, {q.POST_TS} AS created_ts, geo.place_id AS place_id FROM rows
QUALIFY row_number() OVER (PARTITION BY id ORDER BY page_id DESC, pos DESC) = 1
"""


def order_cohort(spark: SparkSession, folder: str, list_name: str = "geo_panel_b",
                 after_id: str | None = "2200000445") -> DataFrame:
    """A cohort list ordered by id length and id, resuming after an id."""
    a = Archive(spark, folder)
    return selection.order_cohort(selection.cohort_ids(a.cohort_lists, list_name), after_id)


ORDER_COHORT_SQL = f"""
WITH ids AS (
  SELECT DISTINCT {q.strip_ws('userid')} AS userid FROM cohort_lists WHERE list_name = 'geo_panel_b'
), kept AS (
  SELECT userid FROM ids WHERE userid IS NOT NULL AND userid <> ''
    AND (length(userid) > 10 OR (length(userid) = 10 AND userid > '2200000445'))
)
SELECT userid, CAST(row_number() OVER (ORDER BY length(userid), userid) AS INTEGER) AS rank FROM kept
"""


def sample_time_slots(spark: SparkSession, folder: str, start: str = "2021-01-01T00:00:00Z",
                      end: str = "2022-01-01T00:00:00Z", every: int = 1000, width: int = 1,
                      skip: int = 0) -> DataFrame:
    """Posts in a slot of ``width`` minutes repeated every ``every`` minutes."""
    return selection.sample_time_slots(Archive(spark, folder).raw_posts, start, end, every, width, skip)


SAMPLE_TIME_SLOTS_SQL = f"""
WITH t AS (
  SELECT id, {q.POST_TS} AS ts,
    epoch_us({q.POST_TS}) - epoch_us(TIMESTAMP '2021-01-01') AS off
  FROM raw_posts
), s AS (
  SELECT id, ts, CAST(floor(off / 60000000000) AS INTEGER) AS slot,
         off - floor(off / 60000000000) * 60000000000 AS within
  FROM t WHERE ts IS NOT NULL
)
SELECT arg_min(slot, ts) AS slot,
  make_timestamp(epoch_us(TIMESTAMP '2021-01-01') + arg_min(slot, ts) * 60000000000) AS slot_start,
  id, min(ts) AS created_ts
FROM s WHERE within >= 0 AND within < 60000000 AND slot >= 0
  AND make_timestamp(epoch_us(TIMESTAMP '2021-01-01') + slot * 60000000000) < TIMESTAMP '2022-01-01'
GROUP BY id
"""


def search_has_geo(spark: SparkSession, folder: str, negate: bool = False) -> DataFrame:
    """Distinct post ids with a row carrying a place id or exact
    coordinates (or, negated, with a row carrying neither)."""
    pred = has_geo()
    return selection.select_ids(Archive(spark, folder).raw_posts, ~pred if negate else pred)


SEARCH_HAS_GEO_SQL = (
    "SELECT DISTINCT id FROM raw_posts WHERE geo.place_id IS NOT NULL OR geo.coordinates IS NOT NULL"
)


def time_slot_table(spark: SparkSession, folder: str, every: int = 1000, width: int = 1, skip: int = 0) -> DataFrame:
    """The slots to request for a systematic time sample of each saved search."""
    return selection.slot_table(Archive(spark, folder).search_collections, every, width, skip)


TIME_SLOT_TABLE_SQL = """
WITH k AS (
  SELECT *, unnest(range(0, greatest(0, date_diff('minute', start_time, end_time) // 1000 + 2))) AS k FROM search_collections
), s AS (SELECT *, start_time + to_minutes(k * 1000) AS slot_at FROM k)
SELECT collection_id, CAST(k AS INTEGER) AS slot, strftime(slot_at, '%Y-%m-%dT%H:%M:%SZ') AS slot_start,
  strftime(slot_at + INTERVAL 1 MINUTE, '%Y-%m-%dT%H:%M:%SZ') AS slot_end
FROM s WHERE slot_at < end_time
"""
