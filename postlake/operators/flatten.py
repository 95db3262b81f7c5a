"""The wide (denormalised) table and the 46-column flat table.

The wide table joins each post to the side rows of its own page: place,
author, included post, media and polls. The flat table is the fixed export
layout for downstream clusters: ids, time, cleaned message, geography,
entities, author profile, period columns and sentiment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions import geo
from postlake.functions.entities import entity_urls, hashtags_column, mentions_column
from postlake.functions.text import clean_field, clean_text, delimiter_safe, strip_ws
from postlake.operators.pages import (
    attachments_json,
    first_by,
    join_authors,
    join_places,
    latest_in_page,
    matched_media_keys,
    nest_side_rows,
    page_places,
    page_users,
    with_place_id,
)
from postlake.operators.quality import usable_posts
from postlake.operators.schema import order_columns, prefix_columns
from postlake.operators.sentiment import score_posts

PROFILE_FIELDS = ("name", "username", "location", "description", "created_at")


def by_page(*frames: DataFrame) -> list[DataFrame]:
    """Hash-partition each table by page_id with the same partition count.

    Every lookup of the wide and flat tables is keyed by (page_id, ...), and
    a page holds a bounded number of rows, so once all inputs share this
    partitioning the per-page dedupes and joins need no further shuffle
    (with ``spark.sql.requireAllClusterKeysForCoPartition`` off, as
    ``postlake.session`` sets it)."""
    return [f.repartition("page_id") for f in frames]


def timed_rows(posts: DataFrame) -> DataFrame:
    """Newest row per (page_id, id) whose created_at is longer than a bare
    date."""
    return latest_in_page(posts).filter(F.coalesce(F.length("created_at") > 10, F.lit(False)))


def post_fields(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Post and author columns of the flat table."""
    posts, users = by_page(posts.select("page_id", "id", "pos", "author_id", "created_at", "text"), users)
    rows = join_authors(timed_rows(posts), users, {
        "username": strip_ws("name"),
        "username_account": strip_ws("username"),
        "userlocation": strip_ws("location"),
        "joinday": strip_ws("created_at"),
        "userverified": F.col("verified"),
    })
    return rows.select(
        "page_id",
        F.col("id").alias("tweetid"),
        F.col("author_id").alias("userid"),
        F.col("created_at").alias("postdate"),
        F.substring("created_at", 1, 4).alias("year"),
        F.substring("created_at", 6, 2).alias("month"),
        clean_text("text").alias("message"),
        "username", "username_account", "userlocation", "joinday", "userverified",
    )


def geo_fields(posts: DataFrame, places: DataFrame) -> DataFrame:
    """Geography columns of the flat table."""
    posts, places = by_page(posts.select("page_id", "id", "pos", "geo"), places)
    rows = join_places(with_place_id(latest_in_page(posts)), places, {
        "placeid": F.col("id"),
        "place": strip_ws("name"),
        "placetype": F.col("place_type"),
        "country": F.col("country"),
        "country_code": F.col("country_code"),
        "_bbox": F.col("geo.bbox"),
    })
    b = F.col("_bbox")
    gt = geo.geo_type(b)
    return rows.select(
        "page_id", "id", "placeid", "place", "placetype", "country", "country_code",
        geo.bbox_west(b).alias("placeBboxwest"),
        geo.bbox_south(b).alias("placeBboxsouth"),
        geo.bbox_east(b).alias("placeBboxeast"),
        geo.bbox_north(b).alias("placeBboxnorth"),
        geo.centroid_lon(b).alias("longitude"),
        geo.centroid_lat(b).alias("latitude"),
        gt.alias("geoType"),
        F.lower(gt).alias("geo"),
    )


def media_urls(posts: DataFrame, media: DataFrame) -> DataFrame:
    """(page_id, id, _media_urls): urls of the page's media named by the
    post, in order of first listing, each key once, media without a url
    skipped."""
    keyed = posts.select("page_id", "id", F.posexplode(F.array_distinct("attachments.media_keys"))
                         .alias("_k", "_key"))
    urls = media.filter(F.col("url").isNotNull()).groupBy("page_id", "media_key").agg(
        F.max("url").alias("_url"))
    hits = keyed.join(urls, (keyed["page_id"] == urls["page_id"]) & (keyed["_key"] == urls["media_key"])) \
        .select(keyed["page_id"], keyed["id"], "_k", "_url")
    return hits.groupBy("page_id", "id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_k", "_url"))), lambda x: x.getField("_url"))
        .alias("_media_urls"))


def url_fields(posts: DataFrame, media: DataFrame) -> DataFrame:
    """Entity links then media links, joined by ';'."""
    posts, media = by_page(posts.select("page_id", "id", "pos", "entities", "attachments"), media)
    rows = latest_in_page(posts).select("page_id", "id", "entities", "attachments")
    joined = rows.join(media_urls(rows, media), ["page_id", "id"], "left")
    all_urls = F.concat(entity_urls("entities"), F.coalesce("_media_urls", F.array().cast("array<string>")))
    all_urls = F.coalesce(all_urls, F.coalesce("_media_urls", F.array().cast("array<string>")))
    return joined.select("page_id", "id", F.when(F.size(all_urls) > 0, F.array_join(all_urls, ";")).alias("urls"))


def metric_fields(posts: DataFrame, users: DataFrame) -> DataFrame:
    """The post's repost count and its author's follower and list counts
    from the same page."""
    posts, users = by_page(posts.select("page_id", "id", "pos", "author_id", "public_metrics"), users)
    rows = join_authors(latest_in_page(posts), users, {
        "followerscount": F.col("public_metrics.followers_count"),
        "listedcount": F.col("public_metrics.listed_count"),
    })
    return rows.select("page_id", "id", F.col("public_metrics.retweet_count").alias("retweetCount"),
                       "followerscount", "listedcount")


def profile_fields(users: DataFrame, safe: bool = False) -> DataFrame:
    """User profile text cleaned for delimited export, one row per user row."""
    clean = delimiter_safe if safe else clean_field
    return users.select("page_id", "id", *[clean(c).alias(c) for c in PROFILE_FIELDS])


def post_attributes(posts: DataFrame) -> DataFrame:
    rows = posts.select(
        "page_id", "pos",
        delimiter_safe("source").alias("source"),
        F.col("in_reply_to_user_id").alias("replytoUserid"),
        delimiter_safe("lang").alias("tweet_lang"),
    )
    return rows.dropDuplicates(["page_id", "pos"])


def denormalize(posts: DataFrame, users: DataFrame, places: DataFrame, media: DataFrame,
                polls: DataFrame, included: DataFrame, page_log: DataFrame) -> DataFrame:
    """One wide row per (page_id, id) of usable pages."""
    posts, users, places, media, polls, included = by_page(posts, users, places, media, polls, included)
    rows = with_place_id(latest_in_page(usable_posts(posts, page_log)))
    rows = join_places(rows, places, {
        "place_name": F.col("name"),
        "country_code": F.col("country_code"),
        "lon": geo.centroid_lon("geo.bbox"),
        "lat": geo.centroid_lat("geo.bbox"),
    })
    rows = join_authors(rows, users, {
        "username": F.col("username"),
        "user_name": F.col("name"),
        "followers": F.col("public_metrics.followers_count"),
    })
    inc = included.select(F.col("page_id").alias("_i_page_id"), F.col("id").alias("included_id")).distinct()
    rows = rows.join(inc, (rows["page_id"] == inc["_i_page_id"]) & (rows["id"] == inc["included_id"]), "left") \
        .drop("_i_page_id")
    rows = rows.join(matched_media_keys(rows, media), ["page_id", "id"], "left")
    rows = rows.join(
        matched_media_keys(rows, polls, "attachments.poll_ids", "id", "poll_ids"), ["page_id", "id"], "left")
    return rows.select(
        "page_id", "id", "author_id", "created_at", clean_text("text").alias("message"), "place_id",
        "place_name", "country_code", "username", "user_name", "followers", "included_id",
        "media_keys", "poll_ids", "lon", "lat",
    )


FLAT_COLUMNS = (
    "tweetid", "userid", "username", "postdate", "message", "geoType", "longitude", "latitude",
    "place", "placeBboxwest", "placeBboxeast", "placeBboxsouth", "placeBboxnorth", "source",
    "usermentions", "urls", "hashtags", "retweetCount", "userlocation", "followerscount",
    "friendscount", "joinday", "favouritesCount", "language", "statusescount", "replytostatusid",
    "replytoUserid", "userverified", "userdescription", "userurl", "favoritecount", "listedcount",
    "placetype", "bboxtype", "placeid", "year", "month", "geo", "country_code", "country",
    "tweet_lang", "message_en", "message_cn", "sentiment", "topic", "username_account",
)

# Flat-table columns that the layout keeps but nothing fills.
BLANK_COLUMNS = ("friendscount", "favouritesCount", "language", "statusescount", "replytostatusid",
                 "favoritecount", "bboxtype", "message_en", "message_cn", "topic")


def flatten(posts: DataFrame, users: DataFrame, places: DataFrame, media: DataFrame,
            page_log: DataFrame, lexicon: DataFrame, with_sentiment: bool = True) -> DataFrame:
    """The 46-column flat table, one row per (page_id, id) of usable pages
    with a valid post time, plus page_id for lineage."""
    posts, users, places, media = by_page(posts, users, places, media)
    rows = with_place_id(timed_rows(usable_posts(posts, page_log)))
    # Scoring reads its input twice, so it gets the texts alone.
    scores = score_posts(rows.select("page_id", "pos", "text"), lexicon, "text", "sentiment").drop("text")
    rows = join_authors(rows, users, {
        "username": clean_field("name"),
        "username_account": clean_field("username"),
        "userlocation": clean_field("location"),
        "joinday": clean_field("created_at"),
        "userverified": F.col("verified"),
        "userdescription": clean_field("description"),
        "userurl": F.col("url"),
        "followerscount": F.col("public_metrics.followers_count"),
        "listedcount": F.col("public_metrics.listed_count"),
    })
    rows = join_places(rows, places, {
        "placeid": F.col("id"),
        "place": clean_field("name"),
        "placetype": F.col("place_type"),
        "country": F.col("country"),
        "country_code": F.col("country_code"),
        "_bbox": F.col("geo.bbox"),
    })
    rows = rows.join(media_urls(rows, media), ["page_id", "id"], "left")
    if with_sentiment:
        rows = rows.join(scores, ["page_id", "pos"], "left")
    else:
        rows = rows.withColumn("sentiment", F.lit(None).cast("double"))
    b = F.col("_bbox")
    gt = geo.geo_type(b)
    all_urls = F.concat(F.coalesce(entity_urls("entities"), F.array().cast("array<string>")),
                        F.coalesce("_media_urls", F.array().cast("array<string>")))
    exprs = {
        "tweetid": F.col("id"),
        "userid": F.col("author_id"),
        "username": F.col("username"),
        "postdate": F.col("created_at"),
        "message": clean_text("text"),
        "geoType": gt,
        "longitude": geo.centroid_lon(b),
        "latitude": geo.centroid_lat(b),
        "place": F.col("place"),
        "placeBboxwest": geo.bbox_west(b),
        "placeBboxeast": geo.bbox_east(b),
        "placeBboxsouth": geo.bbox_south(b),
        "placeBboxnorth": geo.bbox_north(b),
        "source": F.col("source"),
        "usermentions": mentions_column("entities"),
        "urls": F.when(F.size(all_urls) > 0, F.array_join(all_urls, ";")),
        "hashtags": hashtags_column("entities"),
        "retweetCount": F.col("public_metrics.retweet_count"),
        "replytoUserid": F.col("in_reply_to_user_id"),
        "year": F.substring("created_at", 1, 4),
        "month": F.substring("created_at", 6, 2),
        "geo": F.lower(gt),
        "tweet_lang": F.col("lang"),
        "sentiment": F.col("sentiment"),
    }
    for c in BLANK_COLUMNS:
        exprs[c] = F.lit(None).cast("string")
    passthrough = ("userlocation", "followerscount", "joinday", "userverified", "userdescription",
                   "userurl", "listedcount", "placetype", "placeid", "country_code", "country",
                   "username_account")
    for c in passthrough:
        exprs[c] = F.col(c)
    return rows.select("page_id", *[exprs[c].alias(c) for c in FLAT_COLUMNS])


def sentiment_scores(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score per distinct (page_id, pos)."""
    rows = posts.select("page_id", "pos", "text").dropDuplicates(["page_id", "pos"])
    return score_posts(rows, lexicon, "text", "score").select("page_id", "pos", "score")


def wide_export_rows(posts: DataFrame, users: DataFrame, places: DataFrame, media: DataFrame, polls: DataFrame,
                     included: DataFrame, page_log: DataFrame) -> DataFrame:
    """The wide table as a delimited export: every post column, then each
    side table's columns under its prefix (``places_table_``,
    ``users_table_``, ``tweets_table_``), media and polls as JSON arrays,
    all columns in alphabetical order. The included post is the page's post
    with the post's own id."""
    posts, users, places, media, polls, included = by_page(posts, users, places, media, polls, included)
    rows = with_place_id(latest_in_page(usable_posts(posts, page_log)))
    u = prefix_columns(page_users(users), "users_table_").withColumnRenamed("page_id", "_u_page")
    rows = rows.join(u, (rows["page_id"] == u["_u_page"]) & (rows["author_id"] == u["users_table_id"]), "left") \
        .drop("_u_page")
    p = prefix_columns(page_places(places), "places_table_").withColumnRenamed("page_id", "_p_page")
    rows = rows.join(p, (rows["page_id"] == p["_p_page"]) & (rows["place_id"] == p["places_table_id"]), "left") \
        .drop("_p_page")
    inc = first_by(included, ["page_id", "id"], [F.to_json(F.struct(*included.columns))])
    t = prefix_columns(inc, "tweets_table_").withColumnRenamed("page_id", "_t_page")
    rows = rows.join(t, (rows["page_id"] == t["_t_page"]) & (rows["id"] == t["tweets_table_id"]), "left") \
        .drop("_t_page")
    m = nest_side_rows(posts, media, "attachments.media_keys", "media_key", "_m", "media_table_")
    q = nest_side_rows(posts, polls, "attachments.poll_ids", "id", "_q", "polls_table_")
    rows = rows.join(m, ["page_id", "id"], "left").join(q, ["page_id", "id"], "left")
    rows = rows.withColumn("media_table", attachments_json("_m")).withColumn("polls_table", attachments_json("_q")) \
        .drop("_m", "_q")
    return order_columns(rows)
