"""Per-account and per-conversation activity profiles.

Counts of distinct values per group are computed by Spark's distinct
aggregation, which first aggregates on (group, value) and only then on the
group, with partial aggregation at each step: an account holding a large
share of all posts never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.entities import is_reply
from postlake.functions.text import normal_form, strip_ws
from postlake.functions.search import id_as_number
from postlake.functions.time import post_time
from postlake.operators.pages import valid_users
from postlake.operators.posts import any_repost, post_summary


def user_snapshots(users: DataFrame, page_log: DataFrame) -> DataFrame:
    """Valid user rows with the fetch time of their page."""
    pages = page_log.select("page_id", "fetched_at")
    return valid_users(users).join(pages, "page_id", "left")


def author_activity(posts: DataFrame, users: DataFrame, page_log: DataFrame) -> DataFrame:
    """Per author: posts, timed posts, first and last post, active days,
    reposts and the follower count of the latest snapshot."""
    per_post = post_summary(posts, latest={"author_id": F.col("author_id")},
                            extra={"_repost": any_repost()})
    stats = per_post.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count("created_ts").alias("timed_posts"),
        F.min("created_ts").alias("first_post"),
        F.max("created_ts").alias("last_post"),
        F.countDistinct(F.to_date("created_ts")).alias("active_days"),
        F.count(F.when(F.col("_repost"), 1)).alias("reposts"),
    )
    snaps = user_snapshots(users, page_log)
    latest = snaps.groupBy(F.col("id").alias("_uid")).agg(
        F.max_by(F.col("public_metrics.followers_count"),
                 F.struct("fetched_at", "page_id", F.col("public_metrics.followers_count"))).alias("followers"))
    out = stats.join(latest, stats["author_id"] == latest["_uid"], "left")
    return out.select("author_id", "posts", "timed_posts", "first_post", "last_post", "active_days",
                      "reposts", "followers")


def follower_growth(users: DataFrame, page_log: DataFrame) -> DataFrame:
    """Follower change between each account's first and last snapshot, for
    accounts seen on at least two pages."""
    snaps = user_snapshots(users, page_log).select(
        "id", "page_id", "fetched_at", F.col("public_metrics.followers_count").alias("f"))
    order = F.struct("fetched_at", "page_id", "f")
    per_user = snaps.groupBy("id").agg(
        F.countDistinct("page_id").alias("_pages"),
        F.min_by(F.struct("fetched_at", "f"), order).alias("_first"),
        F.max_by(F.struct("fetched_at", "f"), order).alias("_last"),
    ).filter(F.col("_pages") >= 2)
    span_days = (F.unix_micros(F.col("_last.fetched_at")) - F.unix_micros(F.col("_first.fetched_at"))) / 86_400e6
    change = F.col("_last.f") - F.col("_first.f")
    return per_user.select(
        "id",
        F.col("_first.fetched_at").alias("first_seen"),
        F.col("_last.fetched_at").alias("last_seen"),
        F.col("_first.f").alias("first_followers"),
        F.col("_last.f").alias("last_followers"),
        change.alias("change"),
        F.when(span_days != 0, change / span_days).alias("per_day"),
    )


def author_burst_hours(posts: DataFrame, threshold: int = 20) -> DataFrame:
    """Hours in which an account has at least ``threshold`` posts, with the
    hour's share of the account's timed posts."""
    per_post = post_summary(posts, latest={"author_id": F.col("author_id")}).filter(
        F.col("created_ts").isNotNull())
    hours = per_post.groupBy("author_id", F.date_trunc("hour", "created_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("posts"))
    totals = per_post.groupBy("author_id").agg(F.count(F.lit(1)).alias("_total"))
    bursts = hours.filter(F.col("posts") >= threshold)
    return bursts.join(totals, "author_id").select(
        "author_id", "hour", "posts", (F.col("posts") / F.col("_total")).alias("share"))


def conversation_sizes(posts: DataFrame) -> DataFrame:
    """Per conversation: distinct posts, authors, replies and time span."""
    rows = posts.filter(F.col("conversation_id").isNotNull())
    return rows.groupBy("conversation_id").agg(
        F.countDistinct("id").alias("posts"),
        F.countDistinct("author_id").alias("authors"),
        F.countDistinct(F.when(is_reply(), F.col("id"))).alias("replies"),
        F.min(post_time("created_at")).alias("first_post"),
        F.max(post_time("created_at")).alias("last_post"),
    )


def duplicate_text_clusters(posts: DataFrame) -> DataFrame:
    """Normalised texts shared by at least two distinct post ids."""
    rows = posts.select("id", "author_id", normal_form("text").alias("norm_text")).filter(
        F.col("norm_text").isNotNull() & (F.col("norm_text") != ""))
    groups = rows.groupBy("norm_text").agg(
        F.countDistinct("id").alias("posts"),
        F.countDistinct("author_id").alias("authors"),
        F.min(F.struct(id_as_number("id").alias("n"), F.col("id"))).alias("_first"),
    )
    return groups.filter(F.col("posts") >= 2).select(
        "norm_text", "posts", "authors", F.col("_first.id").alias("sample_id"))


def cohort_coverage(cohort_lists: DataFrame, posts: DataFrame) -> DataFrame:
    """Per author list: entries, invalid entries, distinct valid ids, ids
    with posts and their distinct posts."""
    entries = cohort_lists.select("list_name", strip_ws("userid").alias("uid"))
    valid = F.coalesce(F.col("uid").rlike(r"^[0-9]+\z"), F.lit(False))
    counts = entries.groupBy("list_name").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(~valid, 1)).alias("invalid"),
        F.countDistinct(F.when(valid, F.col("uid"))).alias("listed"),
    )
    listed = entries.filter(valid).select("list_name", "uid").distinct()
    authored = posts.select("author_id", "id").distinct()
    hits = authored.join(listed, authored["author_id"] == listed["uid"])
    covered = hits.groupBy("list_name").agg(
        F.countDistinct("uid").alias("active"), F.countDistinct("id").alias("posts"))
    out = counts.join(covered, "list_name", "left")
    return out.select("list_name", "entries", "invalid", "listed",
                      F.coalesce("active", F.lit(0)).alias("active"),
                      F.coalesce("posts", F.lit(0)).alias("posts"))
