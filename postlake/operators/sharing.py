"""Groups of accounts that share the same links at about the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.entities import entity_urls
from postlake.operators.components import connected_components
from postlake.operators.posts import post_summary


def link_uses(posts: DataFrame) -> DataFrame:
    """Who posted which link and when (``link``, ``author_id``, ``at`` in
    microseconds), one row per post and link."""
    links = posts.select("id", F.explode(entity_urls()).alias("link")).where("link != ''").distinct()
    authors = post_summary(posts.select("id", "page_id", "pos", "author_id", "created_at"), {"author_id": F.col("author_id")})
    return links.join(authors.where("created_ts IS NOT NULL"), "id").select("link", "author_id", F.unix_micros("created_ts").alias("at"))


def sharing_ties(uses: DataFrame, window_micros: int) -> DataFrame:
    """Ties (``a``, ``b``) that connect the same accounts as all pairs of
    accounts that posted a link at most ``window_micros`` apart.

    Time is cut into spans of the window's length. All accounts of a link and
    span are tied to the smallest of them. Two spans next to each other are tied
    by the last use in one and the first in the other, if these are close enough;
    no other uses are closer. So a link has one row per span and account, however
    often it is posted, and pairs are never formed."""
    width = max(window_micros, 1)
    spans = uses.groupBy("link", F.floor(F.col("at") / width).alias("span"), "author_id").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    ends = spans.groupBy("link", "span").agg(
        F.min("author_id").alias("hub"), F.min(F.struct("first", "author_id")).alias("first"), F.max(F.struct("last", "author_id")).alias("last"))
    within = spans.select("link", "span", "author_id").join(ends.select("link", "span", "hub"), ["link", "span"]).select(
        F.col("author_id").alias("a"), F.col("hub").alias("b"))
    following = ends.select("link", (F.col("span") - 1).alias("span"), F.col("first").alias("next"))
    across = ends.join(following, ["link", "span"]).where(F.col("next.first") - F.col("last.last") <= window_micros).select(
        "last.author_id", "next.author_id")
    return within.union(across).where("a != b").distinct()


def co_sharing_groups(posts: DataFrame, window_micros: int) -> DataFrame:
    """Each account with a tie, its group, named by the smallest account id
    (shorter ones first), and the group's size."""
    members = connected_components(sharing_ties(link_uses(posts), window_micros))
    groups = members.groupBy("root").agg(
        F.min(F.struct(F.length("node").alias("digits"), "node")).alias("first"), F.count("*").alias("accounts"))
    return members.join(groups, "root").select(F.col("node").alias("author_id"), F.col("first.node").alias("group_id"), "accounts")
