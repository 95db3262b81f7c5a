"""Tables merged from page snapshots: the post archive keyed by post id,
the user dimension keyed by user id, and poll outcomes.

Merging is an upsert whose result does not depend on the order or the
batching of the pages merged. Each table keeps its state at the grain of
(entity, page): one row per entity per page, deduplicated on that pair, so
replaying a batch changes nothing. The current view is an aggregation of
that state by entity id, with map-side partial aggregation, so an entity
seen on a huge number of pages is never held whole by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.time import post_time
from postlake.operators.pages import valid_users


# Post archive ---------------------------------------------------------------

def post_copies(posts: DataFrame, page_log: DataFrame) -> DataFrame:
    """State rows of the post archive: one per (id, page_id), the copy with
    the largest pos, with its page's fetch time."""
    pages = page_log.select("page_id", "fetched_at")
    rows = posts.select("id", "page_id", "pos", "author_id", "created_at",
                        F.col("public_metrics.retweet_count").alias("retweet_count"),
                        F.col("public_metrics.like_count").alias("like_count")).join(pages, "page_id")
    return dedupe_copies(rows)


def dedupe_copies(rows: DataFrame) -> DataFrame:
    """One row per (id, page_id): the largest pos. Identical rows collapse."""
    best = rows.groupBy("id", "page_id").agg(
        F.max_by(F.struct(*[c for c in rows.columns if c not in ("id", "page_id")]), "pos").alias("r"))
    return best.select("id", "page_id", "r.*")


def merge_post_copies(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of copy rows into the state."""
    return batch if state is None else dedupe_copies(state.unionByName(batch))


def merged_view(copies: DataFrame) -> DataFrame:
    """One row per post id: the copy from the latest fetch, then larger
    page_id, then larger pos; ``pages`` counts the pages holding it."""
    order = F.struct("fetched_at", "page_id", "pos")
    keep = F.struct("page_id", "fetched_at", "author_id", "created_at", "retweet_count", "like_count")
    agg = copies.groupBy("id").agg(F.max_by(keep, order).alias("k"), F.count(F.lit(1)).alias("pages"))
    return agg.select(
        "id", F.col("k.page_id").alias("page_id"), F.col("k.fetched_at").alias("fetched_at"),
        F.col("k.author_id").alias("author_id"), post_time(F.col("k.created_at")).alias("created_ts"),
        F.col("k.retweet_count").alias("retweet_count"), F.col("k.like_count").alias("like_count"),
        F.col("pages").cast("bigint").alias("pages"))


# User dimension -------------------------------------------------------------

USER_ORDER = ("fetched_at", "page_id", "followers_count", "username", "name", "verified")


def user_snapshot_rows(users: DataFrame, page_log: DataFrame) -> DataFrame:
    """State rows of the user dimension: one per (id, page_id), the page's
    best row for the user (larger followers_count, then greater username,
    name and verified)."""
    pages = page_log.select("page_id", "fetched_at")
    rows = valid_users(users).select(
        "id", "page_id", "username", "name", F.col("public_metrics.followers_count").alias("followers_count"),
        "verified").join(pages, "page_id", "left")
    return dedupe_snapshots(rows)


def dedupe_snapshots(rows: DataFrame) -> DataFrame:
    best = rows.groupBy("id", "page_id").agg(F.max(F.struct(*USER_ORDER)).alias("r"))
    return best.select("id", "page_id", *[F.col(f"r.{c}").alias(c) for c in USER_ORDER if c != "page_id"])


def merge_user_snapshots(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    return batch if state is None else dedupe_snapshots(state.unionByName(batch))


def user_dimension(snapshots: DataFrame) -> DataFrame:
    """One current profile per user id with first and last sighting and
    the number of pages it was seen on."""
    agg = snapshots.groupBy("id").agg(
        F.max(F.struct(*USER_ORDER)).alias("cur"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count(F.lit(1)).alias("snapshots"),
    )
    return agg.select("id", F.col("cur.username").alias("username"), F.col("cur.name").alias("name"),
                      F.col("cur.followers_count").alias("followers_count"),
                      F.col("cur.verified").alias("verified"), "first_seen", "last_seen",
                      F.col("snapshots").cast("bigint").alias("snapshots"))


# Polls ----------------------------------------------------------------------

def poll_outcomes(polls: DataFrame, page_log: DataFrame) -> DataFrame:
    """Per poll id, from its latest snapshot: options, total votes, the
    winning label (smallest position among the most voted) and whether the
    top vote count is shared."""
    pages = page_log.select("page_id", "fetched_at")
    rows = polls.join(pages, "page_id", "left")
    snap = rows.groupBy("id").agg(F.max_by(F.struct("options", "voting_status"),
                                           F.struct("fetched_at", "page_id", F.to_json("options"),
                                                    "voting_status")).alias("s"))
    opts = F.col("s.options")
    votes = F.transform(opts, lambda o: F.coalesce(o.getField("votes"), F.lit(0)))
    top = F.array_max(votes)
    ranked = F.array_sort(
        F.transform(opts, lambda o: F.struct((-F.coalesce(o.getField("votes"), F.lit(0))).alias("v"),
                                             o.getField("position").alias("p"), o.getField("label").alias("l"))))
    n_top = F.size(F.filter(votes, lambda v: v == top))
    return snap.select(
        "id",
        F.size(opts).cast("int").alias("options"),
        F.aggregate(votes, F.lit(0).cast("bigint"), lambda a, v: a + v).alias("total_votes"),
        F.get(ranked, 0).getField("l").alias("winner"),
        F.coalesce(n_top > 1, F.lit(False)).alias("tied"),
        F.coalesce(F.col("s.voting_status") == "closed", F.lit(False)).alias("closed"),
    )
