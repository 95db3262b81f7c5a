"""What posts refer to, how far reposts carry them, and where authors move."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.time import month_label, post_time
from postlake.operators.pages import with_place_id
from postlake.operators.posts import post_summary
from postlake.operators.runs import equal_runs


def references(posts: DataFrame) -> DataFrame:
    """Distinct (id, type, ref_id) of all posts; incomplete ones are left out."""
    listed = posts.select("id", F.explode("referenced_tweets").alias("r"))
    pairs = listed.select("id", F.col("r.type").alias("type"), F.col("r.id").alias("ref_id"))
    return pairs.where("type IS NOT NULL AND ref_id IS NOT NULL").distinct()


def resolve_references(posts: DataFrame, included: DataFrame) -> DataFrame:
    """Each reference with the author and text of the post it names, from the
    archive, or else from the posts that pages include.

    Targets are looked up once each, however many posts refer to them, and
    only their rows are aggregated."""
    refs = references(posts)
    wanted = refs.select(F.col("ref_id").alias("id")).distinct()
    content = F.struct("author_id", "text")
    archived = posts.select("id", "page_id", "pos", "author_id", "text").join(wanted, "id", "left_semi") \
        .groupBy("id").agg(F.max_by(content, F.struct("page_id", "pos")).alias("own"))
    other = included.select("id", "page_id", "author_id", "text").join(wanted, "id", "left_semi") \
        .groupBy("id").agg(F.max_by(content, F.struct("page_id", "text", "author_id")).alias("side"))
    targets = archived.join(other, "id", "full").select(
        F.col("id").alias("ref_id"),
        F.when(F.col("own").isNotNull(), "archive").otherwise("included").alias("found"),
        F.coalesce("own", "side").alias("target"))
    return refs.join(targets, "ref_id", "left").select(
        "id", "type", "ref_id", F.coalesce("found", F.lit("missing")).alias("found"),
        F.col("target.author_id").alias("target_author"), F.col("target.text").alias("target_text"))


def repost_cascades(posts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per reposted post: its reposts, the accounts behind them, their time
    span, the delay of the first one and the accounts' followers.

    ``profiles`` has one row per account. Reposts are counted per (original,
    account) first, so a viral post reaches the last step as one row per
    account, summed up before the shuffle."""
    summary = post_summary(posts.select("id", "page_id", "pos", "author_id", "created_at"), {"author_id": F.col("author_id")})
    reposts = references(posts).where("type = 'retweeted'").select("id", F.col("ref_id").alias("original_id"))
    by_account = reposts.join(summary, "id").groupBy("original_id", "author_id").agg(
        F.count("*").alias("n"), F.min("created_ts").alias("first"), F.max("created_ts").alias("last"))
    followers = profiles.select(F.col("id").alias("author_id"), "followers_count")
    totals = by_account.join(followers, "author_id", "left").groupBy("original_id").agg(
        F.sum("n").alias("reposts"), F.count("*").alias("accounts"), F.min("first").alias("first_repost"),
        F.max("last").alias("last_repost"), F.sum(F.coalesce("followers_count", F.lit(0))).alias("reach"))
    own = summary.select(F.col("id").alias("original_id"), F.col("created_ts").alias("_own"))
    delay = (F.unix_micros("first_repost") - F.unix_micros("_own")) / 1e6
    return totals.join(own, "original_id", "left").select(
        "original_id", "reposts", "accounts", "first_repost", "last_repost", delay.alias("delay_seconds"), "reach")


def country_moves(posts: DataFrame, places: DataFrame) -> DataFrame:
    """Moves between the countries of an author's consecutive placed posts,
    by the month of the later post."""
    codes = places.where("country_code IS NOT NULL").groupBy("page_id", F.col("id").alias("place_id")).agg(
        F.max("country_code").alias("country"))
    rows = with_place_id(posts.select("id", "page_id", "pos", "author_id", "geo"))
    placed = rows.join(codes, ["page_id", "place_id"]).groupBy("id").agg(
        F.max_by(F.struct("author_id", "country"), F.struct("page_id", "pos")).alias("_p")).select("id", "_p.*")
    times = posts.groupBy("id").agg(F.min(post_time("created_at")).alias("at")).where("at IS NOT NULL")
    timed = placed.join(times, "id").withColumn("digits", F.length("id"))
    # Each run of posts in one country but the first starts with a move.
    runs = equal_runs(timed, "author_id", ["at", "digits", "id"], ["country"])
    stays = runs.select("author_id", F.col("first").alias("k"), F.col("first.at").alias("at"), F.col("value.country").alias("to_country"))
    before = F.lag("to_country").over(Window.partitionBy("author_id").orderBy("k"))
    moves = stays.withColumn("from_country", before).where("from_country IS NOT NULL")
    return moves.groupBy(month_label("at").alias("month"), "from_country", "to_country").agg(
        F.count("*").alias("moves"), F.countDistinct("author_id").alias("authors"))


#: The parts of an annotation that name a topic.
ANNOTATIONS = "array<struct<domain: struct<name: string>, entity: struct<name: string>>>"


def annotation_topics(posts: DataFrame) -> DataFrame:
    """Distinct posts per month and annotated topic (domain and entity).
    Annotations that are not a JSON list of topics are skipped."""
    # The parser would take a single object for a list of one.
    text = F.when(F.ltrim("context_annotations", F.lit(" \t\r\n")).startswith("["), F.col("context_annotations"))
    topics = posts.select("id", F.explode(F.from_json(text, ANNOTATIONS)).alias("t")).select(
        "id", F.col("t.domain.name").alias("domain"), F.col("t.entity.name").alias("entity"))
    topics = topics.where("domain IS NOT NULL AND entity IS NOT NULL").distinct()
    times = posts.groupBy("id").agg(F.min(post_time("created_at")).alias("at")).where("at IS NOT NULL")
    return topics.join(times, "id").groupBy(month_label("at").alias("month"), "domain", "entity").agg(
        F.count("*").alias("posts"))
