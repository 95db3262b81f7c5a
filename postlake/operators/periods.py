"""Counts over posting time: buckets, calendar months and period repair.

Every job here first reduces the archive to one row per post id (earliest
valid time), then groups by a time bucket with partial aggregation. A month
or hour holding a large share of all posts is a grouping value, not a
shuffle partition of raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.entities import lower_tags
from postlake.functions.search import id_as_number
from postlake.functions.time import month_label
from postlake.operators.posts import post_summary

BUCKET_UNITS = ("minute", "hour", "day", "week", "month")


def timed_posts(posts: DataFrame, **latest: Column) -> DataFrame:
    """One row per post id with a valid time: id, created_ts and values of
    its newest copy."""
    return post_summary(posts, latest=latest or None).filter(F.col("created_ts").isNotNull())


def count_by_bucket(posts: DataFrame, unit: str = "day") -> DataFrame:
    """Distinct posts per UTC bucket of the unit (weeks start on Monday)."""
    if unit not in BUCKET_UNITS:
        raise ValueError(f"unit must be one of {BUCKET_UNITS}")
    per_post = timed_posts(posts)
    return per_post.groupBy(F.date_trunc(unit, "created_ts").alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("posts"))


def month_spine(spark, start: str, end: str) -> DataFrame:
    """Each calendar month from the month of ``start`` whose last day is on
    or before the date of ``end``, with its first instant and the next
    month's first instant. Built by ``sequence`` on one row: its size is
    the number of months in the period."""
    s = F.trunc(F.to_date(F.lit(start).cast("timestamp")), "month")
    e = F.to_date(F.lit(end).cast("timestamp"))
    months = spark.range(1).select(F.explode(F.sequence(s, e, F.expr("interval 1 month"))).alias("m"))
    months = months.filter(F.last_day("m") <= e)
    return months.select(
        F.date_format("m", "yyyy-MM").alias("month"),
        F.col("m").cast("timestamp").alias("month_start"),
        F.add_months("m", 1).cast("timestamp").alias("month_end"),
    )


def monthly_counts(posts: DataFrame, start: str, end: str) -> DataFrame:
    """Distinct posts per calendar month over the period, zero-filled.

    Posts are counted per month label with partial aggregation, then the
    small month spine is joined to the counts."""
    spine = month_spine(posts.sparkSession, start, end)
    lo = spine.agg(F.min("month_start"), F.max("month_end")).first()
    if lo[0] is None:
        return spine.select("month", F.lit(0).cast("bigint").alias("tweet_count"))
    per_post = timed_posts(posts).filter((F.col("created_ts") >= F.lit(lo[0])) & (F.col("created_ts") < F.lit(lo[1])))
    counts = per_post.groupBy(month_label("created_ts").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    out = spine.join(counts, "month", "left")
    return out.select("month", F.coalesce("n", F.lit(0)).cast("bigint").alias("tweet_count"))


def post_tags(posts: DataFrame) -> DataFrame:
    """Distinct (id, lower-cased tag) over all of a post's rows."""
    return posts.select("id", F.explode(lower_tags("entities")).alias("tag")).distinct()


def tagged_months(posts: DataFrame) -> DataFrame:
    """(month, tag, id) for each tag a timed post uses."""
    months = timed_posts(posts).select("id", month_label("created_ts").alias("month"))
    return post_tags(posts).join(months, "id")


def hashtag_counts_by_month(posts: DataFrame) -> DataFrame:
    """Distinct posts per (month, lower-cased tag)."""
    return tagged_months(posts).groupBy("month", "tag").agg(F.count(F.lit(1)).alias("posts"))


def language_mix_by_month(posts: DataFrame) -> DataFrame:
    """Distinct posts per (month, lang of newest copy), with the share of
    the month's posts."""
    per_post = timed_posts(posts, lang=F.col("lang"))
    counts = per_post.groupBy(month_label("created_ts").alias("month"), "lang").agg(
        F.count(F.lit(1)).alias("posts"))
    totals = counts.groupBy("month").agg(F.sum("posts").alias("_total"))
    return counts.join(totals, "month").select(
        "month", "lang", "posts", (F.col("posts") / F.col("_total")).alias("share"))


def media_type_by_month(posts: DataFrame, media: DataFrame) -> DataFrame:
    """Per (month, media type): distinct posts with matched media of the
    type, and distinct (page_id, media_key) items matched."""
    times = timed_posts(posts).select(F.col("id").alias("_tid"), "created_ts")
    keyed = posts.select("page_id", "id", F.explode(F.array_distinct("attachments.media_keys")).alias("media_key"))
    items = media.select("page_id", "media_key", "type").distinct()
    hits = keyed.join(items, ["page_id", "media_key"]).distinct()
    dated = hits.join(times, hits["id"] == times["_tid"]).select(
        month_label("created_ts").alias("month"), "type", "id", "page_id", "media_key")
    return dated.groupBy("month", "type").agg(
        F.countDistinct("id").alias("posts"),
        F.countDistinct("page_id", "media_key").alias("items"),
    )


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", salt_key: str = "id", salt_buckets: int = 64) -> DataFrame:
    """The first k rows of each group in ``order`` (which should be total).

    A first pass ranks rows within (group, salt) where the salt is a hash
    of ``salt_key``, keeping k per piece; a group of any size is thus split
    over ``salt_buckets`` tasks. The second pass ranks the at most
    k * salt_buckets survivors of each group."""
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_key), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    kept = salted.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return kept.withColumn(rank_col, F.row_number().over(w2)).filter(F.col(rank_col) <= k)


def top_retweeted_per_month(posts: DataFrame, k: int = 10) -> DataFrame:
    """The k posts with the most reposts in each month; ties by id as an
    integer."""
    per_post = post_summary(posts, extra={"retweets": F.max("public_metrics.retweet_count")})
    rows = per_post.filter(F.col("created_ts").isNotNull() & F.col("retweets").isNotNull()).select(
        month_label("created_ts").alias("month"), "id", "retweets")
    ranked = top_k_per_group(rows, ["month"], [F.col("retweets").desc(), id_as_number("id").asc(),
                                               F.col("id").asc()], k)
    return ranked.select("month", F.col("rank").cast("int").alias("rank"), "id", "retweets")


def repaired_period(c) -> Column:
    """A period value read as a decimal number ('2020.0' is 2020, '05' is
    5); unreadable, empty or null values become 0."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.try_cast("double"), F.lit(0.0))


def repair_periods(exports: DataFrame, first_year: int = 2019, last_year: int = 2021) -> DataFrame:
    """Rows whose repaired year lies in [first_year, last_year] and month in
    [1, 12], with year and month as integers."""
    y, m = repaired_period("year"), repaired_period("month")
    kept = exports.withColumn("_y", y).withColumn("_m", m).filter(
        (F.col("_y") >= first_year) & (F.col("_y") <= last_year) & (F.col("_m") >= 1) & (F.col("_m") <= 12))
    return kept.withColumn("year", F.col("_y").cast("int")).withColumn("month", F.col("_m").cast("int")) \
        .drop("_y", "_m")


def distinct_periods(exports: DataFrame) -> DataFrame:
    """Distinct kept years and months, ascending, and the kept row count."""
    kept = repair_periods(exports)
    return kept.agg(
        F.sort_array(F.collect_set("year")).alias("years"),
        F.sort_array(F.collect_set("month")).alias("months"),
        F.count(F.lit(1)).alias("rows"),
    )


def _nonblank(c: str) -> Column:
    return F.count(F.when(F.col(c).isNotNull() & (F.col(c).cast("string") != ""), 1))


def export_profile(exports: DataFrame, first_year: int = 2019, last_year: int = 2021) -> DataFrame:
    """Per repaired (year, month): kept rows and non-blank counts."""
    kept = repair_periods(exports, first_year, last_year)
    return kept.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        _nonblank("message").alias("nonblank_message"),
        _nonblank("geoType").alias("nonblank_geotype"),
        _nonblank("place").alias("nonblank_place"),
        _nonblank("country_code").alias("nonblank_country_code"),
        F.count(F.when(F.col("sentiment").isNotNull() & ~F.isnan("sentiment"), 1)).alias("sentiment_valid"),
    )
