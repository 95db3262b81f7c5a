"""One row per post id.

A post id recurs: on re-fetched pages, on later pages with fresher counts,
and in exact copies of a raw file. Jobs that count posts first reduce the
archive to one row per id. The reduction is a hash aggregation on ``id``
with map-side partial aggregation, so no task ever holds all copies of an
id, and a hot author or month is only a grouping value, never a shuffle key
at this stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.entities import is_reply, is_repost
from postlake.functions.time import post_time


def newest_copy_order() -> Column:
    """Order of the copies of a post: larger page_id, then larger pos."""
    return F.struct(F.col("page_id"), F.col("pos"))


def post_summary(posts: DataFrame, latest: dict[str, Column] | None = None,
                 extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per post id with ``created_ts``, its earliest valid time.

    ``latest`` names values taken from the id's newest copy (largest
    page_id, then pos); ``extra`` names further aggregates over all of the
    id's rows."""
    latest = latest or {}
    extra = extra or {}
    aggs = [F.min(post_time("created_at")).alias("created_ts")]
    if latest:
        aggs.append(F.max_by(F.struct(*[c.alias(n) for n, c in latest.items()]), newest_copy_order())
                    .alias("_newest"))
    aggs += [c.alias(n) for n, c in extra.items()]
    out = posts.groupBy("id").agg(*aggs)
    if latest:
        out = out.select("*", *[F.col(f"_newest.{n}").alias(n) for n in latest]).drop("_newest")
    return out


def any_repost() -> Column:
    """Aggregate: the id has a row referencing another post as retweeted."""
    return F.max(is_repost().cast("int")) == 1


def any_reply() -> Column:
    return F.max(is_reply().cast("int")) == 1

