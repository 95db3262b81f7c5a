"""What newly fetched pages change in an archive of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Columns that say where a copy was found, not what it holds.
PLACE_COLUMNS = ("page_id", "pos")


def daily_copies(posts: DataFrame, page_log: DataFrame) -> DataFrame:
    """Each post's last copy of every day on which it was fetched: ``day``, ``id``
    and ``post``, a struct of all that the copy holds."""
    pages = page_log.select("page_id", "fetched_at", F.to_date("fetched_at").alias("day"))
    held = F.struct(*[c for c in posts.columns if c not in PLACE_COLUMNS])
    return posts.join(pages, "page_id").groupBy("day", "id").agg(
        F.max_by(held, F.struct("fetched_at", "page_id", "pos")).alias("post"))


def changed_posts(stored: DataFrame, copies: DataFrame) -> DataFrame:
    """Posts of one day's ``copies`` that are not ``stored`` yet, or differently:
    ``day``, ``id``, ``post``, ``change`` and the ``fields`` that differ. Posts that are
    stored from that day or a later one have been compared before."""
    before = stored.select(F.col("id").alias("_id"), F.col("day").alias("_day"), F.col("post").alias("_post"))
    fields = sorted(copies.schema["post"].dataType.names)
    # One text, as putting together a column for each field takes longer than a small day's work.
    tests = [f"CASE WHEN NOT post.`{name}` <=> _post.`{name}` THEN '{name}' END" for name in fields]
    differing = F.expr(f"array_compact(array({', '.join(tests)}))")
    new = F.col("_id").isNull()
    rows = copies.join(before, F.col("id") == F.col("_id"), "left").where(new | (F.col("_day") < F.col("day")))
    return rows.select(
        "day", "id", "post", F.when(new, "new").otherwise("changed").alias("change"),
        F.when(new, F.array().cast("array<string>")).otherwise(differing).alias("fields"),
    ).where("change = 'new' OR size(fields) > 0")


def current_copies(stored: DataFrame, copies: DataFrame) -> DataFrame:
    """The last stored copy of each post in ``copies``. Only their rows are moved,
    not those of all ``stored`` posts."""
    asked = stored.join(copies.select("id"), "id", "left_semi")
    return asked.groupBy("id").agg(F.max_by(F.struct("day", "post"), "day").alias("c")).select("c.day", "id", "c.post")


def latest_copies(stored: DataFrame, copies: DataFrame) -> DataFrame:
    """The stored posts, brought up to date."""
    both = stored.unionByName(copies)
    return both.groupBy("id").agg(F.max_by(F.struct("day", "post"), "day").alias("c")).select("c.day", "id", "c.post")
