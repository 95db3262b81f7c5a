"""Post selections: searches, period filters, cohorts, country and slot
sampling, newest-first pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.geo import centroid_lat, centroid_lon
from postlake.functions.search import Expr, has_geo, id_as_number
from postlake.functions.text import clean_text, strip_ws
from postlake.functions.time import in_range, post_time
from postlake.operators.ranking import group_rank
from postlake.operators.pages import (
    first_by,
    join_authors,
    join_places,
    latest_in_page_where,
    with_place_id,
)


def flagship_expression() -> Expr:
    """(canada and wildfire) or (wildfire and smoke) or (canada and smoke)
    or (canada and air), the archive's example search."""
    from postlake.functions.search import Word

    canada, wildfire, smoke, air = Word("canada"), Word("wildfire"), Word("smoke"), Word("air")
    return (canada & wildfire) | (wildfire & smoke) | (canada & smoke) | (canada & air)


def search_period(posts: DataFrame, expression: Expr, start: str, end: str) -> DataFrame:
    """Newest row per (page_id, id) among rows whose valid post time lies in
    [start, end) and whose text satisfies the expression."""
    pred = in_range(post_time("created_at"), start, end) & expression.to_column()
    return latest_in_page_where(posts, pred).withColumn("created_ts", post_time("created_at"))


def geo_search(posts: DataFrame, users: DataFrame, places: DataFrame, expression: Expr,
               start: str, end: str) -> DataFrame:
    """A period search with the author's handle, cleaned message, the
    tagged place's country and box centroid."""
    hits = with_place_id(search_period(posts, expression, start, end))
    hits = join_authors(hits, users, {"handle": F.col("username")})
    hits = join_places(hits, places, {
        "country": F.col("country"),
        "lon": centroid_lon(F.col("geo.bbox")),
        "lat": centroid_lat(F.col("geo.bbox")),
    })
    return hits.select(
        "page_id", "id", "created_ts", "handle",
        clean_text("text").alias("message"), "country", "lon", "lat",
    )


def select_ids(posts: DataFrame, predicate: Column) -> DataFrame:
    """Distinct post ids with at least one row satisfying the predicate."""
    return posts.filter(predicate).select("id").distinct()


def author_matches(posts: DataFrame, users: DataFrame, ids=(), handles=()) -> DataFrame:
    """Posts by listed author ids, or with a listed handle (ignoring case) in
    any of their author's rows on the same page."""
    ids = sorted({i for i in ids if i is not None})
    handles = sorted({h.lower() for h in handles if h is not None})
    rows = posts.select("page_id", "id", "author_id")
    found = rows.filter(F.col("author_id").isin(ids))
    if handles:
        named = users.filter(F.lower("username").isin(handles)).select("page_id", F.col("id").alias("author_id"))
        found = found.union(rows.join(named, ["page_id", "author_id"], "left_semi").select(*rows.columns))
    return found.select("id", "author_id").dropDuplicates(["id"])


def newest(posts: DataFrame, n: int = 500) -> DataFrame:
    """The newest n posts, as a first result page would return them.

    The per-id aggregation is partial (map-side), and the final top-n is a
    bounded take-ordered, not a global sort."""
    timed = posts.select("id", post_time("created_at").alias("t")).filter(F.col("t").isNotNull())
    per_id = timed.groupBy("id").agg(F.max("t").alias("created_ts"))
    top = per_id.orderBy(F.col("created_ts").desc(), id_as_number("id").desc(), F.col("id").desc()).limit(n)
    w = Window.orderBy(F.col("created_ts").desc(), id_as_number("id").desc(), F.col("id").desc())
    return top.select("id", "created_ts", F.row_number().over(w).alias("rank"))


def cohort_ids(cohort_lists: DataFrame, list_name: str) -> DataFrame:
    """Distinct stripped, non-empty user ids of one list."""
    ids = cohort_lists.filter(F.col("list_name") == list_name).select(strip_ws("userid").alias("userid"))
    return ids.filter(F.col("userid").isNotNull() & (F.col("userid") != "")).distinct()


def cohort_posts(posts: DataFrame, cohort: DataFrame, start: str, end: str) -> DataFrame:
    """Geotagged posts by cohort authors in [start, end), one per id.

    The cohort is a semi-join: repeated or single ids need no special case.
    The adaptive planner broadcasts a small list, and splits the partition of
    a busy author for a large one."""
    geotagged = has_geo()
    rows = posts.select("id", "page_id", "pos", "author_id", "created_at", "geo").filter(geotagged & in_range(post_time("created_at"), start, end))
    rows = rows.join(cohort, rows["author_id"] == cohort["userid"], "left_semi")
    best = first_by(rows, ["id"], ["page_id", "pos"])
    return best.select("id", "author_id", post_time("created_at").alias("created_ts"),
                       F.col("geo.place_id").alias("place_id"))


def order_cohort(cohort: DataFrame, after_id: str | None = None) -> DataFrame:
    """Cohort ids ordered by length, then text; optionally only those after
    a given id. Ranked by range partitioning and per-task offsets, so a long
    list is not sorted by one task."""
    ids = cohort
    if after_id is not None:
        n = len(after_id)
        ids = ids.filter((F.length("userid") > n) | ((F.length("userid") == n) & (F.col("userid") > after_id)))
    ranked = group_rank(ids.select("userid", F.length("userid").alias("_len")), [],
                        [F.col("_len"), F.col("userid")])
    return ranked.select("userid", F.col("rank").cast("int").alias("rank"))


def country_posts(posts: DataFrame, places: DataFrame, code: str, start: str, end: str) -> DataFrame:
    """Posts tagged with a place of the given country in [start, end)."""
    rows = posts.select("id", "page_id", "pos", "author_id", "created_at", "geo")
    rows = with_place_id(rows.filter(in_range(post_time("created_at"), start, end)))
    rows = rows.filter(F.col("place_id").isNotNull())
    rows = join_places(rows, places, {"_code": F.col("country_code"), "place_name": strip_ws("name")})
    rows = rows.filter(F.coalesce(F.col("_code") == F.lit(code), F.lit(False)))
    best = first_by(rows, ["id"], ["page_id", "pos"])
    return best.select("id", "author_id", post_time("created_at").alias("created_ts"), "place_id",
                       "place_name", F.col("_code").alias("country_code"))


def slot_table(searches: DataFrame, every_minutes: int = 1000, width_minutes: int = 1, skip: int = 0) -> DataFrame:
    """The slots of a systematic sample of each search's period: slot k starts
    at start_time + k * every and exists when that lies before end_time.
    Times are ISO strings ending in 'Z'; slots before ``skip`` are left out."""
    start, end = (F.unix_micros(F.col(c).cast("timestamp")) for c in ("start_time", "end_time"))
    every, width = every_minutes * 60_000_000, width_minutes * 60_000_000
    count = F.ceil((end - start) / every)
    slots = searches.select("collection_id", start.alias("_start"), F.explode(
        F.when(count > skip, F.sequence(F.lit(skip).cast("long"), count - 1))).alias("slot"))
    at = F.col("_start") + F.col("slot") * every

    def text(micros: Column) -> Column:
        return F.date_format(F.timestamp_micros(micros), "yyyy-MM-dd'T'HH:mm:ss'Z'")

    return slots.select("collection_id", F.col("slot").cast("int").alias("slot"), text(at).alias("slot_start"),
                        text(at + width).alias("slot_end"))


def time_slots(start: str, end: str, every_minutes: int = 1000, width_minutes: int = 1, skip: int = 0):
    """The arithmetic of a systematic slot sample, for use in expressions:
    slot k covers [start + k*every, start + k*every + width)."""
    return {
        "start": F.lit(start).cast("timestamp"),
        "end": F.lit(end).cast("timestamp"),
        "every": every_minutes * 60,
        "width": width_minutes * 60,
        "skip": skip,
    }


def sample_time_slots(posts: DataFrame, start: str, end: str, every_minutes: int = 1000,
                      width_minutes: int = 1, skip: int = 0) -> DataFrame:
    """Posts in a short slot repeated at a fixed interval.

    The interval semi-join reduces to arithmetic on each post's offset from
    the period start, so no slot table is joined and nothing is exploded."""
    s = time_slots(start, end, every_minutes, width_minutes, skip)
    t = post_time("created_at")
    offset = F.unix_micros(t) - F.unix_micros(s["start"])
    every_us = F.lit(s["every"] * 1_000_000)
    slot = F.floor(offset / every_us)
    within = offset - slot * every_us
    rows = posts.select("id", t.alias("t"), slot.cast("int").alias("slot"), within.alias("_within"))
    slot_start = F.timestamp_micros(F.unix_micros(s["start"]) + F.col("slot") * every_us)
    rows = rows.filter(
        F.col("t").isNotNull()
        & (F.col("_within") >= 0)
        & (F.col("_within") < s["width"] * 1_000_000)
        & (F.col("slot") >= s["skip"])
        & (slot_start < s["end"])
    )
    best = rows.groupBy("id").agg(F.min(F.struct("t", "slot")).alias("_b"))
    return best.select(
        F.col("_b.slot").alias("slot"),
        F.timestamp_micros(F.unix_micros(s["start"]) + F.col("_b.slot") * every_us).alias("slot_start"),
        "id",
        F.col("_b.t").alias("created_ts"),
    )
