"""Saved searches, run over the whole archive."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.saved_query import UnreadableQuery, read_query
from postlake.functions.search import And, Country, Expr, From, Not, Or, combined
from postlake.functions.time import in_range, post_time
from postlake.operators.pages import join_places
from postlake.operators.text_index import TextIndex

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SavedSearch:
    collection_id: str
    expression: Expr
    start: str
    end: str


def read_searches(searches: DataFrame) -> tuple[list[SavedSearch], list[tuple[str, str, str]]]:
    """The searches that can be run, and the others as collection, query and
    reason. People write them one by one, so they fit the driver."""
    readable, unreadable = [], []
    # As text, since the driver's own time zone may be another one.
    period = [F.date_format(F.col(c).cast("timestamp"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX") for c in ("start_time", "end_time")]
    for collection, query, start, end in searches.select("collection_id", "query", *period).collect():
        try:
            readable.append(SavedSearch(collection, read_query(query or ""), start, end))
        except UnreadableQuery as reason:
            unreadable.append((collection, query, str(reason)))
            log.warning("Search %s is left out: %s", collection, reason)
    return readable, unreadable


def _parts(expression: Expr) -> list[Expr]:
    match expression:
        case And(left, right) | Or(left, right):
            return _parts(left) + _parts(right)
        case Not(inner):
            return _parts(inner)
    return [expression]


def _before_lookups(expression: Expr) -> Column:
    """The condition as far as the post row alone decides it, else null."""
    match expression:
        case And(left, right):
            return _before_lookups(left) & _before_lookups(right)
        case Or(left, right):
            return _before_lookups(left) | _before_lookups(right)
        case Not(inner):
            return ~_before_lookups(inner)
        case Country() | From():
            return F.lit(None).cast("boolean")
    return expression.to_column()


def matching_posts(searches: list[SavedSearch], posts: DataFrame, users: DataFrame, places: DataFrame) -> DataFrame:
    """``collection_id`` and ``id`` of post rows that match a search within its
    period. All searches share one pass over the posts, and only rows that may
    still match are joined to their page's places and users."""
    timed = posts.withColumn("created_ts", post_time()).where("created_ts IS NOT NULL")
    within = [in_range("created_ts", s.start, s.end) for s in searches]
    rows = timed.where(combined(or_, [w & F.coalesce(_before_lookups(s.expression), F.lit(True)) for s, w in zip(searches, within)]))
    kinds = {type(part) for s in searches for part in _parts(s.expression)}
    if Country in kinds:
        rows = join_places(rows.withColumn("place_id", F.col("geo.place_id")), places, {"place_country": F.col("country_code")})
    if From in kinds:
        handles = users.groupBy("page_id", F.col("id").alias("author_id")).agg(F.collect_set(F.lower("username")).alias("handles"))
        rows = rows.join(handles, ["page_id", "author_id"], "left")
    fitting = F.array(*[F.when(w & s.expression.to_column(), F.lit(s.collection_id)) for s, w in zip(searches, within)])
    return rows.select(F.explode(F.array_compact(fitting)).alias("collection_id"), "id")


def saved_search_matches(searches: DataFrame, posts: DataFrame, users: DataFrame, places: DataFrame, page_log: DataFrame,
                         index: TextIndex | None = None) -> DataFrame:
    """Per readable search and post: whether the post matches it, and whether
    it was collected for it. With an ``index`` of ``posts``, files whose words
    allow no match are not searched."""
    readable, _ = read_searches(searches)
    if not readable:
        return posts.sparkSession.createDataFrame([], "collection_id string, id string, matches boolean, collected boolean")
    searched = index.narrow(posts, combined(or_, [s.expression for s in readable])) if index else posts
    matches = matching_posts(readable, searched, users, places)
    pages = page_log.where(F.col("collection_id").isin([s.collection_id for s in readable])).select("page_id", "collection_id")
    collected = posts.select("page_id", "id").join(pages, "page_id").select("collection_id", "id")
    both = matches.select("*", F.lit(True).alias("matches"), F.lit(False).alias("collected")).union(
        collected.select("*", F.lit(False), F.lit(True)))
    return both.groupBy("collection_id", "id").agg(F.bool_or("matches").alias("matches"), F.bool_or("collected").alias("collected"))
