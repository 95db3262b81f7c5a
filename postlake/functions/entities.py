"""Flat-table entity columns: mentions, hashtags and links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlake.functions.text import strip_ws


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _nonempty_join(arr: Column) -> Column:
    joined = F.array_join(arr, ";")
    return F.when(F.coalesce(F.size(arr) > 0, F.lit(False)), joined)


def mentions_column(entities="entities") -> Column:
    """Mentioned handles in array order, repeats kept; each with tab to
    space, CR, LF and comma to ';', stripped; joined by ';'."""
    names = F.transform(
        _col(entities).getField("mentions"),
        lambda m: strip_ws(F.translate(m.getField("username"), "\t\r\n,", " ;;;")),
    )
    return _nonempty_join(F.filter(names, lambda x: x.isNotNull()))


def hashtags_column(entities="entities") -> Column:
    """Tags in array order, case and repeats kept, joined by ';'."""
    tags = F.transform(_col(entities).getField("hashtags"), lambda h: h.getField("tag"))
    return _nonempty_join(F.filter(tags, lambda x: x.isNotNull()))


def entity_urls(entities="entities") -> Column:
    """Non-null expanded links in array order."""
    urls = F.transform(_col(entities).getField("urls"), lambda u: u.getField("expanded_url"))
    return F.filter(urls, lambda x: x.isNotNull())


def lower_tags(entities="entities") -> Column:
    """Distinct lower-cased, non-empty tags of a post row."""
    tags = F.transform(_col(entities).getField("hashtags"), lambda h: F.lower(h.getField("tag")))
    return F.array_distinct(F.filter(tags, lambda x: x.isNotNull() & (x != "")))


def lower_mentions(entities="entities") -> Column:
    """Distinct lower-cased, non-empty mentioned handles of a post row."""
    names = F.transform(_col(entities).getField("mentions"), lambda m: F.lower(m.getField("username")))
    return F.array_distinct(F.filter(names, lambda x: x.isNotNull() & (x != "")))


def is_repost(referenced="referenced_tweets") -> Column:
    """True when the post references another post as retweeted; never NULL."""
    return F.coalesce(F.exists(_col(referenced), lambda r: r.getField("type") == "retweeted"), F.lit(False))


def is_reply(referenced="referenced_tweets") -> Column:
    return F.coalesce(F.exists(_col(referenced), lambda r: r.getField("type") == "replied_to"), F.lit(False))
