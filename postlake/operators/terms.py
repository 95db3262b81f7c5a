"""Vocabulary statistics over post text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.text import SHORT_LINK_PREFIX, strip_links_mentions
from postlake.operators.posts import post_summary

# A term: a maximal run of Unicode letters, digits and underscore. A run of
# Han, Hiragana or Katakana is thus one term, since such text has no spaces.
TERM_PATTERN = "[\\p{L}\\p{N}_]+"


def post_terms(text, short_prefix: str = SHORT_LINK_PREFIX):
    """Distinct lower-case terms of a text after links and handles go."""
    cleaned = strip_links_mentions(text, short_prefix)
    return F.array_distinct(F.transform(F.regexp_extract_all(cleaned, F.lit(TERM_PATTERN), 0),
                                        lambda t: F.lower(t)))


def term_frequency_by_lang(posts: DataFrame, min_posts: int = 5,
                           short_prefix: str = SHORT_LINK_PREFIX) -> DataFrame:
    """(lang, term) used by at least ``min_posts`` distinct posts, from the
    text and language of each post's newest copy."""
    per_post = post_summary(posts, latest={"text": F.col("text"), "lang": F.col("lang")})
    rows = per_post.select("lang", F.explode(post_terms(F.col("text"), short_prefix)).alias("term"))
    counts = rows.groupBy("lang", "term").agg(F.count(F.lit(1)).alias("posts"))
    return counts.filter(F.col("posts") >= min_posts)
