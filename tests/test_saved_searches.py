"""Saved searches: how their queries are read, and what they find."""

import datetime as dt
import logging

import pytest

from postlake.functions.saved_query import DEEPEST, UnreadableQuery, read_query
from postlake.functions.search import Country, From, Lang, Located, Phrase, Repost, Word
from postlake.operators import saved_searches
from postlake.plans import search
from tests.oracle import assert_same

a, b, c = Word("a"), Word("b"), Word("c")


@pytest.mark.parametrize("query,expected", [
    ("a", a), ("a b OR c", (a & b) | c), ("a (b OR c)", a & (b | c)), ("a　-b", a & ~b), ("-(a b)c", ~(a & b) & c), ("a or", a & Word("or")),
    ('"a  b" -"c"', Phrase("a  b") & ~c), ('"東京 タワー"', Word("東京 タワー")), ("covid-19 10:30", Word("covid-19") & Word("10:30")),
    ("lang:ja has:geo -is:retweet place_country:NA from:Some_one", ((Lang("ja") & Located()) & (~Repost() & Country("NA"))) & From("Some_one")),
])
def test_reads_queries(query, expected):
    assert read_query(query) == expected


def test_long_queries(spark):
    long = read_query(" OR ".join(f"w{k}" for k in range(1500))).to_column()
    rows = spark.createDataFrame([("so w1499 it is",), ("w1500",)], "text string")
    assert rows.where(long).count() == 1


@pytest.mark.parametrize("query", [
    "", "  ", "()", "a OR", "OR a", "(a", "a)", 'a "b', '""', "from:<cohort batch>", "from:", "lang:", "has:wings", "bio:x", "(" * DEEPEST + "a" + ")" * DEEPEST,
])
def test_unreadable_queries_have_a_reason(query):
    with pytest.raises(UnreadableQuery, match="."):
        read_query(query)


def test_matches_reference_sql(spark, sf001, odd):
    assert assert_same(search.saved_search_matches(spark, sf001), search.SAVED_SEARCH_MATCHES_SQL, sf001) > 0
    assert_same(search.saved_search_matches(spark, odd), search.SAVED_SEARCH_MATCHES_SQL, odd)
    assert [r.collection_id for r in search.unreadable_searches(spark, sf001).collect()] == ["cohort_geo"]


def test_lookups_and_missing_values(spark, caplog):
    """Made-up posts: by handle, by id, by country, and with nothing known."""
    day, later = dt.datetime(2021, 1, 1), dt.datetime(2021, 1, 3)
    queries = {"handle": "from:ANN", "id": "from:7", "not": "smoke -from:ann -place_country:CA", "place": "place_country:CA OR rain", "bad": "from:<x>"}
    searches = spark.createDataFrame([(k, v, day, later) for k, v in queries.items()], "collection_id string, query string, start_time timestamp, end_time timestamp")
    at = "2021-01-02T00:00:00.000Z"
    posts = spark.createDataFrame([
        (1, "p1", "5", at, None, "Smoke", ("here", None), None), (1, "p2", "7", at, None, "smoke", None, None), (2, "p3", "5", at, None, "smoke", ("here", None), None),
        (2, "p4", "8", "2021-01-03T00:00:00.000Z", None, "rain", None, None), (2, "p5", "8", "2021-01-02", None, "rain", None, None), (2, "p6", "8", at, None, None, None, None),
    ], "page_id long, id string, author_id string, created_at string, lang string, text string, "
       "geo struct<place_id: string, coordinates: struct<coordinates: array<double>>>, referenced_tweets array<struct<type: string, id: string>>")
    users = spark.createDataFrame([(1, "5", "Ann"), (1, "5", "Anna"), (2, "5", None)], "page_id long, id string, username string")
    places = spark.createDataFrame([(1, "here", None, "CA", None, None, None, None)],
                                   "page_id long, id string, name string, country_code string, place_type string, full_name string, country string, geo struct<bbox: array<double>>")
    pages = spark.createDataFrame([(2, "id"), (2, "bad")], "page_id long, collection_id string")
    with caplog.at_level(logging.WARNING):
        found = {(r.collection_id, r.id): (r.matches, r.collected)
                 for r in saved_searches.saved_search_matches(searches, posts, users, places, pages).collect()}
    assert "bad" in caplog.text
    collected = {("id", p): (False, True) for p in ("p3", "p4", "p5", "p6")}
    assert found == collected | dict.fromkeys([("handle", "p1"), ("id", "p2"), ("not", "p2"), ("not", "p3"), ("place", "p1")], (True, False))
    unreadable = searches.where("collection_id = 'bad'")
    assert saved_searches.saved_search_matches(unreadable, posts, users, places, pages).count() == 0
