import pytest
from pyspark.sql import functions as F

from postlake.functions import search as S
from postlake.plans import search as plans
from tests.oracle import assert_same

CASES = [
    (plans.flagship_search, plans.FLAGSHIP_SEARCH_SQL),
    (plans.search_keyword, plans.SEARCH_KEYWORD_SQL),
    (plans.search_phrase, plans.SEARCH_PHRASE_SQL),
    (plans.search_boolean, plans.SEARCH_BOOLEAN_SQL),
    (plans.search_term_list, plans.SEARCH_TERM_LIST_SQL),
    (plans.search_lang, plans.SEARCH_LANG_SQL),
    (plans.search_retweet, plans.SEARCH_RETWEET_SQL),
    (plans.search_author, plans.SEARCH_AUTHOR_SQL),
    (plans.search_id_range, plans.SEARCH_ID_RANGE_SQL),
    (plans.newest_posts, plans.NEWEST_POSTS_SQL),
    (plans.country_posts, plans.COUNTRY_POSTS_SQL),
    (plans.cohort_posts, plans.COHORT_POSTS_SQL),
    (plans.order_cohort, plans.ORDER_COHORT_SQL),
    (plans.sample_time_slots, plans.SAMPLE_TIME_SLOTS_SQL),
    (plans.search_has_geo, plans.SEARCH_HAS_GEO_SQL),
    (plans.indexed_search, plans.INDEXED_SEARCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert_same(job(spark, folder), sql, folder)


def test_flagship_has_rows(spark, sf001):
    assert plans.flagship_search(spark, sf001).count() > 0


def test_word_boundaries(spark):
    rows = [("Canada chair",), ("air,",), ("#air",), ("airport",), ("AIR now",), (None,), ("煙air",)]
    df = spark.createDataFrame(rows, "text string")
    got = [r[0] for r in df.select(S.matches_term("air").alias("m")).collect()]
    assert got == [False, True, True, False, True, False, False]


def test_phrase_and_cjk(spark):
    rows = [("Air  quality alert",), ("air, quality",), ("quality of air",), ("airquality",), ("猫の手",)]
    df = spark.createDataFrame(rows, "text string")
    got = df.select(S.matches_phrase("air quality").alias("p"), S.matches_term("の").alias("c")).collect()
    assert [r.p for r in got] == [True, True, False, False, False]
    assert [r.c for r in got] == [False, False, False, False, True]


def test_negation_partitions_rows(spark, sf001):
    posts = spark.read.parquet(f"{sf001}/raw_posts.parquet")
    expr = plans.default_boolean_expression()
    total = posts.count()
    yes = posts.filter(expr.to_column()).count()
    no = posts.filter((~expr).to_column()).count()
    assert yes + no == total


def test_and_or_commute(spark, sf001):
    posts = spark.read.parquet(f"{sf001}/raw_posts.parquet")
    a, b = S.Word("smoke"), S.Lang("en")
    assert posts.filter((a & b).to_column()).count() == posts.filter((b & a).to_column()).count()
    assert posts.filter((a | b).to_column()).count() == posts.filter((b | a).to_column()).count()


def test_lang_negation_partitions(spark, sf001):
    posts = spark.read.parquet(f"{sf001}/raw_posts.parquet").select("lang")
    yes = posts.filter(S.lang_is("ja")).count()
    no = posts.filter(~S.lang_is("ja")).count()
    assert yes + no == posts.count()


def test_id_range_numeric(spark):
    df = spark.createDataFrame([("99",), ("100",), ("abc",), ("150",)], "id string")
    got = sorted(r.id for r in df.filter(S.id_between("99", "151")).collect())
    assert got == ["100", "150"]


def test_order_cohort_after_id(spark):
    from postlake.operators.selection import order_cohort

    df = spark.createDataFrame([("12",), ("9",), ("100",), ("11",)], "userid string")
    got = [(r.userid, r.rank) for r in order_cohort(df, "11").orderBy("rank").collect()]
    assert got == [("12", 1), ("100", 2)]
    assert F is not None
