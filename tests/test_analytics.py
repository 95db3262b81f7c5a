import pytest

from postlake.plans import analytics as plans
from postlake.plans import sqlparts as q
from tests.oracle import assert_same

CASES = [
    (plans.author_activity, plans.AUTHOR_ACTIVITY_SQL),
    (plans.follower_growth, plans.FOLLOWER_GROWTH_SQL),
    (plans.conversation_sizes, plans.CONVERSATION_SIZES_SQL),
    (plans.reply_edges, plans.REPLY_EDGES_SQL),
    (plans.mention_edges, plans.MENTION_EDGES_SQL),
    (plans.duplicate_text_clusters, plans.DUPLICATE_TEXT_CLUSTERS_SQL),
    (plans.author_burst_hours, plans.AUTHOR_BURST_HOURS_SQL),
    (plans.cohort_coverage, plans.COHORT_COVERAGE_SQL),
    (plans.count_by_bucket, plans.COUNT_BY_BUCKET_SQL),
    (plans.monthly_counts, plans.MONTHLY_COUNTS_SQL),
    (plans.hashtag_counts_by_month, plans.HASHTAG_COUNTS_BY_MONTH_SQL),
    (plans.language_mix_by_month, plans.LANGUAGE_MIX_BY_MONTH_SQL),
    (plans.media_type_by_month, plans.MEDIA_TYPE_BY_MONTH_SQL),
    (plans.top_retweeted_per_month, plans.TOP_RETWEETED_PER_MONTH_SQL),
    (plans.distinct_periods, plans.DISTINCT_PERIODS_SQL),
    (plans.export_cleanup_profile, plans.EXPORT_CLEANUP_PROFILE_SQL),
    (plans.place_country_rollup, plans.PLACE_COUNTRY_ROLLUP_SQL),
    (plans.geo_grid_density, plans.GEO_GRID_DENSITY_SQL),
    (plans.term_frequency_by_lang, plans.TERM_FREQUENCY_BY_LANG_SQL),
    (plans.count_matches, plans.COUNT_MATCHES_SQL),
    (plans.count_vs_service, plans.COUNT_VS_SERVICE_SQL),
    (plans.collection_audit, plans.COLLECTION_AUDIT_SQL),
    (plans.running_total, plans.RUNNING_TOTAL_SQL),
    (plans.chunk_manifest, plans.CHUNK_MANIFEST_SQL),
    (plans.page_refetch_check, plans.PAGE_REFETCH_CHECK_SQL),
    (plans.poll_outcomes, plans.POLL_OUTCOMES_SQL),
    (plans.page_manifest, plans.PAGE_MANIFEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert_same(job(spark, folder), sql, folder)


def test_count_matches_with_period(spark, sf001):
    got = {r.collection_id: (r.total, r.buckets) for r in plans.count_matches(
        spark, sf001, "2021-01-01T00:00:00Z", "2021-03-01T00:00:00Z").collect()}
    from tests.oracle import duck
    want = dict((c, (int(t), int(b))) for c, t, b in duck(sf001).sql("""
      SELECT c.collection_id, coalesce(sum(b.tweet_count), 0), count(b.collection_id)
      FROM search_collections c LEFT JOIN count_pages b ON b.collection_id = c.collection_id
        AND timezone('UTC', try_cast(b.bucket_start AS TIMESTAMPTZ)) >= TIMESTAMP '2021-01-01'
        AND timezone('UTC', try_cast(b.bucket_start AS TIMESTAMPTZ)) < TIMESTAMP '2021-03-01'
      GROUP BY 1""").fetchall())
    assert got == want


def test_monthly_counts_for_one_collection(spark, sf001, tmp_path):
    out = str(tmp_path / "series")
    got = {r.month: r.tweet_count for r in plans.monthly_counts(
        spark, sf001, "2021-01-15T00:00:00Z", "2021-06-15T00:00:00Z", "vaccine_au", output=out).collect()}
    assert list(got) == sorted(got) and list(got)[0] == "2021-01" and list(got)[-1] == "2021-05"
    from tests.oracle import duck
    want = dict(duck(sf001).sql(f"""
      WITH p AS (SELECT r.id, min({q.POST_TS.replace('created_at', 'r.created_at')}) AS t FROM raw_posts r
                 JOIN page_log l USING (page_id) WHERE l.collection_id = 'vaccine_au' GROUP BY r.id)
      SELECT strftime(t, '%Y-%m'), count(*) FROM p WHERE t >= TIMESTAMP '2021-01-01' AND t < TIMESTAMP '2021-06-01'
      GROUP BY 1""").fetchall())
    assert {m: n for m, n in got.items() if n} == want
    header = open([f for f in __import__("glob").glob(out + "/*.csv")][0]).readline().strip()
    assert header == "month,tweet_count"


@pytest.mark.parametrize("unit", ["minute", "hour", "week", "month"])
def test_count_by_bucket_units(spark, odd, unit):
    sql = plans.COUNT_BY_BUCKET_SQL.replace("date_trunc('day', t)", f"date_trunc('{unit}', t)")
    assert_same(plans.count_by_bucket(spark, odd, unit), sql, odd)


def test_profile_fields_delimiter_safe(spark, odd):
    from postlake.plans import flat

    sql = f"""
    SELECT page_id, id, {q.delimiter_safe('name')} AS name, {q.delimiter_safe('username')} AS username,
      {q.delimiter_safe('location')} AS location, {q.delimiter_safe('description')} AS description,
      {q.delimiter_safe('created_at')} AS created_at
    FROM raw_users"""
    assert_same(flat.clean_profile_fields(spark, odd, delimiter_safe=True), sql, odd)


def test_other_parameters(spark, odd, sf001):
    from postlake.plans import search

    assert_same(plans.top_retweeted_per_month(spark, sf001, k=3),
                plans.TOP_RETWEETED_PER_MONTH_SQL.replace("rank <= 10", "rank <= 3"), sf001)
    assert_same(plans.author_burst_hours(spark, sf001, threshold=5),
                plans.AUTHOR_BURST_HOURS_SQL.replace("h.posts >= 20", "h.posts >= 5"), sf001)
    assert_same(plans.term_frequency_by_lang(spark, odd, min_posts=2),
                plans.TERM_FREQUENCY_BY_LANG_SQL.replace("count(*) >= 5", "count(*) >= 2"), odd)
    assert_same(search.search_lang(spark, odd, negate=True),
                "SELECT DISTINCT id FROM raw_posts WHERE NOT coalesce(lang = 'ja', false)", odd)
    assert_same(search.search_retweet(spark, odd, keep=True),
                "SELECT DISTINCT id FROM raw_posts WHERE coalesce("
                "len(list_filter(referenced_tweets, lambda r: r.type = 'retweeted')) > 0, false)", odd)
