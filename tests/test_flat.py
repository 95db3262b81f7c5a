import pytest

from postlake.plans import flat as plans
from tests.oracle import assert_same

CASES = [
    (plans.flat_post_fields, plans.FLAT_POST_FIELDS_SQL),
    (plans.flat_geo_fields, plans.FLAT_GEO_FIELDS_SQL),
    (plans.strip_links_mentions, plans.STRIP_LINKS_MENTIONS_SQL),
    (plans.extract_mentions, plans.EXTRACT_MENTIONS_SQL),
    (plans.extract_hashtags, plans.EXTRACT_HASHTAGS_SQL),
    (plans.extract_urls, plans.EXTRACT_URLS_SQL),
    (plans.extract_metrics, plans.EXTRACT_METRICS_SQL),
    (plans.post_attributes, plans.POST_ATTRIBUTES_SQL),
    (plans.clean_profile_fields, plans.CLEAN_PROFILE_FIELDS_SQL),
    (plans.denormalize_pages, plans.DENORMALIZE_PAGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert_same(job(spark, folder), sql, folder)


def test_nested_attachments(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(plans.nested_attachments(spark, folder), plans.NESTED_ATTACHMENTS_SQL, folder)
