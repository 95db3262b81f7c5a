"""Daily sentiment by country against DuckDB placement and the plain-Python
scorer."""

from collections import defaultdict

import pytest

from postlake.plans import analytics
from postlake.plans import sqlparts as q
from tests.oracle import duck
from tests.test_sentiment import _lexicon, brute_score

CHOSEN = f"""
WITH lp AS ({q.latest_in_page()[1:-1]}),
placed AS (
  SELECT lp.page_id, lp.id, lp.text, pl.country_code FROM lp
  JOIN {q.page_places()} pl ON pl.page_id = lp.page_id AND pl.id = {q.place_id('lp.geo.place_id')}
), chosen AS (
  SELECT * FROM placed QUALIFY row_number() OVER (PARTITION BY id ORDER BY page_id DESC) = 1
), t AS (SELECT id, min({q.POST_TS}) AS ts FROM raw_posts GROUP BY id)
SELECT c.id, c.text, c.country_code, CAST(t.ts AS DATE) AS day FROM chosen c JOIN t USING (id) WHERE t.ts IS NOT NULL
"""


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_daily_sentiment(spark, sf0001, odd, which):
    folder = sf0001 if which == "sf0001" else odd
    lex = _lexicon(folder)
    groups = defaultdict(list)
    for _id, text, code, day in duck(folder).sql(CHOSEN).fetchall():
        groups[(code, day.isoformat())].append(brute_score(text, lex))
    got = {(r.country_code, r.day.isoformat()): (r.posts, r.mean_score)
           for r in analytics.daily_sentiment_by_country(spark, folder).collect()}
    assert set(got) == set(groups)
    for k, scores in groups.items():
        vals = [s for s in scores if s is not None]
        mean = sum(vals) / len(vals) if vals else None
        assert got[k][0] == len(scores)
        assert (mean is None and got[k][1] is None) or abs(got[k][1] - mean) < 1e-9
