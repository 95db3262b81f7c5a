"""Local events against a plain comparison of all posts."""

import datetime as dt
import math
import random

import pytest

from postlake.operators import local_events
from postlake.plans import discovery
from tests.oracle import assert_same

POSTS = "id string, page_id long, pos int, author_id string, created_at string, geo struct<coordinates: struct<coordinates: array<double>>>"
START = dt.datetime(2021, 1, 1)


def post(k, x, y, hour, author="1"):
    at = (START + dt.timedelta(hours=hour)).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return (str(k), 1, k, author, at, (([float(x), float(y)],),))


def near(a, b, km, hours):
    (x, y), (u, v) = (map(math.radians, p[5][0][0]) for p in (a, b))
    half = math.sin((y - v) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((x - u) / 2) ** 2
    apart = abs(dt.datetime.fromisoformat(a[4]) - dt.datetime.fromisoformat(b[4]))
    return 2 * 6371 * math.asin(min(1, math.sqrt(half))) <= km and apart <= dt.timedelta(hours=hours)


def plain_events(posts, km, hours, least):
    around = {p[0]: [q[0] for q in posts if near(p, q, km, hours)] for p in posts}
    central = {k for k, others in around.items() if len(others) >= least}
    author = {p[0]: p[3] for p in posts}
    events, left = set(), set(central)
    while left:
        event, new = set(), {min(left)}
        while new:
            event |= new
            new = {q for k in new for q in around[k] if q in central} - event
        left -= event
        members = {q for k in event for q in around[k]}
        events.add((min(event, key=lambda k: (len(k), k)), len(members), len({author[m] for m in members})))
    return events


def found_events(spark, posts, km, hours, least):
    rows = local_events.local_events(spark.createDataFrame(posts, POSTS), km, round(hours * 3.6e9), least).collect()
    return {(r.event_id, r.posts, r.authors) for r in rows}


def test_matches_reference_sql(spark, sf001, odd):
    assert_same(discovery.local_events(spark, sf001), discovery.LOCAL_EVENTS_SQL, sf001)
    assert_same(discovery.local_events(spark, odd), discovery.LOCAL_EVENTS_SQL, odd)


@pytest.mark.parametrize("least", [1, 3, 6])
def test_clouds_chains_and_edges_of_the_map(spark, least):
    """Made-up clouds of posts, also at the pole and across the antimeridian."""
    rng = random.Random(least)
    posts = []
    for x, y, wide in ((10, 50, 0.5), (179.9, 0, 0.6), (0, 89.8, 0.3), (30, -20, 3), (-60, 10, 1.2)):
        for _ in range(70):
            u, v = rng.gauss(x, wide if y < 80 else 90), min(90, rng.gauss(y, wide))
            posts.append(post(len(posts), (u + 180) % 360 - 180, v, rng.gauss(0, 20), str(rng.randrange(20))))
    assert found_events(spark, posts, 50, 24, least) == plain_events(posts, 50, 24, least)


@pytest.mark.parametrize("gap,events", [(0.4496, 1), (0.4497, 2)])
def test_crowds_just_within_reach_and_beyond(spark, gap, events):
    """Two crowds 50 km apart, give or take some metres, touch by one post each."""
    crowds = [post(k, 0, -0.001 * (k % 40), 0) for k in range(200)] + [post(200 + k, 0, gap + 0.001 * (k % 40), 0) for k in range(200)]
    assert len(found_events(spark, crowds, 50, 24, 3)) == events == len(plain_events(crowds, 50, 24, 3))


def test_no_points(spark):
    assert found_events(spark, [("1", 1, 1, "1", "2021-01-01T00:00:00Z", None), post(2, 200.0, 0.0, 0)], 50, 24, 1) == set()
