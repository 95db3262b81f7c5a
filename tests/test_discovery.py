"""Coordinated accounts and places of points, against plain versions."""

import random

import pytest
from pyspark.sql import functions as F

from postlake.operators import components, location, sharing
from postlake.plans import discovery
from tests.oracle import assert_same


@pytest.mark.parametrize("job,sql", [
    (discovery.co_sharing_groups, discovery.CO_SHARING_GROUPS_SQL), (discovery.locate_points, discovery.LOCATE_POINTS_SQL),
    (discovery.geocode_profiles, discovery.GEOCODE_PROFILES_SQL),
], ids=["co_sharing_groups", "locate_points", "geocode_profiles"])
def test_matches_reference_sql(spark, sf001, odd, job, sql):
    assert assert_same(job(spark, sf001), sql, sf001) > 0
    assert_same(job(spark, odd), sql, odd)


def plain_roots(links):
    root = {n: n for pair in links for n in pair}
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = {n: low if r == high else r for n, r in root.items()}
    return root


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    names = [f"{k:03d}" for k in rng.sample(range(1000), 400)]
    links = list(zip(names[:150], names[1:150])) + [(names[200], n) for n in names[201:300]] + [tuple(rng.sample(names[300:], 2)) for _ in range(40)]
    rows = [*links, *links[:20], ("x", "x"), (None, "y")]
    found = components.connected_components(spark.createDataFrame(rows, "a string, b string")).collect()
    assert {r.node: r.root for r in found} == plain_roots(links) and len(found) == len(plain_roots(links))
    assert components.connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


@pytest.mark.parametrize("window", [0, 1, 7, 50])
def test_ties_connect_the_same_accounts_as_all_pairs(spark, window):
    rng = random.Random(window)
    uses = [(rng.choice("xyz"), str(rng.randrange(60)), rng.randrange(-300, 300)) for _ in range(150)]
    pairs = [(a[1], b[1]) for a in uses for b in uses if a[0] == b[0] and a[1] != b[1] and abs(a[2] - b[2]) <= window]
    ties = sharing.sharing_ties(spark.createDataFrame(uses, "link string, author_id string, at long"), window)
    assert plain_roots([tuple(r) for r in ties.collect()]) == plain_roots(pairs)


def test_a_viral_link_has_few_rows(spark):
    """A link that 2,000 accounts post 20 times each in one day makes no pairs."""
    uses = spark.range(40000).select(F.lit("l").alias("link"), (F.col("id") % 2000).cast("string").alias("author_id"), F.col("id").alias("at"))
    assert sharing.sharing_ties(uses, 86_400_000_000).count() == 1999


def test_boxes_of_all_sizes_and_edges(spark):
    """Made-up boxes, some across the antimeridian, flat or off the map."""
    rng = random.Random(3)
    boxes = [[-180.0, -90.0, 180.0, 90.0], [170.0, -10.0, -170.0, 10.0], [5.0, 5.0, 5.0, 5.0], [175.0, 0.0, 190.0, 5.0], [10.0, 3.0, 20.0, 1.0]]
    for _ in range(300):
        size, west, south = 10 ** rng.uniform(-3, 2), rng.uniform(-180, 180), rng.uniform(-90, 80)
        boxes.append([west, south, west + size if west + size <= 180 else west + size - 360, south + size * rng.random()])
    points = [(rng.choice((b[0], b[2], rng.uniform(-180, 180))), rng.choice((b[1], b[3], rng.uniform(-90, 90)))) for b in boxes]
    points += [(5.0, 5.0), (180.0, 0.0), (-180.0, 0.0), (185.0, 1.0), (-999.0, 1.0), (0.0, 95.0)]
    places = spark.createDataFrame([(1, f"b{k}", (b,)) for k, b in enumerate(boxes)] + [(1, "short", ([1.0, 2.0],)), (1, "none", None)],
                                   "page_id long, id string, geo struct<bbox: array<double>>")
    posts = spark.createDataFrame([(str(k), 1, 0, ((list(p),),)) for k, p in enumerate(points)] + [("no", 1, 0, (([1.0, None],),))],
                                  "id string, page_id long, pos int, geo struct<coordinates: struct<coordinates: array<double>>>")
    found = {r.id: (r.places, r.place_id) for r in location.locate_points(posts, places).collect()}
    for k, (x, y) in enumerate(points):
        held = [((e - w + 360 * (w > e)) * (n - s), f"b{i}") for i, (w, s, e, n) in enumerate(boxes)
                if s <= y <= n and (w <= x <= e if w <= e else x >= w or x <= e)]
        assert found.pop(str(k)) == (len(held), min(held)[1] if held else None)
    assert not found
    plan = location.locate_points(posts, places)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
