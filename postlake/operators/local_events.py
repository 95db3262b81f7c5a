"""Local events: dense groups of posts that lie close together in place and time.

Posts lie in cells so small that all posts of a cell are near each other. A cell
with enough posts is therefore dense as a whole, however many it holds, and only
posts of the other cells, which have few each, are compared one by one. Whether
two dense cells touch is decided by the boxes around their posts, which are cut
smaller until the answer is clear. So no crowd is ever compared with a crowd.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.time import post_time
from postlake.operators.components import connected_components
from postlake.operators.location import exact_points

EARTH_KM = 6371.0

#: The largest distance of near posts, in sides of a cell: a little more than a
#: cube's diagonal.
REACH = 1.7321

#: Cuts of a cell in half. The last parts are far smaller than a millimetre for
#: distances of some kilometres, so that what is still open counts as near.
CUTS = 30

SPACE = ("x", "y", "z")


def located_posts(posts: DataFrame, km: float, window_micros: int) -> DataFrame:
    """Posts with exact coordinates and a valid time, by ``cell``. ``x``, ``y``
    and ``z`` are a point in space, so that the poles and the antimeridian are
    places like others. Straight distances grow with those along the ground."""
    if km <= 0 or window_micros < 0:
        raise ValueError("an event needs a distance above zero, and a time that is not below")
    points = exact_points(posts.select("id", "page_id", "pos", "geo", "author_id"), "author_id").where(
        "longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90")
    times = posts.groupBy("id").agg(F.unix_micros(F.min(post_time())).alias("at")).where("at IS NOT NULL")
    unit = REACH / (2 * math.sin(min(km / EARTH_KM, math.pi) / 2))
    east, north = F.radians("longitude"), F.radians("latitude")
    placed = points.join(times, "id").select(
        "id", "author_id", "at", (F.cos(north) * F.cos(east) * unit).alias("x"), (F.cos(north) * F.sin(east) * unit).alias("y"),
        (F.sin(north) * unit).alias("z"), (F.col("at") / (window_micros + 1)).alias("t"))
    return placed.withColumn("cell", _part(0))


def _part(cuts: int) -> Column:
    """The part of space and time that holds a post, after some cuts."""
    return F.array(*[F.floor(F.col(c) * 2**cuts) for c in (*SPACE, "t")])


def _neighbours(cells: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of cells that can hold near posts, both ways and each
    with itself."""
    def around(k: int, reach: int) -> Column:
        return F.explode(F.sequence(F.get("a", k) - reach, F.get("a", k) + reach))

    near = cells.select(F.col("cell").alias("a"))
    for k, reach in enumerate((2, 2, 2, 1)):
        near = near.select("*", around(k, reach).alias(f"_{k}"))
    near = near.select("a", F.array("_0", "_1", "_2", "_3").alias("b"))
    return near.join(cells.select(F.col("cell").alias("b")), "b", "left_semi").select("a", "b")


def touching_cells(points: DataFrame, pairs: DataFrame, window_micros: int) -> DataFrame:
    """Those pairs of cells that hold two near posts, one each."""
    whole = F.array().cast("array<bigint>")
    undecided = pairs.select("a", "b", whole.alias("in_a"), whole.alias("in_b"))
    touching = None
    for cuts in range(CUTS + 1):
        within = _part(cuts - 1) if cuts else whole
        bounds = [f(c).alias(f"{name}_{c}") for c in (*SPACE, "at") for name, f in (("low", F.min), ("high", F.max))]
        boxes = points.groupBy("cell", within.alias("within"), _part(cuts).alias("part")).agg(F.struct(*bounds).alias("box"))
        for side in "ab":
            parts = boxes.select(F.col("cell").alias(side), F.col("within").alias(f"in_{side}"), F.col("part").alias(f"part_{side}"), F.col("box").alias(f"box_{side}"))
            undecided = undecided.join(parts, [side, f"in_{side}"])

        def apart(c: str) -> tuple[Column, Column]:
            ahead, behind = F.col(f"box_a.low_{c}") - F.col(f"box_b.high_{c}"), F.col(f"box_b.low_{c}") - F.col(f"box_a.high_{c}")
            return F.greatest(ahead, behind, F.lit(0)), F.greatest(-ahead, -behind)

        least, most = zip(*[apart(c) for c in SPACE])
        soonest, latest = apart("at")
        possible = (sum(d * d for d in least) <= REACH**2) & (soonest <= window_micros)
        certain = (sum(d * d for d in most) <= REACH**2) & (latest <= window_micros) if cuts < CUTS else F.lit(True)
        tested = undecided.where(possible).select("a", "b", F.col("part_a").alias("in_a"), F.col("part_b").alias("in_b"), certain.alias("certain")).checkpoint(eager=True)
        found = tested.where("certain").select("a", "b").distinct()
        touching = found if touching is None else touching.union(found)
        undecided = tested.drop("certain").join(found, ["a", "b"], "left_anti")
        if undecided.isEmpty():
            break
    return touching


def local_events(posts: DataFrame, km: float, window_micros: int, least: int) -> DataFrame:
    """Events of posts that have ``least`` posts near them, themselves included,
    and are connected by nearness, with all posts near one of those. An event is
    named by its smallest such post id (shorter ones first)."""
    points = located_posts(posts, km, window_micros).checkpoint(eager=True)
    cells = points.groupBy("cell").agg((F.count("*") >= least).alias("dense")).checkpoint(eager=True)
    dense, thin = cells.where("dense").select("cell"), cells.where("NOT dense").select("cell")

    # Posts of thin cells, with the cells in which posts are near them.
    one = points.join(thin, "cell", "left_semi").select(F.col("cell").alias("a"), "id", F.struct(*SPACE, "at").alias("p"))
    other = points.join(cells, "cell").select(F.col("cell").alias("b"), "dense", F.col("id").alias("near_id"), F.struct(*SPACE, "at").alias("q"))
    pairs = _neighbours(cells).checkpoint(eager=True)
    square = sum((F.col(f"p.{c}") - F.col(f"q.{c}")) * (F.col(f"p.{c}") - F.col(f"q.{c}")) for c in SPACE)
    near = one.join(pairs, "a").join(other, "b").where((square <= REACH**2) & (F.abs(F.col("p.at") - F.col("q.at")) <= window_micros))
    # Thin cells have few posts, so their ids can be listed.
    near = near.groupBy("id", "a", "b", "dense").agg(
        F.count("*").alias("posts"), F.collect_set(F.when(~F.col("dense"), F.col("near_id"))).alias("near_ids")).checkpoint(eager=True)
    central = near.groupBy("id").agg(F.sum("posts").alias("posts")).where(F.col("posts") >= least).select("id")
    single = near.where("NOT dense").select("id", "a", "b", F.explode("near_ids").alias("near_id"))
    beside = near.where("dense").select("id", "a", "b").union(
        single.join(central.select(F.col("id").alias("near_id")), "near_id", "left_semi").select("id", "a", "b")).distinct()

    both = pairs.join(dense.select(F.col("cell").alias("a")), "a", "left_semi").join(dense.select(F.col("cell").alias("b")), "b", "left_semi")
    crowds = points.join(dense, "cell", "left_semi")
    ties = touching_cells(crowds, both.where("a < b").select("a", "b"), window_micros).union(
        beside.join(central, "id", "left_semi").select("a", "b"))
    named = connected_components(ties.select(F.array_join("a", ":").alias("a"), F.array_join("b", ":").alias("b")))
    roots = named.select(F.col("node").alias("name"), "root")

    core = crowds.select("id", "cell").union(points.join(central, "id", "left_semi").select("id", "cell"))
    edge = beside.join(central, "id", "left_anti").select("id", F.col("b").alias("cell"))
    members = core.distinct().withColumn("core", F.lit(True)).union(edge.withColumn("core", F.lit(False)))
    events = members.withColumn("name", F.array_join("cell", ":")).join(roots, "name", "left").select(
        F.coalesce("root", "name").alias("event"), "id", "core").distinct().join(points.select("id", "author_id", "at"), "id")
    first = F.min(F.when(F.col("core"), F.struct(F.length("id").alias("digits"), "id")))
    # By author first, so that a large event is spread over tasks.
    authors = events.groupBy("event", "author_id").agg(
        first.alias("first"), F.count("*").alias("posts"), F.min("at").alias("since"), F.max("at").alias("until"))
    return authors.groupBy("event").agg(
        F.min("first").alias("first"), F.sum("posts").alias("posts"), F.count("author_id").alias("authors"),
        F.timestamp_micros(F.min("since")).alias("first_post"), F.timestamp_micros(F.max("until")).alias("last_post"),
    ).select(F.col("first.id").alias("event_id"), "posts", "authors", "first_post", "last_post")
