"""The place boxes that hold a point, by a grid of several cell sizes.

Every box lies in a few cells of the size that fits it. A point lies in one cell
of each size, so points and boxes meet in an equality join on cells, and only
then the box itself is tested. Cells only narrow the search: points and boxes
beyond the map's edge count as on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells of level k are 360 / 2^k degrees wide and high. The finest are about 600 m.
LEVELS = 16


def _cell(degrees: Column, level: Column, edge: float) -> Column:
    on_map = F.least(F.greatest(degrees, F.lit(-edge)), F.lit(edge))
    return F.floor(on_map / 360 * F.pow(F.lit(2.0), level)).cast("long")


def exact_points(posts: DataFrame, *fields: str) -> DataFrame:
    """Each post's exact coordinates (``id``, ``longitude``, ``latitude``) and
    further ``fields``, from its newest row that has coordinates."""
    point = F.col("geo.coordinates.coordinates")
    whole = (F.size(point) == 2) & F.get(point, 0).isNotNull() & F.get(point, 1).isNotNull()
    kept = F.struct(F.get(point, 0).alias("longitude"), F.get(point, 1).alias("latitude"), *fields)
    return posts.where(whole).groupBy("id").agg(F.max_by(kept, F.struct("page_id", "pos")).alias("p")).select("id", "p.*")


def place_boxes(places: DataFrame) -> DataFrame:
    """Each place's newest complete box, with its size in square degrees. A box
    whose west lies beyond its east crosses the antimeridian."""
    box = F.col("geo.bbox")
    whole = (F.size(box) == 4) & F.forall(box, lambda x: x.isNotNull())
    newest = places.where(whole).groupBy(F.col("id").alias("place_id")).agg(F.max_by(box, F.struct(F.col("page_id"), box)).alias("box"))
    edges = newest.select("place_id", *[F.get("box", k).alias(name) for k, name in enumerate(("west", "south", "east", "north"))])
    width = F.col("east") - F.col("west") + F.when(F.col("west") > F.col("east"), 360).otherwise(0)
    return edges.withColumn("width", width).withColumn("area", F.col("width") * (F.col("north") - F.col("south")))


def box_cells(boxes: DataFrame) -> DataFrame:
    """Boxes by ``level`` and cell (``x``, ``y``), about four rows each."""
    longest = F.greatest("width", F.col("north") - F.col("south"), F.lit(360 / 2**LEVELS))
    level = F.greatest(F.lit(0), F.least(F.lit(LEVELS), F.floor(F.log2(360 / longest)))).cast("int")

    def columns(west: Column, east: Column) -> Column:
        return F.sequence(_cell(west, level, 180.0), _cell(east, level, 180.0))

    west, east = F.col("west"), F.col("east")
    across = F.array_union(columns(west, F.lit(180.0)), columns(F.lit(-180.0), east))
    rows = F.sequence(_cell(F.col("south"), level, 90.0), _cell(F.col("north"), level, 90.0))
    x = F.explode(F.when(west > east, across).otherwise(columns(west, east)))
    return boxes.where("south <= north").withColumn("x", x).withColumn("y", F.explode(rows)).withColumn("level", level).drop("width")


def locate_points(posts: DataFrame, places: DataFrame) -> DataFrame:
    """Each post with exact coordinates, the number of known boxes that hold
    them, and the smallest such place (ties: the smaller id).

    Posts at the same coordinates are looked up once."""
    points, cells = exact_points(posts), box_cells(place_boxes(places))
    spots = points.select("longitude", "latitude").distinct()
    level = F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level")
    placed = spots.select("longitude", "latitude", level).select(
        "*", _cell(F.col("longitude"), F.col("level"), 180.0).alias("x"), _cell(F.col("latitude"), F.col("level"), 90.0).alias("y"))
    past_west, past_east = F.col("longitude") >= F.col("west"), F.col("longitude") <= F.col("east")
    inside = F.col("latitude").between(F.col("south"), F.col("north")) & F.when(
        F.col("west") > F.col("east"), past_west | past_east).otherwise(past_west & past_east)
    found = placed.join(cells, ["level", "x", "y"]).where(inside).groupBy("longitude", "latitude").agg(
        F.count("*").alias("places"), F.min(F.struct("area", "place_id")).alias("best"))
    return points.join(found, ["longitude", "latitude"], "left").select(
        "id", "longitude", "latitude", F.coalesce("places", F.lit(0)).alias("places"), F.col("best.place_id").alias("place_id"))
