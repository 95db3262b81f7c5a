"""Geography rollups: countries, place types, grid cells and daily
sentiment by country.

A post row is placed when its geo.place_id names a place of its own page.
The page-scoped place lookup is a join on (page_id, place_id), keys that
spread evenly whatever the country mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions import geo
from postlake.operators.pages import join_places, with_place_id
from postlake.operators.posts import post_summary
from postlake.operators.sentiment import score_posts


def placed_rows(posts: DataFrame, places: DataFrame, fields: dict) -> DataFrame:
    """Post rows whose place id names a place of the same page, with the
    requested place fields."""
    rows = with_place_id(posts).filter(F.col("place_id").isNotNull())
    rows = join_places(rows, places, {"_matched": F.lit(True), **fields})
    return rows.filter(F.col("_matched")).drop("_matched")


def place_country_rollup(posts: DataFrame, places: DataFrame) -> DataFrame:
    """Per (country_code, place_type): distinct placed posts and places."""
    rows = placed_rows(posts.select("page_id", "id", "geo"), places,
                       {"country_code": F.col("country_code"), "place_type": F.col("place_type")})
    return rows.groupBy("country_code", "place_type").agg(
        F.countDistinct("id").alias("posts"), F.countDistinct("place_id").alias("places"))


def geo_grid_density(posts: DataFrame, places: DataFrame) -> DataFrame:
    """Distinct posts per one-degree cell, from exact coordinates where
    given, else the page place's box centre; ``exact`` counts the former."""
    rows = with_place_id(posts.select("page_id", "pos", "id", "geo"))
    rows = join_places(rows, places, {"_bbox": F.col("geo.bbox")})
    coords = F.col("geo.coordinates.coordinates")
    has_exact = F.coalesce(F.size(coords) == 2, F.lit(False))
    lon = F.when(has_exact, F.get(coords, 0)).otherwise(geo.centroid_lon("_bbox"))
    lat = F.when(has_exact, F.get(coords, 1)).otherwise(geo.centroid_lat("_bbox"))
    pts = rows.select("id", "page_id", "pos", lon.alias("lon"), lat.alias("lat"), has_exact.alias("exact")) \
        .filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    best = pts.groupBy("id").agg(F.max_by(F.struct("lon", "lat", "exact"), F.struct("page_id", "pos")).alias("p"))
    cells = best.select(F.floor("p.lon").cast("int").alias("cell_lon"), F.floor("p.lat").cast("int").alias("cell_lat"),
                        F.col("p.exact").alias("exact"))
    return cells.groupBy("cell_lon", "cell_lat").agg(
        F.count(F.lit(1)).alias("posts"), F.count(F.when(F.col("exact"), 1)).alias("exact"))


def daily_sentiment_by_country(posts: DataFrame, places: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Mean sentiment of distinct posts per (country_code, UTC day); each
    post is placed by its placed row with the largest page_id and dated by
    its earliest valid time."""
    latest = posts.groupBy("page_id", "id").agg(F.max_by(F.struct("pos", "text", "geo"), "pos").alias("r")) \
        .select("page_id", "id", F.col("r.pos").alias("pos"), F.col("r.text").alias("text"),
                F.col("r.geo").alias("geo"))
    placed = placed_rows(latest, places, {"country_code": F.col("country_code")})
    chosen = placed.groupBy("id").agg(
        F.max_by(F.struct("page_id", "pos", "text", "country_code"), "page_id").alias("c")).select(
        "id", F.col("c.page_id").alias("page_id"), F.col("c.pos").alias("pos"), F.col("c.text").alias("text"),
        F.col("c.country_code").alias("country_code"))
    scored = score_posts(chosen, lexicon, "text", "score", key_cols=("id",))
    times = post_summary(posts).filter(F.col("created_ts").isNotNull())
    dated = scored.join(times, "id").select("id", "country_code", F.to_date("created_ts").alias("day"), "score")
    return dated.groupBy("country_code", "day").agg(
        F.count(F.lit(1)).alias("posts"), F.avg("score").alias("mean_score"))
