"""Page-scoped row selection and lookups.

Each stored response page carries its own snapshot of the users, places,
media, polls and referenced posts its posts need. A post is therefore
joined only to the side rows of its own page: every lookup key starts with
``page_id``. Joining on the entity id alone would multiply rows, because the
same user or place appears on many pages.

Page ids are not skewed (a page holds at most a few hundred posts), so
``(page_id, key)`` join keys spread evenly even when one author writes a
large share of all posts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from postlake.functions.geo import place_id as clean_place_id


def first_by(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Keep one row per key: the one greatest in ``order`` (compared left to
    right; a null loses to any value).

    This is a ``max_by`` aggregation, not a window: rows are combined
    map-side before the shuffle, so a key with a huge number of rows (a post
    copied many times) never reaches one task as raw rows."""
    others = [c for c in df.columns if c not in keys]
    ords = F.struct(*[(F.col(o) if isinstance(o, str) else o).alias(f"_o{i}") for i, o in enumerate(order)])
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*others), ords).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns])


def latest_in_page(posts: DataFrame) -> DataFrame:
    """One row per (page_id, id): the one with the largest pos.

    The largest pos per key is a narrow, fixed-width hash aggregation; the
    rows holding it are kept by a semi-join, and identical copies of a row
    (which share page_id and pos) collapse in a hash ``distinct``. Both
    aggregations combine map-side, so many copies of one post never reach
    one task as raw rows."""
    if any(isinstance(f.dataType, MapType) for f in posts.schema.fields):
        return first_by(posts, ["page_id", "id"], ["pos"])
    newest = posts.groupBy("page_id", "id").agg(F.max("pos").alias("pos"))
    return posts.join(newest, ["page_id", "id", "pos"], "left_semi").select(*posts.columns).distinct()


#: One or more ASCII digits.
USER_ID = r"^[0-9]+\z"


def valid_users(users: DataFrame) -> DataFrame:
    """User rows whose id is one or more ASCII digits."""
    return users.filter(F.col("id").rlike(USER_ID))


# After followers_count, these fields decide between two rows of one user
# in one page, so that the choice never depends on row order.
USER_TIE_BREAK = ("username", "name", "location", "created_at", "description", "url", "verified")


def page_users(users: DataFrame) -> DataFrame:
    """One valid user row per (page_id, id): the larger followers_count,
    then the greater username (and further profile fields)."""
    return first_by(
        valid_users(users),
        ["page_id", "id"],
        [F.col("public_metrics.followers_count"), *USER_TIE_BREAK],
    )


# These fields, then its geo as JSON, decide between two rows of one place.
PLACE_TIE_BREAK = ("name", "country_code", "place_type", "full_name", "country")


def page_places(places: DataFrame) -> DataFrame:
    """One place row per (page_id, id), chosen deterministically when a
    page lists a place twice."""
    return first_by(
        places,
        ["page_id", "id"],
        [*PLACE_TIE_BREAK, F.to_json(F.col("geo"))],
    )


def with_place_id(posts: DataFrame) -> DataFrame:
    """Add place_id: geo.place_id when longer than one character."""
    return posts.withColumn("place_id", clean_place_id(F.col("geo.place_id")))


def join_authors(posts: DataFrame, users: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """Left-join each post to its page's author row.

    ``fields`` maps output names to expressions over the user row."""
    side = page_users(users).select(
        F.col("page_id").alias("_u_page_id"),
        F.col("id").alias("_u_id"),
        *[expr.alias(name) for name, expr in fields.items()],
    )
    cond = (posts["page_id"] == side["_u_page_id"]) & (posts["author_id"] == side["_u_id"])
    return posts.join(side, cond, "left").drop("_u_page_id", "_u_id")


def join_places(posts: DataFrame, places: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """Left-join each post to its page's place named by place_id (which
    must already be on the post rows)."""
    side = page_places(places).select(
        F.col("page_id").alias("_p_page_id"),
        F.col("id").alias("_p_id"),
        *[expr.alias(name) for name, expr in fields.items()],
    )
    cond = (posts["page_id"] == side["_p_page_id"]) & (posts["place_id"] == side["_p_id"])
    return posts.join(side, cond, "left").drop("_p_page_id", "_p_id")


def matched_media_keys(posts: DataFrame, media: DataFrame, key_field: str = "attachments.media_keys",
                       side_key: str = "media_key", out: str = "media_keys") -> DataFrame:
    """(page_id, id, out): the post's distinct listed keys present in its
    page's side table, ascending; NULL when the post lists none, empty when
    none match."""
    listed = posts.select("page_id", "id", F.array_distinct(F.col(key_field)).alias("_keys")).filter(
        F.coalesce(F.size("_keys") > 0, F.lit(False))
    ).dropDuplicates(["page_id", "id"])
    exploded = listed.select("page_id", "id", F.explode("_keys").alias("_key"))
    present = media.select(F.col("page_id").alias("_m_page_id"), F.col(side_key).alias("_m_key")).distinct()
    hits = exploded.join(
        present,
        (exploded["page_id"] == present["_m_page_id"]) & (exploded["_key"] == present["_m_key"]),
        "left_semi",
    )
    matched = hits.groupBy("page_id", "id").agg(F.array_sort(F.collect_set("_key")).alias("_hit"))
    result = listed.join(matched, ["page_id", "id"], "left").select(
        "page_id", "id", F.coalesce(F.col("_hit"), F.array().cast("array<string>")).alias(out)
    )
    return result


def latest_in_page_where(posts: DataFrame, predicate: Column) -> DataFrame:
    """Rows that satisfy ``predicate`` and are the largest-pos row of their
    (page_id, id), one per (page_id, id).

    The matching rows are found first; only the (page_id, id) keys they
    name are then looked up among all rows for their largest pos. A
    selective search thus never aggregates the whole archive: the key
    lookup is a semi-join whose small side the adaptive planner
    broadcasts."""
    hits = posts.filter(predicate)
    keys = hits.select("page_id", "id").distinct()
    candidates = posts.select("page_id", "id", "pos").join(keys, ["page_id", "id"], "left_semi")
    newest = candidates.groupBy("page_id", "id").agg(F.max("pos").alias("pos"))
    kept = hits.join(newest, ["page_id", "id", "pos"], "left_semi").select(*posts.columns)
    return kept.dropDuplicates(["page_id", "pos"])


def nest_side_rows(posts: DataFrame, side: DataFrame, key_field: str, side_key: str, out: str,
                   prefix: str = "") -> DataFrame:
    """(page_id, id, out): per post (its latest row in the page), the rows of
    its page's side table whose key it lists in ``key_field``, in order of
    the key's first listing, fields named ``<prefix><field>``; NULL when
    the post lists nothing, empty when nothing matches. A key named by two
    side rows of the page keeps the greater row.

    The listed keys are exploded and equi-joined on (page_id, key), so the
    lookup is a hash join, not a scan of the side table per post; the
    gathered array per post is bounded by the keys the post lists."""
    listed = latest_in_page(posts.select("page_id", "id", "pos", F.col(key_field).alias("_keys"))) \
        .select("page_id", "id", F.array_distinct("_keys").alias("_keys"))
    keys = listed.select("page_id", "id", F.posexplode("_keys").alias("_k", "_key"))
    cols = [c for c in side.columns if c != "page_id"]
    rows = side.select(F.col("page_id").alias("_s_page_id"), F.col(side_key).alias("_s_key"),
                       F.struct(*[F.col(c).alias(prefix + c) for c in cols]).alias("_row"))
    rows = rows.groupBy("_s_page_id", "_s_key").agg(F.max_by("_row", F.to_json("_row", _JSON)).alias("_row"))
    cond = (keys["page_id"] == rows["_s_page_id"]) & (keys["_key"] == rows["_s_key"])
    hits = keys.join(rows, cond).select("page_id", "id", "_k", "_row")
    gathered = hits.groupBy("page_id", "id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct(F.col("_k").alias("k"), F.col("_row").alias("r")))),
                    lambda x: x.getField("r")).alias("_rows"))
    joined = listed.join(gathered, ["page_id", "id"], "left")
    empty = F.array().cast(f"array<{rows.schema['_row'].dataType.simpleString()}>")
    return joined.select("page_id", "id", F.when(F.size("_keys") > 0, F.coalesce("_rows", empty)).alias(out))


# JSON rendering that keeps null fields, so every object has the same keys.
_JSON = {"ignoreNullFields": "false"}


def attachments_json(nested) -> Column:
    """Nested side rows as JSON text, one object per row, null fields kept."""
    return F.to_json(F.col(nested) if isinstance(nested, str) else nested, _JSON)
