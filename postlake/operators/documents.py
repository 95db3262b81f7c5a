"""Work on whole page documents: everything a post needs came in its own page.

A page's users, places, media, polls and included posts are arrays of the same
row, so its posts are looked up there: no side table is read, nothing is
shuffled, and a stream can do it page by page. The arrays are made ready once a
page, in the order in which the tables' lookups prefer their rows.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from postlake.functions import geo
from postlake.functions.text import clean_text
from postlake.operators.pages import PLACE_TIE_BREAK, USER_ID, USER_TIE_BREAK
from postlake.sources.pages import SECTION_TYPES


def _best_first(rows: Column, order: list, fields: dict) -> Column:
    """Structs of ``fields``, named like their functions of a row, sorted so
    that the row greatest in ``order`` comes first."""
    ranked = F.transform(rows, lambda r: F.struct(F.struct(*[o(r) for o in order]), F.struct(*[f(r).alias(n) for n, f in fields.items()]).alias("row")))
    return F.transform(F.sort_array(ranked, asc=False), lambda r: r["row"])


def _field(name: str):
    return lambda row: reduce(lambda value, part: value[part], name.split("."), row)


def _find(rows: str, keys: str, key: Column) -> Column:
    """The first of ``rows`` whose key, in the array ``keys``, is ``key``."""
    return F.get(rows, (F.array_position(keys, key) - 1).cast("int"))


def _present(listed: Column, known: str) -> Column:
    """Distinct listed keys that the page has, ascending; null when nothing is
    listed."""
    return F.when(F.size(listed) > 0, F.sort_array(F.array_intersect(listed, known)))


def wide_posts(pages: DataFrame) -> DataFrame:
    """One wide row per page and post id, from the last element of ``data``
    with that id: the same columns and values as the wide table's.

    ``pages`` has ``page_id``, ``data`` and ``includes``. Pages without side
    sections keep their posts, whose lookups find nothing."""
    users = F.filter("includes.users", lambda u: u["id"].rlike(USER_ID))
    sides = pages.select(
        "page_id", "data", F.reverse("data.id").alias("ids"),
        _best_first(users, [_field("public_metrics.followers_count"), *map(_field, USER_TIE_BREAK)], {
            "id": _field("id"), "username": _field("username"), "name": _field("name"), "followers": _field("public_metrics.followers_count"),
        }).alias("users"),
        _best_first(F.col("includes.places"), [*map(_field, PLACE_TIE_BREAK), lambda p: F.to_json(p["geo"])], {
            "id": _field("id"), "name": _field("name"), "country_code": _field("country_code"), "bbox": _field("geo.bbox"),
        }).alias("places"),
        *[F.coalesce(F.col(f"includes.{field}"), F.array().cast("array<string>")).alias(name)
          for name, field in (("included", "tweets.id"), ("media", "media.media_key"), ("polls", "polls.id"))],
    )
    posts = sides.select("*", F.posexplode("data").alias("pos", "post"))
    last = F.col("pos") == F.size("ids") - F.array_position("ids", F.col("post.id"))
    place = geo.place_id("post.geo.place_id")
    rows = posts.where(last).select(
        "page_id", "post.*", "included", "media", "polls", place.alias("place_id"),
        _find("users", "users.id", F.col("post.author_id")).alias("user"), _find("places", "places.id", place).alias("place"),
    )
    return rows.select(
        "page_id", "id", "author_id", "created_at", clean_text("text").alias("message"), "place_id",
        F.col("place.name").alias("place_name"), F.col("place.country_code").alias("country_code"),
        F.col("user.username").alias("username"), F.col("user.name").alias("user_name"), F.col("user.followers").alias("followers"),
        F.when(F.array_contains("included", F.col("id")), F.col("id")).alias("included_id"),
        _present(F.col("attachments.media_keys"), "media").alias("media_keys"),
        _present(F.col("attachments.poll_ids"), "polls").alias("poll_ids"),
        geo.centroid_lon("place.bbox").alias("lon"), geo.centroid_lat("place.bbox").alias("lat"),
    )


def holds_value(value: Column, kind: DataType) -> Column:
    """Whether a value is filled. An object is if anything in it is, however
    deep; an empty string or list is."""
    if isinstance(kind, StructType):
        return reduce(or_, [holds_value(value[f.name], f.dataType) for f in kind.fields])
    return value.isNotNull()


def field_fill(pages: DataFrame) -> DataFrame:
    """How often each declared field of each page section is filled: the
    section's ``records``, those with the field (``filled``) and the pages that
    hold such a record. Fields that no page holds are listed with 0."""
    declared = [(section, f.name) for section, kind in SECTION_TYPES.items() for f in kind.fields]

    def counted(section: str, field: str) -> Column:
        rows, kind = F.col(section if section == "data" else f"includes.{section}"), SECTION_TYPES[section][field].dataType
        filled = F.filter(rows, lambda r: holds_value(r[field], kind))
        sizes = [F.greatest(F.size(a), F.lit(0)).cast("long").alias(n) for n, a in (("records", rows), ("filled", filled))]
        return F.struct(F.lit(section).alias("section"), F.lit(field).alias("field"), *sizes)

    by_page = pages.select(F.inline(F.array(*[counted(*names) for names in declared])))
    totals = by_page.groupBy("section", "field").agg(
        F.sum("records").alias("records"), F.sum("filled").alias("filled"), F.count_if(F.col("filled") > 0).alias("pages"))
    every = pages.sparkSession.createDataFrame(declared, "section string, field string")
    return every.join(totals, ["section", "field"], "left").na.fill(0)
