"""Column conformance, side-row nesting, slot tables and geo predicates."""

import json

from postlake.functions.search import Author, HasGeo, Word
from postlake.operators.pages import attachments_json, nest_side_rows
from postlake.operators.selection import slot_table


def test_nest_side_rows_in_listing_order(spark):
    posts = spark.createDataFrame([
        (1, 0, "p1", ["m2", "m1", "m2", "zz"]), (1, 1, "p2", None), (1, 2, "p3", ["zz"]),
    ], "page_id long, pos int, id string, media_keys array<string>")
    media = spark.createDataFrame([(1, 0, "m1", "photo"), (1, 1, "m2", "video"), (2, 0, "m1", "gif")],
                                  "page_id long, pos int, media_key string, type string")
    out = nest_side_rows(posts, media, "media_keys", "media_key", "media", "media_table_")
    got = {r.id: r.media for r in out.collect()}
    assert [m.media_table_media_key for m in got["p1"]] == ["m2", "m1"]
    assert got["p2"] is None and got["p3"] == []
    js = json.loads(out.filter("id = 'p1'").select(attachments_json("media")).first()[0])
    assert js[0]["media_table_type"] == "video" and js[1]["media_table_media_key"] == "m1"


def test_slot_table(spark):
    year = spark.sql("SELECT 'a' AS collection_id, timestamp'2020-01-01' AS start_time, timestamp'2021-01-01' AS end_time "
                     "UNION ALL SELECT 'b', timestamp'2021-01-01', timestamp'2021-01-01' UNION ALL SELECT 'c', null, null")
    slots = slot_table(year)
    assert slots.count() == 528
    assert slots.where("slot = 1").first()[:] == ("a", 1, "2020-01-01T16:40:00Z", "2020-01-01T16:41:00Z")
    assert slot_table(year, skip=19).agg({"slot": "min"}).first()[0] == 19


def test_geo_and_author_leaves(spark):
    df = spark.createDataFrame([
        ("1", "fire here", ("p1", None)), ("2", "fire", None), ("3", "no", (None, ([1.0, 2.0],))),
    ], "author_id string, text string, geo struct<place_id:string,coordinates:struct<coordinates:array<double>>>")
    got = [r.author_id for r in df.filter((Word("fire") & HasGeo()).to_column()).collect()]
    assert got == ["1"]
    assert df.filter((~HasGeo()).to_column()).count() == 1
    assert df.filter(Author(("2", "3")).to_column()).count() == 2
