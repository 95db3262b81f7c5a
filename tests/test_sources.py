"""Page documents, legacy literal cells and raw section files."""

import json

from postlake.sources import legacy


def test_literal_cells_parse(spark, tmp_path):
    # Made-up literal cells, including an apostrophe, U+00A0, None and junk.
    rows = [
        (1, 0, "a", "{'place_id': 'p\\'s\\xa0x', 'coordinates': None}", None, None, "[{'type': 'replied_to', 'id': '9'}]"),
        (1, 1, "b", "{'place_id': 'café ', 'coordinates': {'type': 'Point', 'coordinates': [1.5, -2.25]}}",
         "{'media_keys': ['m1'], 'poll_ids': None}", "not a literal", "[]"),
    ]
    df = spark.createDataFrame(rows, "page_id long, pos int, id string, geo string, attachments string, "
                                     "entities string, referenced_tweets string")
    out = {r.id: r for r in legacy.migrate(spark, df, str(tmp_path / "typed")).collect()}
    assert out["a"].geo.place_id == "p's\xa0x" and out["a"].geo.coordinates is None
    assert out["a"].referenced_tweets[0].id == "9"
    assert out["b"].geo.place_id == "café " and out["b"].geo.coordinates.coordinates == [1.5, -2.25]
    assert out["b"].attachments.media_keys == ["m1"] and out["b"].entities is None
    assert out["b"].referenced_tweets == []
