"""Selections that depend on all side rows of a page, and JSON lists of topics."""

from postlake.operators.references import annotation_topics
from postlake.operators.selection import author_matches
from postlake.streaming.ingest import denormalize_batch


def test_any_row_of_an_author_may_hold_the_handle(spark):
    """Made-up page: its author has two rows, and the larger one another handle."""
    posts = spark.createDataFrame([(1, "p", "7"), (2, "q", "7")], "page_id long, id string, author_id string")
    users = spark.createDataFrame([(1, "7", "New_Name", 9), (1, "7", "Old_Name", 1), (2, "7", "New_Name", 9)],
                                  "page_id long, id string, username string, followers long")
    assert [tuple(r) for r in author_matches(posts, users, handles=["old_name"]).collect()] == [("p", "7")]
    assert author_matches(posts, users, ids=["7"], handles=["old_name"]).count() == 2


def test_place_ids_of_one_character_name_no_place(spark):
    posts = spark.createDataFrame([(1, 0, "p", "7", None, "t", ("x",))], "page_id long, pos int, id string, author_id string, "
                                  "created_at string, text string, geo struct<place_id: string>")
    users = spark.createDataFrame([], "page_id long, id string, username string, name string, location string, created_at string, "
                                      "description string, url string, verified boolean, public_metrics struct<followers_count: long>")
    places = spark.createDataFrame([(1, "x", "n", "JP", "t", "f", "c", None)], "page_id long, id string, name string, country_code string, "
                                   "place_type string, full_name string, country string, geo struct<bbox: array<double>>")
    assert denormalize_batch(posts, users, places).first()["country_code"] is None


def test_topics_after_white_space(spark):
    topic = '{"domain": {"name": "d"}, "entity": {"name": "e"}}'
    rows = [("1", f"\n\t [{topic}]"), ("2", f"[{topic}, {topic}]"), ("3", topic), ("4", "[5]"), ("5", "none"), ("6", None)]
    posts = spark.createDataFrame([(i, "2021-06-01T12:00:00.000Z", t) for i, t in rows], "id string, created_at string, context_annotations string")
    assert [tuple(r) for r in annotation_topics(posts).collect()] == [("2021-06", "d", "e", 2)]
