import pytest
from pyspark.sql import functions as F

from postlake.operators.runs import equal_runs
from postlake.plans import archive, search


def test_runs_join_across_days(spark):
    rows = [("a", "2021-01-01 10:00:00", "x"), ("a", "2021-01-01 11:00:00", "x"), ("a", "2021-01-02 10:00:00", "x"),
            ("a", "2021-01-03 10:00:00", None), ("a", "2021-01-04 10:00:00", None), ("a", "2021-01-05 10:00:00", "x")]
    df = spark.createDataFrame(rows, "id string, at string, v string").withColumn("at", F.col("at").cast("timestamp"))
    runs = equal_runs(df, "id", ["at"], ["v"]).orderBy("first").collect()
    assert [(r.value.v, r.rows) for r in runs] == [("x", 3), (None, 2), ("x", 1)]


def test_replayed_and_reordered_batches_change_nothing(spark, sf0001):
    a = archive.Archive(spark, sf0001)
    parts = [archive.dimensions.post_copies(a.raw_posts, pages) for pages in archive.page_batches(a.page_log)]
    merge = archive.dimensions.merge_post_copies
    once = archive.upsert(spark, "once", parts, merge)
    again = archive.upsert(spark, "again", [parts[2], parts[0], parts[1], parts[2]], merge)
    assert once.count() > 0 and once.exceptAll(again).isEmpty() and again.exceptAll(once).isEmpty()
